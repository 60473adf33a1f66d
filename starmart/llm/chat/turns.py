"""Normalize conversations to the canonical schema.

A JSON record's fingerprint is the hash of its nested field paths. Layouts are resolved once per
fingerprint, in a catalogue that also shows which schemas a dataset contains and which are unrecognized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from starmart.llm.chat.layouts import LAYOUTS, Layout
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

# Sentinel for null turn indices, so those turns sort last.
MAX_TURN_INDEX = 2**63 - 1
# Maximum nesting depth of fields and arrays included in a fingerprint.
FINGERPRINT_DEPTH = 8


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse each JSON `record` using its layout. Returns `conv_id`, `part`, `fingerprint`, `layout` and `turns`.

    `part` defaults to 0 if the column is missing. Key order and unknown fields do not affect parsing. A null
    role or text in a message becomes an empty string. Null, malformed and unmatched records are kept
    with null `layout` and `turns`. Duplicate rows are preserved, and the input may be empty.
    """
    part = col("part") if "part" in df.columns else lit(0)
    parsed_df = df.select(
        "conv_id",
        part.cast("long").alias("part"),
        try_parse_json("record").alias("record"),
    )
    fingerprinted_df = materialize(_with_fingerprint(parsed_df))
    catalogue_df = materialize(
        _build_catalogue(fingerprinted_df, layouts).select("fingerprint", "layout")
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.read(col("record")))
            for layout in layouts
        )
    )
    joined_df = skew_safe_join(fingerprinted_df, catalogue_df, "fingerprint")
    return joined_df.select(
        "conv_id", "part", "fingerprint", "layout", turns.alias("turns")
    )


def build_schema_catalogue(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per `fingerprint` of the JSON in `record`, with its `paths`, `records` count and `layout`."""
    return _build_catalogue(
        _with_fingerprint(df.select(try_parse_json("record").alias("record"))), layouts
    )


def collect_turns(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into the canonical schema.

    Each part covers a range of turn indices. Null roles and texts become empty strings, and null indices sort
    last. Rows with the same index are all kept, ordered by role and text.
    """
    turn_index = coalesce(col("turn").cast("long"), lit(MAX_TURN_INDEX))
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    indexed_turn = struct(turn_index.alias("number"), struct(role, text).alias("turn"))
    grouped = df.groupBy(
        "conv_id", call_function("div", turn_index, lit(turns_per_part)).alias("part")
    )
    return grouped.agg(sort_array(collect_list(indexed_turn))["turn"].alias("turns"))


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct paths of all fields and arrays in a variant value."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(value.try_cast("map<string, variant>"))
        elements = value.try_cast("array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: build_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: build_node(concat_ws("", path, lit("[]")), element),
            ),
            array(),
        )

    def visit_level(acc: Column, _: Column) -> Column:
        paths = array_union(acc["paths"], acc["level"]["path"])
        return struct(
            paths.alias("paths"),
            flatten(transform(acc["level"], get_children)).alias("level"),
        )

    top_level = get_children(build_node(lit(None).cast("string"), record))
    initial = struct(
        array().cast("array<string>").alias("paths"), top_level.alias("level")
    )
    return sort_array(
        aggregate(array_repeat(lit(0), FINGERPRINT_DEPTH), initial, visit_level)[
            "paths"
        ]
    )


def _with_fingerprint(parsed_df: DataFrame) -> DataFrame:
    paths_df = parsed_df.withColumn("paths", field_paths(col("record")))
    return paths_df.withColumn("fingerprint", sha2(to_json("paths"), 256))


def _build_catalogue(
    fingerprinted_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    def match_layout(layout: Layout) -> Column:
        return when(
            size(array_except(lit(list(layout.required)), "paths")) == 0, layout.name
        )

    schemas_df = fingerprinted_df.groupBy("fingerprint", "paths").agg(
        count("*").alias("records")
    )
    return schemas_df.withColumn("layout", coalesce(*map(match_layout, layouts)))
