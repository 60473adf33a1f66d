"""Audit replicas of WARC archives using Merkle trees.

Each leaf is the hash of one record. Each internal node covers a fixed offset range in one file and
hashes its children's offsets and hashes in order, so a missing record affects only its own branch.
Replicas are compared top-down from the roots, descending only into mismatched nodes.
The archives are read once, and only hashes are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    url_decode,
    when,
)

from starmart.llm.common.frames import working_space
from starmart.operators.frames import union_all
from starmart.operators.ordered import lead_value, running_sum, with_ordered_windows
from starmart.sources.files import Location
from starmart.sources.scratch import materialize

# Log2 of the byte range covered by a node at each internal level: 64 KiB, 16 MiB, 4 GiB, and the whole file.
LEVEL_BITS = (16, 24, 32, 63)

_RECORD_START = "WARC/1."
_HEADER_BYTES = 8192


def record_digests(records: DataFrame) -> DataFrame:
    """Compute the `length`, `digest` and `record_id` of each `record`, keeping its `file` and `offset`.

    Null records are treated as empty. `record_id` is null if it cannot be parsed.
    """
    return records.select(
        "file",
        "offset",
        *_digest_columns(coalesce(col("record").cast("binary"), lit(b""))),
    )


def read_record_digests(spark: SparkSession, directory: str) -> DataFrame:
    """Compute `record_digests` for the uncompressed `.warc` files under `directory`, with paths relative to it.

    Files are split across tasks. Records are delimited by WARC version lines rather than declared lengths,
    which may be corrupt. A record whose payload contains a version line therefore yields multiple leaves,
    consistently across replicas. Every byte of a file belongs to a leaf.
    """
    reader = spark.read.options(
        lineSep=_RECORD_START, pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    depth = len(
        [segment for segment in Location(spark, directory).uri.split("/") if segment]
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    chunks = reader.text(directory).select(
        regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "").alias("file"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("sequence"),
        *_digest_columns(
            concat(lit(_RECORD_START.encode()), col("value").cast("binary"))
        ),
    )
    window_exprs = {"so_far": running_sum("length"), "next": lead_value("length")}
    windowed = with_ordered_windows(
        chunks, ["file_block_start", "sequence"], ["file"], **window_exprs
    )
    # The first chunk holds the bytes before the first version line and is usually empty.
    end = col("so_far") - len(_RECORD_START)
    offset = greatest(end - col("length"), lit(0))
    length = when(col("next").isNull(), col("file_size")).otherwise(end) - offset
    records = windowed.select(
        "file", offset.alias("offset"), length.alias("length"), "digest", "record_id"
    )
    return records.filter(col("length") > 0)


def audit_replicas(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Locate corrupt records, given a mapping from replica name to its `record_digests`.

    Returns one row per `file`, `offset` and `replica` that differs from the majority, with the observed
    `length`, the `record_id`, the `intact_replicas` to restore from, and a `finding` of altered, missing or
    unexpected. If there is no majority, every replica is reported as disputed. Identical or empty replicas
    produce no rows.

    Rows with a null file or offset are ignored. Duplicate rows count once, and distinct records at the
    same offset are combined into one leaf.
    """
    digests = union_all(
        df.select(
            lit(name).alias("replica"),
            "file",
            "offset",
            "length",
            "digest",
            "record_id",
        )
        for name, df in replicas.items()
    )
    with working_space(digests.sparkSession):
        mismatched_leaves = find_mismatched_leaves(
            build_merkle_trees(digests), len(replicas)
        )
        return materialize(
            _compare_to_majority(mismatched_leaves, list(replicas)), outlive_scope=True
        )


def build_merkle_trees(digests: DataFrame) -> list[DataFrame]:
    """Build a Merkle tree per replica and file, and return the materialized levels, leaves first.

    Each node has `replica`, `file`, `offset` and `hash` columns.
    """
    valid_digests = digests.dropna(subset=["file", "offset"]).withColumn(
        "offset", col("offset").cast("long")
    )
    leaves = valid_digests.groupBy("replica", "file", "offset").agg(
        _hash_children("leaf", struct(col("length").cast("long"), "digest")),
        F.max("length").cast("long").alias("length"),
        F.max("record_id").alias("record_id"),
    )
    levels = [materialize(leaves)]
    for bits in LEVEL_BITS:
        children = levels[-1].select(
            "replica",
            "file",
            _range_start(bits),
            struct("offset", "hash").alias("child"),
        )
        nodes = children.groupBy("replica", "file", col("parent").alias("offset"))
        levels.append(materialize(nodes.agg(_hash_children("node", col("child")))))
    return levels


def find_mismatched_leaves(levels: Sequence[DataFrame], num_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return the leaves that differ across replicas, with their `copies`."""
    nodes = levels[-1]
    for bits, children in zip(reversed(LEVEL_BITS), reversed(levels[:-1])):
        mismatched = materialize(
            _filter_mismatched_nodes(nodes, num_replicas).select(
                "file", col("offset").alias("parent")
            )
        )
        nodes = children.select("*", _range_start(bits)).join(
            mismatched, ["file", "parent"], "left_semi"
        )
    return _filter_mismatched_nodes(nodes, num_replicas)


def _digest_columns(record: Column) -> list[Column]:
    header = decode(substring(record, 1, _HEADER_BYTES), "ISO-8859-1")
    return [
        F.length(record).cast("long").alias("length"),
        sha2(record, 256).alias("digest"),
        nullif(
            regexp_extract(header, r"(?im)^WARC-Record-ID: *(\S+)", 1), lit("")
        ).alias("record_id"),
    ]


def _hash_children(tag: str, child: Column) -> Column:
    """Hash a group's distinct children in sorted order. `tag` domain-separates leaves from internal nodes."""
    return unhex(
        sha2(concat(lit(tag), to_json(sort_array(collect_set(child)))), 256)
    ).alias("hash")


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits).alias("parent")


def _filter_mismatched_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    replica_copy = struct(
        *(name for name in nodes.columns if name not in ("file", "offset"))
    )
    grouped = nodes.groupBy("file", "offset").agg(
        collect_list(replica_copy).alias("copies")
    )
    return grouped.filter(
        (size("copies") < num_replicas) | (size(array_distinct("copies.hash")) > 1)
    )


def _compare_to_majority(
    mismatched_leaves: DataFrame, replicas: list[str]
) -> DataFrame:
    """Classify mismatches by majority vote on each leaf's hash. A missing leaf counts as a vote for absence."""
    copies = map_from_arrays("copies.replica", "copies")
    missing_hash = lit(b"")

    def get_hash(replica: Column) -> Column:
        return coalesce(copies[replica]["hash"], missing_hash)

    def has_majority(replica: Column) -> Column:
        return 2 * size(
            F.filter(lit(replicas), lambda other: get_hash(other) == get_hash(replica))
        ) > len(replicas)

    replica = col("replica")
    intact_replicas = col("intact_replicas")
    finding = (
        when(size(intact_replicas) == 0, "disputed")
        .when(get_hash(replica) == missing_hash, "missing")
        .when(get_hash(intact_replicas[0]) == missing_hash, "unexpected")
        .otherwise("altered")
    )
    return (
        mismatched_leaves.withColumn(
            "intact_replicas", F.filter(lit(replicas), has_majority)
        )
        .withColumn("replica", explode(array_except(lit(replicas), intact_replicas)))
        .select(
            "file",
            "offset",
            "replica",
            finding.alias("finding"),
            copies[replica]["length"].alias("length"),
            coalesce(
                copies[get(intact_replicas, 0)]["record_id"],
                copies[replica]["record_id"],
            ).alias("record_id"),
            intact_replicas,
        )
    )
