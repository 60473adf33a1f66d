"""Keyed pseudonymization that preserves referential integrity.

Each surrogate is seeded by an HMAC of the entity's kind and identity, so all mentions of an entity get
the same surrogate across documents and spellings. A candidate that collides with a real entity in the
corpus or with another entity's surrogate is regenerated, so distinct entities stay distinct. Given names
are instead mapped by a keyed permutation of a short list for each script and gender.

Only documents with mentions are materialized and shuffled; the rest pass through in a second scan.
"""

import hmac
import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    from_json,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from starmart.llm.common.frames import (
    with_positional_names,
    document_join_key,
    working_space,
)
from starmart.llm.privacy import entities
from starmart.llm.privacy.entities import (
    ASSIGNED_SECRET,
    GIVEN_NAME,
    IP_ADDRESS,
    ENTITY_KINDS,
    PREFIXED_SECRET,
    Kind,
)
from starmart.llm.privacy.formats import apply_mention_format
from starmart.llm.privacy.names import GIVEN_NAMES
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

# After this many collisions at one length, an entity's surrogate is extended by one character.
ATTEMPTS_PER_LENGTH = 5
MAX_ATTEMPTS = 40

_REPLACEMENT_COUNT_COLUMN = "_surrogates_placed"
# These kinds use the verbatim body as their identity, so their surrogates need no reformatting.
_PREFORMATTED_KINDS = [IP_ADDRESS.name, PREFIXED_SECRET.name, ASSIGNED_SECRET.name]


def pseudonymize(
    documents: DataFrame, secret: str, *, counted: bool = True
) -> DataFrame:
    """Replace PII in `text` with surrogates. If `counted`, add the number of replaced mentions as `n_replaced`.

    Detects email and network addresses, phone and social security numbers, card numbers and IBANs
    with valid check digits, secrets, and names in Latin, Cyrillic or Greek script that follow a title
    or a known given name. Once a person name is detected, its tokens are replaced throughout that text.

    The result depends only on the texts and on `secret`. Keys derived from it appear in query plans, so
    keep Spark's event logs as private as the secret. All rows and columns are preserved, regardless of id.
    Null texts stay null, long texts are never truncated, and empty input is supported. If present,
    `n_chars` is updated when the text length changes.
    """
    renamed_df = with_positional_names(documents, "doc_id", "text", "n_chars")
    has_mentions = col("text").rlike(entities.FIRST_SCAN).eqNullSafe(True)
    unchanged_df = renamed_df.filter(~has_mentions).withColumn(
        _REPLACEMENT_COUNT_COLUMN, lit(0).cast("long")
    )
    result_df = unchanged_df.unionByName(
        _replace_mentions(materialize(renamed_df.filter(has_mentions)), secret)
    )
    result_df = result_df.toDF(*documents.columns, _REPLACEMENT_COUNT_COLUMN)
    return (
        result_df.withColumn("n_replaced", col(_REPLACEMENT_COUNT_COLUMN))
        if counted
        else result_df
    ).drop(_REPLACEMENT_COUNT_COLUMN)


def _replace_mentions(documents: DataFrame, secret: str) -> DataFrame:
    """Replace mentions in the materialized `documents` with surrogates and add a replacement count."""
    with working_space(documents.sparkSession):
        mentions_df = materialize(find_mentions(documents))
        surrogates_df = assign_surrogates(
            mentions_df.select("kind", "identity").dropna().distinct(), secret
        )
        new_body = when(col("kind").isin(_PREFORMATTED_KINDS), col("surrogate")).when(
            col("surrogate").isNotNull(),
            apply_mention_format(col("body"), col("surrogate")),
        )
        replacement = coalesce(concat("before", new_body, "after"), "mention")
        length_delta = (length(replacement) - length("mention")).alias("growth")
        edit = struct(
            "place",
            replacement.alias("text"),
            length_delta,
            col("surrogate").isNotNull().alias("is_new"),
        )
        edits_df = skew_safe_join(
            mentions_df, surrogates_df, ["kind", "identity"], "left"
        ).groupBy("row", "has_names")
        edits_df = materialize(
            edits_df.agg(sort_array(collect_set(edit)).alias("edits")),
            outlive_scope=True,
        )

    text = col("text")
    gaps = when(edits_df["has_names"], split(text, entities.SECOND_SCAN)).otherwise(
        split(text, entities.FIRST_SCAN)
    )
    new_text = array_join(
        zip_with(
            gaps, edits_df["edits"]["text"], lambda gap, new: concat_ws("", gap, new)
        ),
        "",
    )
    n_replaced = array_size(F.filter(edits_df["edits"], lambda edit: edit["is_new"]))
    updates = {
        "text": when(n_replaced > 0, new_text).otherwise(text),
        _REPLACEMENT_COUNT_COLUMN: zeroifnull(n_replaced).cast("long"),
    }
    if "n_chars" in documents.columns:
        length_delta = aggregate(
            edits_df["edits"], lit(0), lambda total, edit: total + edit["growth"]
        )
        new_length = (length(text) + length_delta).cast(
            documents.schema["n_chars"].dataType
        )
        updates["n_chars"] = when(length_delta != 0, new_length).otherwise(
            col("n_chars")
        )
    # Force a sort-merge join: both sides scale with the corpus, so neither should be broadcast.
    joined_df = documents.hint("merge").join(
        edits_df, document_join_key() == edits_df["row"], "left"
    )
    return joined_df.withColumns(updates).drop(*edits_df.columns)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per candidate `mention`, with its document's join key (`row`) and its index there (`place`).

    Valid mentions also have a `kind`, an `identity` and the parts `before`, `body` and `after`.
    """

    def extract_matches(pattern: str) -> Column:
        return regexp_extract_all("text", lit(pattern), 0)

    def tokenize_name(full_name: Column) -> Column:
        return split(
            lower(regexp_replace(full_name, entities.LEADING_TITLE_PATTERN, "")), "[ -]"
        )

    def flag_candidate(token: Column) -> Column:
        """Flag possible PII. A plain word is flagged only if it is part of a detected person name."""
        is_suspect = token.rlike(entities.NON_PLAIN_WORD_PATTERN) | array_contains(
            "names", lower(token)
        )
        return struct(token.alias("mention"), is_suspect.alias("is_suspect"))

    mention = col("mention")
    has_names = size("names") > 0
    full_names = F.filter(
        "first", lambda match: match.rlike(f"^{entities.PERSON_PATTERN}$")
    )
    candidates = transform(
        when(has_names, extract_matches(entities.SECOND_SCAN)).otherwise(col("first")),
        flag_candidate,
    )
    candidates_df = (
        documents.select(
            document_join_key().alias("row"),
            "text",
            extract_matches(entities.FIRST_SCAN).alias("first"),
        )
        .withColumn(
            "names", array_distinct(flatten(transform(full_names, tokenize_name)))
        )
        .select(
            "row",
            has_names.alias("has_names"),
            posexplode(candidates).alias("place", "found"),
        )
        .select("row", "has_names", "place", "found.*")
    )
    kind_index = coalesce(
        *(
            when(mention.rlike(kind.in_parts), idx)
            for idx, kind in enumerate(ENTITY_KINDS)
        )
    )

    def dispatch_by_kind(build_expr: Callable[[Kind], Column]) -> Column:
        return coalesce(
            *(
                when(col("pattern") == idx, build_expr(kind))
                for idx, kind in enumerate(ENTITY_KINDS)
            )
        )

    def extract_group(group: int) -> Column:
        return dispatch_by_kind(
            lambda kind: regexp_extract(mention, kind.in_parts, group)
        )

    return (
        candidates_df.withColumn("pattern", when(col("is_suspect"), kind_index))
        .withColumns(
            {
                "before": extract_group(1),
                "body": extract_group(2),
                "after": extract_group(3),
            }
        )
        .withColumn(
            "identity", dispatch_by_kind(lambda kind: kind.identity(col("body")))
        )
        .withColumn(
            "kind",
            dispatch_by_kind(
                lambda kind: when(kind.is_valid(col("identity")), kind.name)
            ),
        )
        .drop("pattern", "is_suspect")
    )


def assign_surrogates(distinct_entities: DataFrame, secret: str) -> DataFrame:
    """Assign a `surrogate` to each (`kind`, `identity`). On a collision, the identity that sorts first keeps it."""
    entities_df = pending_df = materialize(distinct_entities)
    reserved_dfs = [
        entities_df.filter(col("kind") != GIVEN_NAME.name).select(
            "kind", col("identity").alias("surrogate")
        )
    ]
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        if attempt % ATTEMPTS_PER_LENGTH == 0:
            surrogate_expr = _generate_surrogate(
                secret, extra=attempt // ATTEMPTS_PER_LENGTH
            )
        seeded_df = pending_df.withColumn(
            "seed",
            keyed_hash(concat_ws("\n", lit(attempt), "kind", "identity"), secret),
        )
        candidates_df = materialize(
            seeded_df.select("kind", "identity", surrogate_expr.alias("surrogate"))
        )
        deduped_df = candidates_df.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        assigned_dfs.append(
            materialize(
                deduped_df.join(
                    union_all(reserved_dfs), ["kind", "surrogate"], "left_anti"
                )
            )
        )
        if assigned_dfs[-1].count() == candidates_df.count():
            return union_all(assigned_dfs)
        reserved_dfs.append(assigned_dfs[-1].drop("identity"))
        pending_df = candidates_df.join(
            assigned_dfs[-1], ["kind", "identity"], "left_anti"
        ).drop("surrogate")
    raise RuntimeError(
        "Some entities found no free surrogate: the corpus fills nearly all values of their format."
    )


def keyed_hash(message: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message`, using a key derived from `secret`."""
    key = derive_key(secret).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def derive_key(secret: str) -> bytes:
    return hmac.digest(secret.encode(), b"surrogates", "sha256")


def _generate_surrogate(secret: str, extra: int) -> Column:
    """Generate a surrogate from each row's `identity` and `seed`. Kinds with the same generator share an expression."""
    identity = col("identity")
    kinds_by_generator = {}
    for kind in ENTITY_KINDS:
        kinds_by_generator.setdefault(kind.draw, []).append(kind.name)
    name_mapping = from_json(
        lit(json.dumps(_build_given_name_mapping(secret))), "map<string, string>"
    )
    return reduce(
        lambda cases, generate: cases.when(
            col("kind").isin(kinds_by_generator[generate]),
            generate(identity, col("seed"), extra),
        ),
        kinds_by_generator,
        when(
            col("kind") == GIVEN_NAME.name, coalesce(name_mapping[identity], identity)
        ),
    )


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to the next one of the same script and gender in HMAC order, so none maps to itself."""
    key, mapping = derive_key(secret), {}
    for names in GIVEN_NAMES.values():
        sorted_names = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        mapping |= zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return mapping
