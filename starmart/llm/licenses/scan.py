"""Exact containment join between text blocks and license templates.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Words
are ordered by ascending corpus frequency. A matching block must contain one of the template's first
few words, so only those are used as join keys (prefix filter). It must also have enough words in total
(length filter) and enough words after the first shared one (positional filter).

Blocks overlap by 50%, so a notice up to half a block long always fits in one block, regardless of line
wrapping. Texts are read once and never shuffled; only words in the template vocabulary are retained.
"""

import json
import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from starmart.llm.common.frames import document_join_key
from starmart.llm.licenses.templates import PHRASES, TEMPLATES
from starmart.operators.frames import create_single_row_df
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 1_000_000

# (label, text) pairs.
LicenseTexts = Sequence[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    templates: LicenseTexts = TEMPLATES,
    phrases: LicenseTexts = PHRASES,
    threshold: float = 0.9,
    block_words: int = 80,
) -> DataFrame:
    """Find exact phrase matches and blocks containing at least a `threshold` fraction of a template's distinct words.

    Words are runs of digits, letters and non-ASCII characters, and are ASCII-lowercased. Positions are
    zero-based word indices. Returns one row per input row, with `doc_id`, `n_words` and sorted arrays of
    matching `phrases` (`start`, `label`) and `blocks` (`start`, `label`, `template` index, `containment`).

    Null texts are treated as empty, texts are never truncated, and null or duplicate ids pass through.
    Templates and phrases with no words match nothing. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or block_words < 2:
        raise ValueError(
            "Expected 0 < threshold <= 1 and blocks of at least two words."
        )
    if sum(len(text) for _, text in (*templates, *phrases)) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The wordings exceed {MAX_TEMPLATE_CHARS} characters; scan for them in several parts."
        )
    spark = documents.sparkSession
    tokenized_templates = _build_templates_df(spark, templates)
    vocabulary = sorted(
        {word for row in tokenized_templates.collect() for word in row.words}
    )

    words = col("words")
    scanned = materialize(
        documents.select(
            document_join_key().alias("row"), _tokenize(col("text")).alias("words")
        ).select(
            "row",
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(
                words,
                [
                    (row.label, row.words)
                    for row in _build_templates_df(spark, phrases).collect()
                ],
            ),
            _split_into_blocks(words, vocabulary, block_words).alias("blocks"),
        )
    )
    blocks = scanned.select("row", inline("blocks"))
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    words_by_freq_desc = sorted(vocabulary, key=lambda word: -token_counts.get(word, 0))

    matches = _containment_join(
        blocks,
        tokenized_templates,
        words_by_freq_desc,
        Fraction(threshold).limit_denominator(10_000),
    )
    match = struct("start", "label", "template", "containment")
    matches_by_doc = materialize(
        matches.groupBy("row").agg(sort_array(collect_set(match)).alias("blocks"))
    )
    return skew_safe_join(scanned.drop("blocks"), matches_by_doc, "row", "left").select(
        "row.doc_id", "n_words", "phrases", coalesce("blocks", array()).alias("blocks")
    )


def _containment_join(
    blocks: DataFrame,
    tokenized_templates: DataFrame,
    words_by_freq_desc: list[str],
    threshold: Fraction,
) -> DataFrame:
    def rank_words(words: Column) -> Column:
        """Map distinct words to their frequency ranks, sorted rarest first."""
        order = from_json(lit(json.dumps(words_by_freq_desc)), "array<string>")
        return sort_array(
            transform(words, lambda word: array_position(order, word)), asc=False
        )

    template_tokens = col("wanted")
    block_tokens = col("held")
    required_overlap = col("needed")
    templates = tokenized_templates.select(
        "template", "label", rank_words(array_distinct("words")).alias("wanted")
    )
    templates = templates.withColumn(
        "needed",
        ceil(size(template_tokens) * threshold.numerator / threshold.denominator),
    )
    min_overlap = templates.agg(F.min(required_overlap)).first()[0] or 1

    prefix = F.slice(
        template_tokens, 1, (size(template_tokens) - required_overlap + 1).cast("int")
    )
    prefix_index = templates.select("*", explode(prefix).alias("token"))
    probes = (
        blocks.filter(size("tokens") >= min_overlap)
        .select("row", "start", rank_words(col("tokens")).alias("held"))
        .select(
            "*",
            posexplode(
                F.slice(block_tokens, 1, size(block_tokens) - min_overlap + 1)
            ).alias("place", "token"),
        )
    )
    length_filter = size(block_tokens) >= required_overlap
    positional_filter = size(block_tokens) - col("place") >= required_overlap
    shared_tokens = array_intersect(block_tokens, template_tokens)
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter(length_filter & positional_filter)
        # The join emits a pair once per shared prefix token; verify it only on the first to avoid duplicates.
        .filter(
            (get(shared_tokens, 0) == col("token"))
            & (size(shared_tokens) >= required_overlap)
        )
        .select(
            "row",
            "start",
            "label",
            "template",
            (size(shared_tokens) / size(template_tokens)).alias("containment"),
        )
    )


def _tokenize(text: Column) -> Column:
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _build_templates_df(spark: SparkSession, license_texts: LicenseTexts) -> DataFrame:
    """Build a DataFrame with the `template` index, `label` and `words` of each license text."""
    json_df = create_single_row_df(spark, json=json.dumps(list(license_texts)))
    pairs = json_df.select(posexplode(from_json("json", "array<array<string>>")))
    pair = col("col")
    templates = pairs.select(
        col("pos").alias("template"),
        pair[0].alias("label"),
        _tokenize(pair[1]).alias("words"),
    )
    return templates.filter(size("words") > 0)


def _split_into_blocks(
    words: Column, vocabulary: list[str], block_words: int
) -> Column:
    """Split words into overlapping blocks, each with its `start` and distinct in-vocabulary `tokens`."""
    stride = block_words // 2

    def build_block(start: Column) -> Column:
        tokens = F.filter(
            F.slice(words, start + 1, block_words), lambda word: word.isin(vocabulary)
        )
        return struct(
            start.cast("long").alias("start"), array_distinct(tokens).alias("tokens")
        )

    return transform(
        sequence(lit(0), greatest(size(words) - stride - 1, lit(0)), lit(stride)),
        build_block,
    )


def _find_phrase_positions(
    words: Column, phrases: list[tuple[str, list[str]]]
) -> Column:
    def find_matches(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )
            return when(
                is_match,
                struct(start.cast("long").alias("start"), lit(label).alias("label")),
            )

        is_candidate = array_contains(words, phrase[0]) & array_contains(
            words, phrase[-1]
        )
        return when(is_candidate, array_compact(transform(words, match_at))).otherwise(
            array()
        )

    empty_matches = array().cast("array<struct<start long, label string>>")
    return sort_array(
        concat(empty_matches, *(find_matches(*phrase) for phrase in phrases))
    ).alias("phrases")
