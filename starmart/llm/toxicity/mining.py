"""Mine lexicons from labelled examples to cover abusive terms missing from the predefined lexicons.

A candidate is a word or stem that occurs in toxic examples far more often than expected by chance. A rare word
can pass this test just by appearing in a heavily duplicated toxic text, and a stem by matching one abusive word.
Each example therefore selects its top few candidates, and a term is kept only if several examples, mostly toxic
ones, select it. In both steps, near-duplicates of a text share the weight of a single example.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.common.frames import map_shards
from starmart.llm.jaccard import cluster_by_jaccard
from starmart.llm.toxicity.voters import Bags, Lexicon
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

STEM_LENGTHS = range(3, 9)
# Per-text cap on both the distinct words counted towards a stem and the number of terms selected.
EVIDENCE_PER_TEXT = 3
MIN_EXAMPLES = 2
MIN_PRECISION = 0.5
MIN_LOG_LIKELIHOOD_RATIO = 9.0

_ANY_TERM = "*"


def mine_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Mine a word lexicon and a word-and-stem lexicon from materialized, distinct `text` and `toxic` rows."""
    examples = _with_weights(examples.withColumn("doc_id", xxhash64("text")))
    top_terms = _select_top_terms(
        examples, materialize(_find_candidate_terms(examples))
    )
    toxic, weight = col("toxic"), col("weight")
    net_toxic_weight = _weight_sum(
        when(toxic, weight).otherwise(-weight) * col("words")
    )
    is_supported = (_weight_sum(when(toxic, weight)) >= MIN_EXAMPLES) & (
        net_toxic_weight > 0
    )
    terms = sorted(
        row.term
        for row in top_terms.groupBy("term")
        .agg(is_supported.alias("upheld"))
        .filter("upheld")
        .collect()
    )
    return [
        Lexicon("learned words", [term for term in terms if not term.endswith("*")]),
        Lexicon("learned terms", terms),
    ]


def _with_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to 1 for each label within a near-duplicate cluster."""
    members = examples.select("doc_id", "toxic").join(
        cluster_by_jaccard(examples), "doc_id"
    )
    cluster_sizes = materialize(members.groupBy("component_id", "toxic").count())
    weights = skew_safe_join(members, cluster_sizes, ["component_id", "toxic"]).select(
        "doc_id", (1 / col("count")).alias("weight")
    )
    return examples.join(materialize(weights), "doc_id")


def _weight_sum(weight: Column) -> Column:
    """Sum weights, rounding so that a cluster's weights total 1 regardless of summation order."""
    return F.round(F.sum(weight), 6)


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    shard_counts = map_shards(
        examples, _count_terms, "term string, toxic double, total double"
    )
    counts = shard_counts.groupBy("term").agg(
        *(_weight_sum(col(name)).alias(name) for name in ("toxic", "total"))
    )
    toxic = col("toxic")
    clean = col("total") - col("toxic")
    precision = try_divide("toxic", "total")
    is_overall = col("term") == _ANY_TERM
    counts = materialize(
        counts.filter(
            is_overall | ((toxic >= MIN_EXAMPLES) & (precision >= MIN_PRECISION))
        )
    )
    base_rate = counts.filter(is_overall).select(precision).scalar()
    log_likelihood_ratio = toxic * log(precision / base_rate) + zeroifnull(
        clean * log(try_divide(1 - precision, 1 - base_rate))
    )
    scored_terms = counts.filter(precision > base_rate).select(
        "term", log_likelihood_ratio.alias("strength")
    )
    return scored_terms.filter(col("strength") >= MIN_LOG_LIKELIHOOD_RATIO)


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then an array of stems for each stem length, with nulls for words that are too short."""
    vocabulary = vocabulary.cast(pa.string())
    yield vocabulary
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
        )


def _count_terms(shard: pa.RecordBatch) -> dict:
    """Compute a shard's weighted toxic and total counts per term, plus an overall row for all terms."""
    bags = Bags.of(shard["text"])
    is_toxic = shard["toxic"].to_numpy(zero_copy_only=False)
    example_weights = shard["weight"].to_numpy()
    terms = []
    toxic = []
    total = []
    for encoded in map(pc.dictionary_encode, _iter_terms(bags.vocabulary)):
        term_ids = encoded.indices.fill_null(-1).to_numpy()[bags.word]
        packed_keys, word_counts = np.unique(
            (bags.row << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        term_ids = packed_keys & 0xFFFFFFFF
        weights = (
            np.minimum(word_counts, EVIDENCE_PER_TEXT)
            * example_weights[packed_keys >> 32]
        )
        terms.append(encoded.dictionary)
        toxic.append(np.bincount(term_ids, weights * is_toxic[packed_keys >> 32]))
        total.append(np.bincount(term_ids, weights))
    toxic = np.concatenate(toxic).astype(np.float64)
    total = np.concatenate(total).astype(np.float64)
    return {
        "term": pa.concat_arrays([*terms, pa.array([_ANY_TERM])]),
        "toxic": np.append(toxic, toxic.sum()),
        "total": np.append(total, total.sum()),
    }


def _select_top_terms(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the best terms for each example's top-scoring words, with the number of those `words` per `term`."""
    term = col("term")
    # Break ties in favour of the most specific term to avoid overgeneralizing.
    sort_key = struct(-col("strength"), term.endswith("*"), -F.length(term), term)
    word_candidates = map_shards(
        examples, _explode_word_terms, "word string, term string"
    ).join(candidates, "term")
    best_terms = materialize(
        word_candidates.groupBy("word").agg(F.min(sort_key).alias("best"))
    )
    words = map_shards(
        examples,
        _explode_words,
        "doc_id long, toxic boolean, weight double, word string",
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("best"))
    top_words = (
        skew_safe_join(words, best_terms, "word")
        .withColumn("place", rank)
        .filter(col("place") <= EVIDENCE_PER_TEXT)
    )
    return top_words.groupBy("doc_id", "toxic", "weight", "best.term").agg(
        count("*").alias("words")
    )


def _explode_word_terms(shard: pa.RecordBatch) -> dict:
    """Pair each distinct word in a shard with every term that matches it."""
    term_arrays = list(_iter_terms(Bags.of(shard["text"]).vocabulary))
    words = pa.concat_arrays([term_arrays[0]] * len(term_arrays))
    terms = pa.concat_arrays(term_arrays)
    return {"word": words.filter(terms.is_valid()), "term": terms.drop_null()}


def _explode_words(shard: pa.RecordBatch) -> dict:
    """Return one row per distinct word in each example."""
    bags = Bags.of(shard["text"])
    example_columns = {
        name: shard[name].take(bags.row) for name in ("doc_id", "toxic", "weight")
    }
    return {
        **example_columns,
        "word": bags.vocabulary.cast(pa.string()).take(bags.word),
    }
