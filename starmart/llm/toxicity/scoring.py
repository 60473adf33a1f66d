"""Train and apply the toxicity classifier. A document's score depends only on its text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, crc32, sqrt, xxhash64

from starmart.functions.columns import alias_columns
from starmart.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_ragged,
)
from starmart.llm.common.frames import filter_by_text, map_shards, working_space
from starmart.llm.common.words import hash_strings
from starmart.llm.toxicity.label_model import LabelModel, fit_label_model
from starmart.llm.toxicity.linear import SparseMatrix, fit_logistic, sigmoid
from starmart.llm.toxicity.mining import mine_lexicons
from starmart.llm.toxicity.voters import DEFAULT_CUES, Bags, Cue, build_vote_matrix
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

REJECTION_THRESHOLD = 0.7
WORD_BUCKETS = 1 << 16
MAX_VOTERS = 63

_VOTE_PENALTY, _WORD_PENALTY = 0.05, 0.5
# Prior log odds of toxicity.
_PRIOR_MARGIN = -3.0


@dataclass(frozen=True)
class TrainingLimits:
    """Sample size limits for training. The label model and scoring always cover all documents."""

    # Maximum number of labelled documents to use.
    labelled_rows: int = 20_000
    # Caps on the posterior-labelled sample used to fit the classifier: documents, and their summed distinct word counts.
    training_rows: int = 20_000
    training_words: int = 1_500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over votes and hashed words, plus the label model that produced its training targets."""

    cues: Sequence[Cue]
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _PRIOR_MARGIN
            + _build_feature_matrix(*_extract_feature_ids(self.cues, texts)).times(
                self.weights
            )
        )

    def accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy, excluding abstentions."""
        return dict(
            zip(
                (voter for cue in self.cues for voter in cue.voters),
                self.label_model.accuracies.tolist(),
            )
        )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the deterministic one-third split whose labels are held out for evaluation."""
    return crc32(col(id_column).cast("string")) % 3 == 1


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    cues: Sequence[Cue] = DEFAULT_CUES,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a toxicity model from the votes on all `documents` and from `labels` (`doc_id`, `toxic` 0 or 1).

    Labels are used to mine two additional lexicons and anchor the label model; they may be sparse or empty.
    Null labels and labels for unknown documents are ignored. Conflicting labels for the same id or text
    resolve to toxic. If there are no documents, the model gives every text a low score.
    """
    texts = documents.select("doc_id", col("text").cast("string"))
    with working_space(documents.sparkSession):
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        doc_labels = broadcast(
            materialize(
                doc_labels.orderBy(xxhash64("doc_id")).limit(limits.labelled_rows)
            )
        )
        examples = materialize(
            texts.join(doc_labels, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        cues = (*cues, *mine_lexicons(examples))
        is_toxic_voter = np.array([cue.toxic for cue in cues for _ in cue.voters])
        if len(is_toxic_voter) > MAX_VOTERS:
            raise ValueError(
                f"There may be at most {MAX_VOTERS} voters, the learned ones included."
            )

        texts = texts.withColumn("text_hash", xxhash64("text"))
        doc_votes = materialize(_compute_vote_bitmasks(texts, cues))
        by_pattern = doc_votes.join(doc_labels, "doc_id", "left").groupBy("votes")
        aggregates = {
            "count": count("*"),
            "labelled": count("toxic"),
            "toxic": count_if("toxic"),
        }
        pattern_counts = materialize(by_pattern.agg(*alias_columns(aggregates)))
        patterns = pattern_counts.toArrow().sort_by("votes")
        sample = _sample_training_data(texts, doc_votes, pattern_counts, cues, limits)

    bitmasks = patterns["votes"].to_numpy()
    vote_matrix = bitmasks[:, None] >> np.arange(len(is_toxic_voter)) & 1 == 1
    label_model, posteriors = fit_label_model(
        vote_matrix, *(patterns[name].to_numpy() for name in aggregates), is_toxic_voter
    )
    targets = posteriors[np.searchsorted(bitmasks, sample["votes"].to_numpy())]
    penalties = np.repeat(
        [_WORD_PENALTY, _VOTE_PENALTY], [WORD_BUCKETS, 1 + len(is_toxic_voter)]
    )
    weights = fit_logistic(
        _build_feature_matrix(*to_ragged(sample["features"])),
        targets,
        penalties,
        _PRIOR_MARGIN,
    )
    return ToxicityModel(cues, label_model, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every input row, including null and duplicate ids.

    Texts are never truncated, and a null text is scored as an empty string.
    """

    def score_shard(shard: pa.RecordBatch) -> dict:
        return {"doc_id": shard["doc_id"], "score": model.scores(shard["text"])}

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_shards(texts, score_shard, "doc_id long, score double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, preserving all columns."""
    return filter_by_text(documents, lambda texts: model.scores(texts) < threshold)


def _compute_vote_bitmasks(texts: DataFrame, cues: Sequence[Cue]) -> DataFrame:
    """Compute each document's `votes` bitmask and its number of distinct `words`."""

    def compute_shard_votes(shard: pa.RecordBatch) -> dict:
        bags = Bags.of(shard["text"])
        votes = build_vote_matrix(cues, bags)
        return {
            "doc_id": shard["doc_id"].cast(pa.int64()),
            "text_hash": shard["text_hash"],
            "votes": votes @ (1 << np.arange(votes.shape[1])),
            "words": np.bincount(bags.row, minlength=len(shard)),
        }

    return map_shards(
        texts,
        compute_shard_votes,
        "doc_id long, text_hash long, votes long, words long",
    )


def _sample_training_data(
    texts: DataFrame,
    doc_votes: DataFrame,
    pattern_counts: DataFrame,
    cues: Sequence[Cue],
    limits: TrainingLimits,
) -> pa.Table:
    """Sample the `votes` and `features` of distinct texts within `limits`, oversampling rare vote patterns."""
    priority = F.abs(col("text_hash").cast("double")) * sqrt("count")
    candidates = (
        skew_safe_join(doc_votes, pattern_counts, "votes")
        .select("text_hash", "votes", "words", "count")
        .distinct()
    )
    sample = candidates.orderBy(priority).limit(limits.training_rows).toArrow()
    sample = sample.filter(sample["words"].to_numpy() <= limits.training_words)
    sample = sample.filter(sample["words"].to_numpy().cumsum() <= limits.training_words)

    def featurize_shard(shard: pa.RecordBatch) -> dict:
        features = to_list_array(*_extract_feature_ids(cues, shard["text"]))
        return {
            "text_hash": shard["text_hash"],
            "votes": shard["votes"],
            "features": features,
        }

    sampled_keys = broadcast(
        texts.sparkSession.createDataFrame(sample.select(["text_hash", "votes"]))
    )
    sampled_texts = (
        texts.join(sampled_keys, "text_hash")
        .select("text_hash", "votes", "text")
        .distinct()
    )
    featurized = map_shards(
        sampled_texts,
        featurize_shard,
        "text_hash long, votes long, features array<int>",
    )
    return featurized.toArrow().sort_by("text_hash")


def _extract_feature_ids(
    cues: Sequence[Cue], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted feature ids as a ragged array: word hash buckets, the intercept and votes."""
    bags = Bags.of(texts)
    buckets = (hash_strings(bags.vocabulary) % WORD_BUCKETS).astype(np.int64)
    rows, voters = np.nonzero(
        np.column_stack([np.ones(len(texts), bool), build_vote_matrix(cues, bags)])
    )
    packed_keys = np.sort(
        np.concatenate(
            [bags.row << 32 | buckets[bags.word], rows << 32 | WORD_BUCKETS + voters]
        )
    )
    return packed_keys.astype(np.int32), lengths_to_offsets(
        np.bincount(packed_keys >> 32, minlength=len(texts))
    )


def _build_feature_matrix(feature_ids: np.ndarray, offsets: np.ndarray) -> SparseMatrix:
    """Build a sparse matrix, L2-normalizing each text's word features so noise does not inflate long texts' scores."""
    row_indices = offsets_to_row_indices(offsets)
    is_word = feature_ids < WORD_BUCKETS
    scale = (
        np.maximum(np.bincount(row_indices[is_word], minlength=len(offsets) - 1), 1)
        ** -0.5
    )
    return SparseMatrix(
        len(offsets) - 1,
        row_indices,
        feature_ids.astype(np.intp),
        np.where(is_word, scale[row_indices], 1.0),
    )
