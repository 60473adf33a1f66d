"""Detect near-duplicate vectors using iterative quantisation (ITQ) and multi-index hashing.

Each vector is encoded as a long, balanced binary code using rotations that minimise sign quantisation
error (Gong and Lazebnik, "Iterative Quantization", CVPR 2011). The code is split into substrings,
each used as the key of one hash table. Two codes whose Hamming distance is less than the number of tables
collide in at least one (Norouzi, Punjani and Fleet, CVPR 2012), and most that differ in more bits do too.
Candidates are verified by exact cosine similarity, so false negatives are possible but false positives are not.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    forall,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from starmart.llm.common.arrays import (
    hash_pairs,
    offsets_to_row_indices,
    split_by_weight,
    to_ragged,
)
from starmart.llm.common.frames import working_space
from starmart.llm.common.linking import (
    assign_candidate_groups,
    with_similarity_components,
)
from starmart.llm.common.repeats import SALTED_KEYS_SCHEMA, build_salted_keys
from starmart.sources.scratch import materialize

ROTATION_BITS = 64
MAX_ROTATIONS = 128
_ITERATIONS = 20
# Each table has about 2**_EXTRA_KEY_BITS buckets per vector, to keep random collisions rare.
_EXTRA_KEY_BITS = 6
# Centring balances the bits but widens angles. With the centre's norm capped at this value, they at most double.
_MAX_CENTRE_NORM = 0.5
_BITS_PER_BATCH = 1 << 22
_ROUNDING_MARGIN = 1e-12

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quantiser:
    """Maps unit vectors to binary codes, and codes to one key per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.projection > 0

    def table_keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        n_tables = self.projection.shape[1] // self.key_bits
        substrings = self.codes(unit_vectors)[:, : n_tables * self.key_bits].reshape(
            len(unit_vectors), n_tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster vectors within each `label` by linking pairs with cosine similarity of at least `threshold`.

    `embeddings` has `vec_id`, `embedding` and `label`. Returns one row per `vec_id`, with `n_links` (direct
    links), `component_id` (the smallest id in its connected component) and `kept` (whether it is that id).

    The quantiser is fitted on at most `sample_rows` vectors, adding hash tables until it reaches the
    target `recall` for pairs exactly at the threshold. Recall is higher for more similar pairs.
    Every row is indexed.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows with a null id are dropped, and
    duplicate ids keep the row that sorts last by label and vector. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("Expected 0 < threshold <= 1.")
    vector = struct("label", col("embedding").cast("array<double>").alias("content"))
    df = embeddings.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).dropna(subset="id")
    df = df.groupBy("id").agg(F.max("vector").alias("vector")).select("id", "vector.*")
    with working_space(embeddings.sparkSession):
        df = materialize(
            df.withColumn(
                "usable", col("label").isNotNull() & _is_finite_nonzero(col("content"))
            )
        )
        valid_df = df.filter("usable")
        sample = (
            valid_df.orderBy(xxhash64("id"))
            .limit(sample_rows)
            .select("content")
            .toArrow()["content"]
        )
        quantiser = fit_quantiser(
            sample, valid_df.count().bit_length() + _EXTRA_KEY_BITS, threshold, recall
        )
        items = df.join(
            assign_candidate_groups(_index(valid_df, quantiser)), "id", "left"
        ).select(
            "id",
            array_size("content").alias("size"),
            when(
                col("groups").isNotNull(), md5(to_json(struct("label", "content")))
            ).alias("fingerprint"),
            when(
                col("groups").isNotNull(),
                struct("label", col("content").alias("vector")),
            ).alias("content"),
            "groups",
        )
        half_angle_threshold = np.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
        comparisons = (
            partial(_rerank, threshold=cosine)
            for cosine in (threshold, half_angle_threshold)
        )
        components = with_similarity_components(materialize(items), *comparisons)
        is_representative = (col("id") == col("component_id")).alias("kept")
        result = components.select(
            col("id").alias("vec_id"), "n_links", "component_id", is_representative
        )
        return materialize(result, outlive_scope=True)


def fit_quantiser(
    sample: pa.Array | pa.ChunkedArray, key_bits: int, threshold: float, recall: float
) -> Quantiser:
    """Fit randomly initialised rotations until the estimated recall at `threshold` reaches `recall`."""
    if not len(sample):
        return Quantiser(np.zeros(1), np.ones((1, key_bits)), key_bits)
    rng = np.random.default_rng(0)
    unit_vectors = to_unit_vectors(
        sample, np.bincount(np.diff(to_ragged(sample)[1])).argmax()
    )
    centre = unit_vectors.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = unit_vectors - centre
    principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -ROTATION_BITS:]
    neighbours = _simulate_neighbours(unit_vectors, threshold, rng)

    quantiser = Quantiser(centre, np.zeros((len(centre), 0)), key_bits)
    for _ in range(MAX_ROTATIONS):
        projection = principal_axes @ learn_rotation(centred @ principal_axes, rng)
        quantiser = replace(
            quantiser, projection=np.hstack([quantiser.projection, projection])
        )
        sample_recall = (
            (quantiser.table_keys(unit_vectors) == quantiser.table_keys(neighbours))
            .any(axis=1)
            .mean()
        )
        # The rotations are biased towards the sample, so also check the expected recall for unseen directions.
        if min(sample_recall, _expected_recall(quantiser, threshold)) >= recall:
            return quantiser
    logger.warning(
        "The tables miss the wanted recall; %.3f of the sampled pairs at the threshold meet.",
        sample_recall,
    )
    return quantiser


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""

    def orthogonalise(matrix: np.ndarray) -> np.ndarray:
        left, _, right = np.linalg.svd(matrix, full_matrices=False)
        return left @ right

    rotation = orthogonalise(rng.standard_normal((points.shape[1], ROTATION_BITS)))
    for _ in range(iterations):
        # Regularise towards the previous rotation to constrain directions that the points do not span.
        rotation = orthogonalise(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
    return rotation


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalised rows. Shorter vectors are zero-padded to `dim`; longer ones wrap around."""
    values, offsets = to_ragged(vectors)
    rows = offsets_to_row_indices(offsets)
    scaled = values / np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    flat_indices = rows * dim + (np.arange(len(values)) - offsets[rows]) % dim
    matrix = np.bincount(flat_indices, scaled, len(vectors) * dim).reshape(-1, dim)
    return _normalise_rows(matrix)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _simulate_neighbours(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by arccos(`cosine`) towards another, since real differences follow the data distribution."""
    directions = rng.permutation(unit_vectors) + 1e-3 * rng.standard_normal(
        unit_vectors.shape
    )
    directions -= unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * _normalise_rows(directions)


def _expected_recall(quantiser: Quantiser, threshold: float) -> float:
    """Return the expected recall for pairs at the threshold, assuming random hyperplanes."""
    collision_prob = (1 - np.arccos(threshold) / np.pi) ** quantiser.key_bits
    return 1 - (1 - collision_prob) ** (
        quantiser.projection.shape[1] // quantiser.key_bits
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _index(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Compute each vector's key in every hash table. Each combination of label and dimension has its own tables."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(
                np.full(len(batch), quantiser.projection.shape[1]), _BITS_PER_BATCH
            ):
                substrings = quantiser.table_keys(
                    to_unit_vectors(batch["content"][chunk], len(quantiser.centre))
                )
                table_ids = hash_pairs(
                    batch["space"][chunk].to_numpy()[:, None],
                    np.arange(substrings.shape[1]),
                )
                ids = np.repeat(batch["id"][chunk].to_numpy(), substrings.shape[1])
                yield pa.record_batch(
                    build_salted_keys(hash_pairs(table_ids, substrings).ravel(), ids)
                )

    namespace = xxhash64("label", array_size("content")).alias("space")
    return vectors.select("id", namespace, "content").mapInArrow(
        index_partition, SALTED_KEYS_SCHEMA
    )


def _rerank(
    left: pa.ChunkedArray, right: pa.ChunkedArray, threshold: float
) -> np.ndarray:
    labels, vectors = pa.concat_arrays(left.chunks + right.chunks).flatten()
    dims = np.diff(to_ragged(vectors)[1])
    unit_vectors = to_unit_vectors(vectors, dims.max())
    namespaces = labels.dictionary_encode().indices.to_numpy() * (dims.max() + 1) + dims
    n_left = len(left)
    return (
        unit_vectors[:n_left] @ unit_vectors[n_left:].T >= threshold
    ) & np.equal.outer(namespaces[:n_left], namespaces[n_left:])
