import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.llm.common import linking
from starmart.llm.embeddings import (
    fit_quantiser,
    learn_rotation,
    cluster_near_duplicate_vectors,
)
from tests.compare import values
from tests.llm.corpus import CONFLICTING_COLUMNS, brute_force_components


def table(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )


def test_links_match_brute_force_with_dense_clusters(crowded, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 40)
    rng = np.random.default_rng(8)
    base_vectors = l2_normalize(rng.standard_normal((150, 64)))
    cluster = rotate_to_cosine(
        rng,
        base_vectors[[0] * 170 + [1] * 90],
        np.repeat([0.989, 0.9976], [170, 90])[:, None],
    )
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosine(rng, base_vectors, rng.uniform(0.97, 0.999, (150, 1))),
            cluster,
            cluster[[0] * 30],
        ]
    )
    items = {
        vec_id: (vector, int(rng.random() < 0.2))
        for vec_id, vector in enumerate(rng.permutation(vectors))
    }
    rows = [
        (vec_id, (vector * (1 + vec_id % 2)).tolist(), label)
        for vec_id, (vector, label) in items.items()
    ]

    clusters_df = cluster_near_duplicate_vectors(
        table(crowded, rows), recall=0.9999, sample_rows=200
    )
    expected = brute_force_components(
        items, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    )
    assert values(clusters_df, "vec_id", "component_id", "n_links") == expected
    assert values(clusters_df, "vec_id", "kept") == {
        vec_id: vec_id == row[0] for vec_id, row in expected.items()
    }


@pytest.mark.parametrize(
    ("width", "offset", "key_bits"),
    [(3, 0, 16), (64, 0, 22), (64, 3, 22), (200, 0.5, 34)],
)
def test_held_out_pairs_at_threshold_share_a_bucket(width, offset, key_bits):
    rng = np.random.default_rng(9)
    sample, held_out = l2_normalize(rng.standard_normal((2, 500, width)) + offset)
    quantiser = fit_quantiser(pa.array(list(sample)), key_bits, 0.98, 0.99)
    collisions = quantiser.table_keys(held_out) == quantiser.table_keys(
        rotate_to_cosine(rng, held_out, 0.98)
    )
    assert collisions.any(axis=1).mean() >= 0.95


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_loss():
    points = np.random.default_rng(10).standard_normal((600, 64)) * np.linspace(
        0.1, 2, 64
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(0), iterations)
        for iterations in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(points @ learned).sum() > 1.05 * np.abs(points @ initial).sum()
    assert np.abs((points @ learned > 0).mean(axis=0) - 0.5).max() < 0.1


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2.1e-300], 1),
    ]
    singletons = {vec_id: (vec_id, 0) for vec_id, *_ in rows if vec_id is not None}
    actual = values(
        cluster_near_duplicate_vectors(table(spark, rows)),
        "vec_id",
        "component_id",
        "n_links",
    )
    assert actual == singletons | dict.fromkeys([30, 31, 32], (30, 2))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicate_vectors(table(spark, [])).collect() == []
