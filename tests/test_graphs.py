"""Compare connected components, co-occurrence counts and PageRank with brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.operators.components import connected_components
from starmart.operators.cooccurrence import Cooccurrence
from starmart.plans.products.baskets import copurchase_rank
from tests.compare import query, values


def count_pairs(memberships) -> Counter:
    items_by_group = defaultdict(set)
    for group, item in memberships:
        items_by_group[group].add(item)
    return Counter(
        pair
        for items in items_by_group.values()
        for pair in combinations(sorted(items), 2)
    )


@pytest.fixture(scope="module")
def memberships():
    """Return (group, item) rows, with some duplicates, for four groups larger than one block and many small groups."""
    rng = Random(0)
    sizes = [330, 320, 300, 280] + [rng.randint(1, 6) for _ in range(200)]
    rows = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(400), size)
    ]
    return rows + rows[::7]


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = Random(0).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    actual = values(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node",
        "component",
    )
    assert actual == {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([999, *range(500, 600)], 500),
        1: 1,
        2: 1,
    }


def test_pair_counts_are_exact(spark, memberships, check_each):
    def check_pair_counts(min_shared):
        cooccurrence = Cooccurrence(
            spark.createDataFrame(memberships, "g long, i long")
        )
        actual = {
            (row.a, row.b): row.shared
            for row in cooccurrence.frequent_pairs(min_shared).toPandas().itertuples()
        }
        assert actual == {
            pair: count
            for pair, count in count_pairs(memberships).items()
            if count >= min_shared
        }

    check_each(check_pair_counts, [(1,), (2,), (3,), (4,)])


def test_partner_counts_are_exact(spark, memberships):
    partners_df = Cooccurrence(
        spark.createDataFrame(memberships, "g long, i long")
    ).partner_counts()
    assert values(partners_df, "item", "partners") == Counter(
        item for pair in count_pairs(memberships) for item in pair
    )


def test_counts_group_with_five_billion_pairs_without_enumerating_pairs(spark):
    cooccurrence = Cooccurrence(spark.range(100_000).select(lit("bulk"), "id"))
    assert cooccurrence.frequent_pairs(3).isEmpty()
    assert values(
        cooccurrence.partner_counts().groupBy("partners").count(), "partners", "count"
    ) == {99_999: 100_000}


def test_counts_large_overlapping_groups_without_enumerating_pairs(spark):
    # Group g contains 50,000 items starting at 10,000 * g, so the five groups span nine blocks of 10,000 items.
    memberships_df = spark.range(250_000).selectExpr(
        "id % 5", "id % 5 * 10000 + id div 5"
    )
    blocks_df = (
        Cooccurrence(memberships_df)
        .partner_counts()
        .selectExpr("item div 10000 AS block", "partners")
        .distinct()
    )
    assert values(blocks_df, "block", "partners") == {
        block: (9 - abs(block - 4)) * 10_000 - 1 for block in range(9)
    }


def test_items_below_min_support_are_never_paired(spark):
    assert (
        Cooccurrence(spark.range(14 * 30_000).selectExpr("id % 14", "id div 14"))
        .frequent_pairs(15)
        .isEmpty()
    )


@pytest.mark.parametrize("data", ["supplied", "odd"])
def test_copurchase_rank_solves_the_pagerank_equations(
    spark, crowded, supplied, odd_dir, data
):
    session, data_dir = (
        (crowded, odd_dir) if data == "odd" else (spark, supplied / "sf0.001")
    )
    order_lines = query(
        data_dir,
        "SELECT order_number, product_key FROM fact_sales JOIN dim_products USING (product_key)",
    )
    pair_counts = count_pairs(
        row.values() for row in order_lines.drop_null().to_pylist()
    )
    node_index = {
        key: idx
        for idx, key in enumerate({key for pair in pair_counts for key in pair})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = count
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )

    actual = values(
        copurchase_rank(session, data_dir),
        "product_key",
        "neighbours",
        "total_weight",
        "score",
    )
    assert actual == {
        key: (
            np.count_nonzero(weights[idx]),
            weights[idx].sum(),
            pytest.approx(scores[idx], rel=0.001),
        )
        for key, idx in node_index.items()
    }
