"""Weighted PageRank on an item co-occurrence graph, without materializing item-to-item edges.

The edge weight between two items is the number of groups they share. The weighted sum over an item's
neighbours therefore equals the sum of its group totals minus its own contribution, so an iteration
scales with the number of memberships rather than pairs. Memberships are not reshuffled between iterations.

The graph is undirected. With x = score / weight, the PageRank equations become the symmetric,
positive definite system (D - damping * W) x = (1 - damping) / N. The conjugate gradient method solves
it in far fewer iterations than power iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.operators.dealt import PartitionedEdges
from starmart.sources.scratch import materialize

MAX_ITERATIONS = 200


def cooccurrence_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return `item`, `total_weight` and the PageRank `score` for each item with at least one neighbour.

    `memberships` must be a materialized table of distinct (group, item) pairs with `group_size`.
    Iteration stops only once every score is guaranteed to be within the relative `tolerance`.
    """
    with PartitionedEdges(
        memberships.filter(col("group_size") > 1), "group", "item"
    ) as edges:
        return _solve(edges, damping, tolerance)


def _solve(edges: PartitionedEdges, damping: float, tolerance: float) -> DataFrame:
    weight, x, residual, direction, matvec = map(
        col, ("total_weight", "x", "residual", "direction", "image")
    )
    items = edges.stored.groupBy("item").agg(
        count("*").alias("groups"), F.sum(col("group_size") - 1).alias("total_weight")
    )
    # Solve for the scores scaled by N, with an initial guess of zero.
    teleport = 1 - damping
    state = materialize(items).withColumns(
        {"x": lit(0.0), "residual": lit(teleport), "direction": teleport / weight}
    )
    lower_bound = 0.0
    for _ in range(MAX_ITERATIONS):
        state = materialize(_with_matvec_product(edges, state, damping))
        stats = state.agg(
            count("*").alias("items"),
            F.sum(residual * residual / weight).alias("residuals"),
            F.sum(residual * matvec / weight).alias("mixed"),
            F.sum(matvec * matvec / weight).alias("images"),
            F.sum(direction * matvec).alias("curvature"),
            F.min(x).alias("lowest"),
            F.max(F.abs(residual) / (teleport * (1 + lower_bound * weight))).alias(
                "error"
            ),
        ).first()
        # The scores solve the system for `teleport`, the weights for `teleport * weight`. If all x >= lower_bound,
        # a residual within e * teleport * (1 + lower_bound * weight) bounds each relative error by 2e.
        if not stats.residuals or (
            stats.lowest >= lower_bound
            and 2 * stats.error * (1 + tolerance) <= tolerance
        ):
            return state.select(
                "item", weight, (x * weight / max(stats.items, 1)).alias("score")
            )
        alpha = stats.residuals / stats.curvature
        lower_bound = max(0.9 * stats.lowest, 0.0)
        beta = max(
            1 - (2 * alpha * stats.mixed - alpha**2 * stats.images) / stats.residuals,
            0.0,
        )
        state = state.withColumns(
            {"x": x + alpha * direction, "residual": residual - alpha * matvec}
        )
        state = state.withColumn("direction", residual / weight + beta * direction)
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} passes")


def _with_matvec_product(
    edges: PartitionedEdges, state: DataFrame, damping: float
) -> DataFrame:
    """Add an `image` column holding the product of the system matrix and the search `direction`."""
    edges_with_direction = edges.with_items(state.select("item", "direction"))
    group_totals = edges_with_direction.map(
        lambda df: df.groupBy("group").agg(F.sum("direction").alias("total"))
    )
    item_totals = (
        edges.by_owner.join(group_totals)
        .rows.groupBy("item")
        .agg(F.sum("total").alias("total"))
    )
    neighbour_sum = col("total") - col("groups") * col("direction")
    matvec = col("total_weight") * col("direction") - damping * neighbour_sum
    return state.join(item_totals, "item").withColumn("image", matvec).drop("total")
