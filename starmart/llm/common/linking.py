"""Cluster similar items from their signatures without enumerating candidate pairs.

Items that share a signature are candidates. Near-duplicates share many signatures, so buckets are
first merged into candidate groups, and an item is shuffled once per group instead of once per signature.
Large groups are split into blocks, and each pair of blocks forms a tile that is compared independently.
Each tile returns a spanning forest and link counts, so its output is linear in its row count.

Two kinds of pairs skip comparison. Exact duplicates are collapsed to one representative. Items within
half the distance threshold of a centre form a clique: by the triangle inequality, all are linked.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.common.overlaps import overlap_counts
from starmart.llm.common.repeats import filter_duplicate_keys
from starmart.operators.components import connected_components
from starmart.operators.groups import with_group_totals
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

# Approximate limits per block: the number of items and the total number of values in their contents.
BLOCK_ITEMS = 512
BLOCK_VALUES = 400_000

# Takes the contents of two blocks and returns a boolean matrix marking the pairs within a distance threshold.
Comparison = Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]


def assign_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Assign `groups` to each `id` with a shared signature, so that ids with the same signature share a group.

    `signatures` comes from `build_salted_keys`. A bucket's pivot is its smallest id, and its group is the
    smallest id that shares any bucket with that pivot. Merging stops after one hop so that random
    collisions do not chain unrelated buckets together.
    """
    collisions = materialize(filter_duplicate_keys(signatures))
    pivots = collisions.groupBy("key").agg(F.min("id").alias("pivot"))
    members = materialize(
        skew_safe_join(collisions, pivots, "key").select("id", "pivot").distinct()
    )
    pivot_groups = (
        members.groupBy("id")
        .agg(F.min("pivot").alias("group"))
        .withColumnRenamed("id", "pivot")
    )
    return (
        skew_safe_join(members, pivot_groups, "pivot")
        .groupBy("id")
        .agg(collect_set("group").alias("groups"))
    )


def with_similarity_components(
    items: DataFrame, within_radius: Comparison, within_half_radius: Comparison
) -> DataFrame:
    """Compute each item's `component_id` (smallest reachable id) and `n_links` (number of direct links).

    `items` must be materialized, with a unique `id`, `content` and its `size`, a `fingerprint` shared only
    by exact duplicates, and `groups`. Items without groups may have null `content`, `fingerprint` and
    `groups`. The result retains `id` and `size`. Both comparisons must use the same distance metric.
    """
    candidates = items.filter(col("groups").isNotNull())
    exact_groups = materialize(
        candidates.groupBy("fingerprint").agg(
            F.min("id").alias("leader"), count("*").alias("copies")
        )
    )
    leaders = exact_groups.select(col("leader").alias("id"), "copies").join(
        candidates.drop("content"), "id"
    )
    members = materialize(
        leaders.select("id", "copies", "size", explode("groups").alias("group"))
    )
    contents = candidates.select("id", "content")
    cliques = _find_cliques(members, contents, within_half_radius)
    tiles = _build_tiles(members, cliques, contents).groupBy("group", "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, within_radius),
        "leader long, root long, links long",
    )
    edges = materialize(edges.union(cliques))
    components = connected_components(edges.select("leader", "root")).toDF(
        "leader", "component"
    )
    link_counts = (
        edges.groupBy("leader")
        .agg(F.sum("links").alias("links"))
        .join(components, "leader")
    )
    fingerprint_components = exact_groups.join(link_counts, "leader", "left").select(
        "fingerprint",
        coalesce("component", "leader").alias("component_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    assignments = skew_safe_join(
        candidates.select("id", "fingerprint"), fingerprint_components, "fingerprint"
    )
    return items.join(assignments, "id", "left").select(
        "id",
        "size",
        coalesce("component_id", "id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _count_blocks(counted: Column) -> Column:
    """Return the number of blocks needed for the group members where `counted` is true."""
    n_items = count_if(counted)
    n_values = F.sum(when(counted, col("size")))
    return least(
        ceil(greatest(n_items / BLOCK_ITEMS, n_values / BLOCK_VALUES)), n_items
    )


def _find_cliques(
    members: DataFrame, contents: DataFrame, within_half_radius: Comparison
) -> DataFrame:
    """Return each clique member's `id`, `clique` (smallest member id) and `links` within that clique.

    Each multi-block group samples a centre, and each item is compared with the centre of its largest group.
    """
    aggs = _count_blocks(lit(True)).alias("blocks"), min_by("id", xxhash64("id")).alias(
        "centre"
    )
    large_groups = materialize(
        members.groupBy("group").agg(*aggs).filter(col("blocks") > 1)
    )
    if large_groups.isEmpty():
        return members.limit(0).select(
            "id", col("group").alias("clique"), col("copies").alias("links")
        )

    def filter_near_centre(block: pa.Table) -> pa.Table:
        centre, others = (
            block.filter(pc.field("copies").is_null() == is_centre)
            for is_centre in (True, False)
        )
        is_near = (
            within_half_radius(centre["content"], others["content"])[0]
            if len(others)
            else np.zeros(0, bool)
        )
        return others.select(["id", "copies", "centre"]).filter(is_near)

    largest_group = F.max(struct("blocks", "centre")).alias("largest")
    candidates = (
        skew_safe_join(members, large_groups, "group")
        .groupBy("id", "copies")
        .agg(largest_group)
    )
    candidates = candidates.select(
        "id",
        "copies",
        "largest.centre",
        pmod(xxhash64("id"), "largest.blocks").alias("block"),
    )
    centres = candidates.select(col("centre").alias("id"), "centre", "block").distinct()
    blocks = (
        candidates.unionByName(centres, allowMissingColumns=True)
        .join(contents, "id")
        .groupBy("centre", "block")
    )
    clique_members = materialize(
        blocks.applyInArrow(filter_near_centre, "id long, copies long, centre long")
    )
    with_totals = with_group_totals(
        clique_members, ["centre"], clique=F.min("id"), total=F.sum("copies")
    )
    return materialize(
        with_totals.select(
            "id", "clique", (col("total") - col("copies")).alias("links")
        )
    )


def _build_tiles(
    members: DataFrame, cliques: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return one row per item and tile. Contents are large, so they are joined after blocks are assigned.

    A group's largest clique (its core) occupies the last blocks, which are only paired with non-core blocks.
    """
    members = materialize(members.join(cliques.drop("links"), "id", "left"))
    in_core = col("in_core")
    n_outer = col("outer_blocks")
    n_blocks = col("blocks")
    clique_sizes = members.dropna(subset="clique").groupBy("group", "clique").count()
    cores = clique_sizes.groupBy("group").agg(
        F.max(struct("count", "clique"))["clique"].alias("core")
    )
    flagged = skew_safe_join(members, cores, "group", "left").withColumn(
        "in_core", expr("(clique = core) IS TRUE")
    )
    group_sizes = flagged.groupBy("group").agg(
        count("*").alias("items"),
        _count_blocks(~in_core).alias("outer_blocks"),
        (_count_blocks(~in_core) + _count_blocks(in_core)).alias("blocks"),
    )
    block_id = when(
        in_core, n_outer + pmod(xxhash64("id"), n_blocks - n_outer)
    ).otherwise(pmod(xxhash64("id"), n_outer))
    assignment = struct(
        "group",
        block_id.alias("own"),
        when(in_core, n_outer).otherwise(n_blocks).alias("partners"),
    )
    assignments = (
        skew_safe_join(
            flagged,
            group_sizes.filter((col("items") > 1) & (n_outer > 0)),
            "group",
            probe=members,
        )
        .groupBy("id", "copies", "clique")
        .agg(collect_list(assignment).alias("seats"))
    )
    exploded = assignments.join(contents, "id").select("*", inline("seats"))
    own_block = col("own")
    other_block = col("other")
    return exploded.withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    ).select(
        "group",
        least(own_block, other_block).alias("low"),
        greatest(own_block, other_block).alias("high"),
        (own_block <= other_block).alias("is_left"),
        (own_block >= other_block).alias("is_right"),
        F.filter("seats.group", lambda group: group < col("group")).alias(
            "earlier_groups"
        ),
        coalesce("clique", "id").alias("clique"),
        "id",
        "copies",
        "content",
    )


def _compare_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    """Return each linked item's smallest reachable id and link count within the tile."""
    ids, copies, cliques = (
        tile[name].to_numpy() for name in ("id", "copies", "clique")
    )
    left_rows, right_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    adjacency = np.not_equal.outer(cliques[left_rows], cliques[right_rows])
    if adjacency.any():
        adjacency &= compare(
            tile["content"].take(left_rows), tile["content"].take(right_rows)
        )
    if tile["low"][0] == tile["high"][0]:
        adjacency = np.triu(adjacency, 1)
    earlier_groups = tile["earlier_groups"]
    if adjacency.any() and len(pc.list_flatten(earlier_groups)):
        # Count a pair only in the first group it shares, to avoid double counting.
        adjacency &= (
            overlap_counts(
                earlier_groups.take(left_rows), earlier_groups.take(right_rows)
            )
            == 0
        )

    rows, columns = np.nonzero(adjacency)
    src, dst = left_rows[rows], right_rows[columns]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    has_links = link_counts > 0
    return pa.table(
        {
            "leader": ids[has_links],
            "root": _label_components(ids, src, dst)[has_links],
            "links": link_counts[has_links],
        }
    )


def _label_components(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label the connected components of a small graph. Edge endpoints `src` and `dst` are indices into `ids`."""
    unique_ids, rank = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    src, dst = rank[src], rank[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return unique_ids[parent[rank]]
