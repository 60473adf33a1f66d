"""Exact co-occurrence counts without enumerating all pairs in very large groups.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item excludes ("sets aside") its
largest groups from its prefix, and two items are not paired in a group that both exclude. A group that
contains a large fraction of all items is excluded by all its members and generates no pairs. The
contribution of excluded groups is added back arithmetically, so all counts are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from starmart.functions.numbers import coalesce_zero
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.groups import top_per_group
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

# Groups above this size may be excluded. If not excluded, they are split into blocks of about this
# many members to distribute pair generation across tasks.
BLOCK_SIZE = 256
# Inclusion-exclusion over k excluded groups takes 2^k rows. Up to this limit, that is cheaper than generating pairs.
MAX_SET_ASIDE = 11


class Cooccurrence:
    """Item co-occurrence counts from (group, item) rows. Duplicates are ignored; nulls are not allowed.

    `members` holds each distinct (group, item) with its `group_size`.
    """

    def __init__(self, rows: DataFrame):
        memberships = materialize(rows.toDF("group", "item").distinct())
        self._sizes = memberships.groupBy("group").agg(count("*").alias("group_size"))
        self.members = materialize(skew_safe_join(memberships, self._sizes, "group"))

    def group_count(self) -> Column:
        return self._sizes.agg(count("*")).scalar()

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return pairs a < b sharing at least `min_shared` groups, with shared and per-item group counts."""
        # A frequent pair shares more groups than an item can exclude, so it is still generated at least once.
        items = self._items(
            min_groups=min_shared, set_aside=min(min_shared - 1, MAX_SET_ASIDE)
        )
        pairs = self._met_pairs(items).withColumn("shared", col("met") + col("skipped"))
        return pairs.filter(col("shared") >= min_shared).select(
            "a", "b", "shared", "groups_a", "groups_b"
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct other items that each item shares a group with."""
        items = self._items(min_groups=1, set_aside=MAX_SET_ASIDE)
        unskipped_pairs = self._met_pairs(items).filter(col("skipped") == 0)
        unskipped_counts = (
            unskipped_pairs.select(explode(array("a", "b")).alias("item"))
            .groupBy("item")
            .count()
        )

        # Items with the same excluded groups form an equivalence class. Count its partners in those groups by
        # inclusion-exclusion: add the items in each group, subtract those in each pair of groups, and so on.
        items_with_exclusions = items.filter(size("aside") > 0)
        subset_masks = explode(
            sequence(lit(1), F.pow(2, size("aside")).cast("int") - 1)
        )
        subset = F.filter("aside", lambda _, index: bit_get("choice", index) == 1)
        class_subsets = (
            items_with_exclusions.groupBy("aside")
            .count()
            .withColumn("choice", subset_masks)
        )
        class_subsets = materialize(class_subsets.withColumn("subset", subset))
        subset_counts = class_subsets.groupBy("subset").agg(
            (F.sum("count") - 1).alias("others")
        )
        signed_count = when(size("subset") % 2 == 1, col("others")).otherwise(
            -col("others")
        )
        class_counts = (
            skew_safe_join(class_subsets, subset_counts, "subset")
            .groupBy("aside")
            .agg(F.sum(signed_count).alias("skipped"))
        )
        partner_count = coalesce_zero("skipped") + coalesce_zero("count")
        return (
            skew_safe_join(items_with_exclusions, class_counts, "aside")
            .join(unskipped_counts, "item", "full")
            .select("item", partner_count.alias("partners"))
        )

    def _items(self, min_groups: int, set_aside: int) -> DataFrame:
        """Return items in at least `min_groups` groups, with their group count (`groups`) and excluded groups (`aside`)."""
        large_groups = self.members.filter(col("group_size") > BLOCK_SIZE)
        largest_groups = top_per_group(
            large_groups, ["item"], [desc("group_size"), "group"], set_aside, "place"
        )
        excluded_groups = largest_groups.groupBy("item").agg(
            sort_array(collect_list("group")).alias("aside")
        )
        counts = (
            self.members.groupBy("item")
            .agg(count("*").alias("groups"))
            .filter(col("groups") >= min_groups)
        )
        return materialize(
            counts.join(excluded_groups, "item", "left").withColumn(
                "aside", coalesce("aside", array())
            )
        )

    def _met_pairs(self, items: DataFrame) -> DataFrame:
        """Generate candidate pairs a < b, counting groups that produced the pair (`met`) or that both exclude (`skipped`)."""
        memberships = skew_safe_join(
            self.members.filter(col("group_size") > 1),
            items.select("item", "aside"),
            "item",
        )
        memberships = memberships.withColumns(
            {
                "resting": array_contains("aside", col("group")),
                "blocks": ceil(col("group_size") / BLOCK_SIZE),
            }
        )
        bucketed = memberships.select(
            "group",
            pmod(xxhash64("item"), "blocks").alias("block"),
            col("item").alias("host"),
            "resting",
        )
        replicated = memberships.filter(~col("resting")).select(
            "group",
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
            col("item").alias("guest"),
        )
        # The join fans out, so fix the partition count to stop AQE from coalescing its small input partitions.
        join_keys = ["group", "block"]
        num_partitions = get_shuffle_partitions(memberships.sparkSession)
        joined = replicated.repartition(num_partitions, *join_keys).join(
            bucketed.repartition(num_partitions, *join_keys), join_keys
        )
        pairs = (
            joined.filter(col("resting") | (col("guest") < col("host")))
            .groupBy(
                least("guest", "host").alias("a"), greatest("guest", "host").alias("b")
            )
            .agg(count("*").alias("met"))
        )
        for side in "ab":
            side_items = items.toDF(side, f"groups_{side}", f"aside_{side}")
            pairs = skew_safe_join(
                pairs,
                side_items,
                side,
                probe=self.members.select(col("item").alias(side)),
            )
        return pairs.withColumn("skipped", size(array_intersect("aside_a", "aside_b")))
