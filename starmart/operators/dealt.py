"""Partition rows by key once and reuse that partitioning across aggregations and joins."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from starmart.operators.frames import fits_broadcast, estimate_num_partitions, union_all
from starmart.operators.joins import hot_key_hashes


@dataclass(frozen=True)
class Dealt:
    """A table split into parts with disjoint keys.

    The first part is hash-partitioned by the key, so grouping or joining on it needs no further shuffle.
    Rows with hot keys, if any, form a second part that stays distributed across all tasks.
    """

    key: str
    tasks: int
    hot_hashes: list[int]
    parts: list[DataFrame]

    @classmethod
    def by(
        cls, rows: DataFrame, key: str, probe: DataFrame, *join_tables: DataFrame
    ) -> "Dealt":
        """Partition `rows` using the size and hot keys of the materialized `probe`, plus the size of `join_tables`."""
        hot_hashes = [
            key_hash
            for hashes in hot_key_hashes(probe, key).values()
            for key_hash in hashes
        ]
        return cls(
            key, estimate_num_partitions(probe, *join_tables), hot_hashes, []
        ).alike(rows)

    @property
    def rows(self) -> DataFrame:
        return union_all(self.parts)

    def alike(self, rows: DataFrame) -> "Dealt":
        """Co-partition `rows` with this table."""
        if not self.hot_hashes:
            return replace(self, parts=[rows.repartition(self.tasks, self.key)])
        is_hot = xxhash64(self.key).isin(self.hot_hashes)
        return replace(
            self,
            parts=[
                rows.filter(~is_hot).repartition(self.tasks, self.key),
                rows.filter(is_hot),
            ],
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Dealt":
        """Apply `transform` to each part. It must process each key independently."""
        return replace(self, parts=[transform(part) for part in self.parts])

    def join(self, table: "DataFrame | Dealt", how: str = "inner") -> "Dealt":
        """Inner or left join to a table with few rows per key. A `Dealt` table must be co-partitioned (see `alike`)."""
        regular_part, *hot_parts = (
            table if isinstance(table, Dealt) else self.alike(table)
        ).parts
        pairs = zip(
            self.parts, [regular_part.hint("merge"), *map(broadcast, hot_parts)]
        )
        return replace(
            self, parts=[left.join(right, self.key, how) for left, right in pairs]
        )


def aggregate_per_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    probe: DataFrame,
) -> DataFrame:
    """Shuffle once into partitions of bounded size, then apply `aggregate`, whose grouping must include `key`.

    `probe` provides the size and hot keys. If it is small, `aggregate` runs on `rows` without repartitioning.
    """
    return (
        aggregate(rows)
        if fits_broadcast(probe)
        else Dealt.by(rows, key, probe).map(aggregate).rows
    )


class PartitionedEdges(ExitStack):
    """A partitioned cache of materialized owner-item edges for iterative jobs.

    Within the `with` block, the edges stay partitioned on the executors, so each iteration shuffles only the
    values propagated along them. Partitions lost with an executor are recomputed from the materialized table.
    """

    def __init__(self, edges: DataFrame, owner: str, item: str):
        super().__init__()
        self.stored = edges
        self._owner = owner
        self._item = item

    @cached_property
    def by_owner(self) -> Dealt:
        return self._keep(self._owner)

    def with_items(self, table: DataFrame) -> Dealt:
        """Join the edges to a materialized table with one row per item, co-partitioning the result with `by_owner`."""
        if fits_broadcast(table):
            return self.by_owner.map(
                lambda part: part.join(broadcast(table), self._item)
            )
        return self.by_owner.alike(self._by_item.join(table).rows)

    @cached_property
    def _by_item(self) -> Dealt:
        return self._keep(self._item)

    def _keep(self, key: str) -> Dealt:
        partitioned = Dealt.by(
            self.stored.select(self._owner, self._item), key, self.stored
        )
        cached = partitioned.map(lambda part: part.sortWithinPartitions(key).persist())
        for part in cached.parts:
            self.callback(part.unpersist)
        # Populate the cache eagerly: Spark only uses its partitioning once it is materialized.
        cached.rows.count()
        return cached
