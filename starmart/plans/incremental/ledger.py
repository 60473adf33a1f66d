"""Track the changes a job has already applied and identify the new ones in each batch."""

from collections.abc import Callable, Iterable, Sequence
from functools import wraps
from threading import RLock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import map_concurrently
from starmart.operators.changes import (
    apply_changes,
    is_delete,
    filter_newer_changes,
    get_latest_changes,
)
from starmart.operators.frames import union_all
from starmart.operators.keysets import KeySet
from starmart.sources.schemas import SourceTable, Table
from starmart.sources.scratch import materialize
from starmart.sources.store import Store, Upsert
from starmart.sources.tables import read_tables


def _locked_cached_property(build: Callable[["ChangeLoad"], DataFrame]) -> property:
    """Create a thread-safe cached property that is computed only once, even across concurrent refreshes."""

    @wraps(build)
    def getter(load: "ChangeLoad") -> DataFrame:
        with load._lock:
            if build not in load._built:
                load._built[build] = build(load)
            return load._built[build]

    return property(getter)


class ChangeLoad:
    """The state of one table before and after applying a batch from its change feed.

    The `ledger` table stores the latest change applied to each key. Deletes are kept as tombstones, so an
    older, late-arriving change cannot restore a deleted row. Committing `record()` atomically with the
    load's other writes gives exactly-once semantics.
    """

    def __init__(
        self,
        store: Store,
        ledger: str,
        table: Table,
        snapshot: DataFrame,
        feed: DataFrame,
    ):
        self.snapshot = snapshot
        self._ledger, self._key = ledger, table.key
        self._lock, self._built = RLock(), {}
        self._applied = store.read(ledger) if ledger in store else None
        self.fresh = materialize(
            get_latest_changes(feed.drop("published_at"), table.key)
        )
        if self._applied is not None:
            self.fresh = materialize(
                filter_newer_changes(
                    self.fresh, store.matching(ledger, self.fresh, table.key), table.key
                )
            )
        self.has_news = not self.fresh.isEmpty()

    @_locked_cached_property
    def before(self) -> DataFrame:
        return (
            self.snapshot
            if self._applied is None
            else apply_changes(self.snapshot, self._applied, self._key)
        )

    @_locked_cached_property
    def after(self) -> DataFrame:
        return self.apply_to(self.before) if self.has_news else self.before

    @_locked_cached_property
    def versions(self) -> DataFrame:
        """The union of the snapshot and all changes, used as a join-free skew probe for `after`."""
        dfs = (self.snapshot, self._applied, self.fresh)
        return union_all(
            df.select(*self.snapshot.columns) for df in dfs if df is not None
        )

    @property
    def added(self) -> DataFrame:
        return self.fresh.filter(~is_delete()).select(*self.snapshot.columns)

    @_locked_cached_property
    def removed(self) -> DataFrame:
        """The rows that the load deletes or replaces."""
        previous_rows = self.earlier_rows_of(self.fresh.select(*self._key))
        return materialize(previous_rows) if self.has_news else previous_rows

    def earlier_rows_of(self, keys: DataFrame, null_safe: bool = False) -> DataFrame:
        """Return the pre-load rows that match `keys` on all of its columns. `keys` should be materialized."""
        if keys.isEmpty():
            return self.snapshot.limit(0)
        return KeySet(keys).matching(self.before, null_safe, probe=self.snapshot)

    def apply_to(self, df: DataFrame) -> DataFrame:
        return apply_changes(df, self.fresh, self._key, probe=self.snapshot)

    def keys_changed_in(self, column: str) -> DataFrame:
        """Return the dimension keys that are inserted, deleted or have a changed value in `column`."""
        value_counts = (
            self.removed.unionByName(self.added).groupBy(*self._key, column).count()
        )
        return materialize(
            value_counts.filter("count = 1").select(*self._key).distinct()
        )

    def record(self) -> Upsert:
        return Upsert(self._ledger, self.fresh, self._key)


def read_change_loads(
    store: Store,
    job: str,
    data_dir: str,
    feeds: Sequence[SourceTable],
    change_filter: Column | None = None,
) -> list[ChangeLoad]:
    """Build a `ChangeLoad` per feed against the job's own ledgers, optionally filtered by `change_filter`."""

    def read_load(feed: SourceTable) -> ChangeLoad:
        snapshot, changes = read_tables(store.spark, data_dir, feed.target, feed)
        changes = changes if change_filter is None else changes.filter(change_filter)
        return ChangeLoad(store, f"{job}_{feed.name}", feed.target, snapshot, changes)

    return map_concurrently(store.spark, read_load, feeds)


def build_ledger_upserts(loads: Iterable[ChangeLoad]) -> list[Upsert]:
    return [load.record() for load in loads if load.has_news]
