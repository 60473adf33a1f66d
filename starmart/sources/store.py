"""A versioned Parquet table store with atomic commits.

Every write goes to a new Parquet folder. A numbered commit file under `_commits` then lists the
folders that make up each table, together with the job's progress marks. Readers rely on that file
alone: a job that fails before committing has changed nothing, and one that fails afterwards resumes
from its marks. Files are never overwritten or deleted, so running queries are unaffected.
Only one job may write to a store at a time.

Tables that are looked up by key are written sorted by key, so lookups can skip most Parquet pages.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from hashlib import sha256
from itertools import groupby
from posixpath import basename, dirname
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from starmart.concurrency import map_concurrently
from starmart.functions.columns import any_of
from starmart.operators.frames import (
    estimate_size_bytes,
    fits_broadcast,
    create_empty_df,
    union_all,
)
from starmart.operators.joins import (
    join_null_safe,
    skew_safe_join,
    materialize_unless_small,
)
from starmart.sources.files import Location
from starmart.sources.scratch import scratch_scope, get_checkpoint_folder

logger = logging.getLogger(__name__)

# Upserts are merged on read until this many are pending. They are then compacted into the base table
# if they reach REWRITE_SHARE of its size, and otherwise into a single upsert folder.
MAX_PENDING_UPSERTS = 16
REWRITE_SHARE = 0.2
# Appends use tiered compaction: this many folders of one tier are merged into one of the next. The folder
# count and write amplification therefore grow only logarithmically with the number of appends.
APPENDS_PER_FOLD = 8
# Number of key ranges a lookup pushes down to limit the scan.
LOOKUP_RANGES = 32

_VERSION = "_version"
_CLEARED = "_cleared"
_SIDE = "split_side"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`, or only the given date `partitions` if specified."""

    table: str
    rows: DataFrame
    partition_by: str | None = None
    partitions: Sequence[date | None] | None = None
    built_from: str | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table, sorted by its lookup `key` if given."""

    table: str
    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Delete the stored rows for every key in `rows` or `cleared`, then insert `rows`."""

    table: str
    rows: DataFrame
    key: Sequence[str]
    cleared: DataFrame | None = None


@dataclass(frozen=True)
class Staged:
    """Overwrite the table with `rows` already written to `folders` by `Store.stage_split`."""

    table: str
    rows: DataFrame
    folders: Sequence[str]


Write = Replace | Append | Upsert | Staged


@dataclass(frozen=True)
class _Layout:
    """The storage layout of one table. Folder paths are relative to the store's root."""

    schema: dict
    folders: list[str]
    partitioned: bool = False
    built_from: str | None = None
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    appends: int = 1


class Store:
    """A snapshot of the tables under `root`, taken at construction and advanced by this instance's commits.

    `root` defaults to a new folder under the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_folder(spark)}/starmart-output-{uuid4().hex}"
        )
        self.marks: dict[str, str | int] = {}
        self._layouts: dict[str, _Layout] = {}
        self._views: dict[str, dict[str, list[str]]] = {}
        self._lock = Lock()
        self._version = self._latest_version()
        if self._version:
            state = json.loads(self._commit_file(self._version).read_text())
            self.marks = state["marks"]
            self._views = state.get("views", {})
            self._layouts = {
                name: _Layout(**layout) for name, layout in state["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._layouts

    @property
    def tables(self) -> list[str]:
        return sorted(self._layouts)

    def folders(self, table: str) -> list[str]:
        """Return a table's active folders. Its other folders are old versions and can be expired."""
        layout = self._layouts[table]
        return self._absolute(layout.folders + layout.upserts)

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a hash that changes whenever any of the tables is written to."""
        names = [basename(folder) for table in tables for folder in self.folders(table)]
        return sha256(" ".join(names).encode()).hexdigest()

    def has_partition(self, table: str, day: date | None) -> bool:
        return table in self and _partition_name(day) in map(
            _parse_partition_value, self._layouts[table].folders
        )

    def built_from(self, table: str) -> str | None:
        """Return the input fingerprint recorded by the table's writer, if any."""
        return self._layouts[table].built_from if table in self else None

    def read(self, table: str) -> DataFrame:
        return self._read(self._layouts[table])

    def matching(
        self, table: str, df: DataFrame, key: Sequence[str], sized: bool = False
    ) -> DataFrame:
        """Return the stored rows whose key appears in `df`.

        Scans of large tables are pruned to ranges covering the values of `df` in the first key column. If the
        table does not exist yet, the result is empty with the schema of `df`. See `skew_safe_join` for `sized`.
        """
        if table not in self:
            return create_empty_df(self.spark, df.schema)
        layout = self._layouts[table]
        keys = materialize_unless_small(df.select(*key).distinct())
        is_small = fits_broadcast(
            self._scan(layout.schema, layout.folders + layout.upserts)
        )
        stored = self._read(
            layout, None if is_small else _build_pushdown_filter(keys, key[0])
        )
        return skew_safe_join(
            stored, keys, key, "left_semi", null_safe=True, sized=sized
        )

    def unseen(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Avoids shuffling a large table for a small `df`."""
        if table not in self:
            return df
        return join_null_safe(
            df, self.matching(table, df, key).select(*key), key, "left_anti"
        )

    def pin(self, mark: str, setting: object) -> None:
        """Record a setting on first use, and raise `ValueError` if the store was built with a different value."""
        if self.marks.setdefault(mark, str(setting)) != str(setting):
            raise ValueError(
                f"{self.root} was built with {mark} = {self.marks[mark]}, not {setting}"
            )

    def ensure(
        self, table: str, built_from: str, build: Callable[[], DataFrame]
    ) -> None:
        """Rebuild a table unless the stored version was built from the same inputs."""
        if self.built_from(table) != built_from:
            with scratch_scope():
                self.commit([Replace(table, build(), built_from=built_from)])

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it as a temporary view of the same name and return it."""
        self.commit([Replace(table, df)])
        stored = self.read(table)
        stored.createOrReplaceTempView(table)
        return stored

    def name_views(self, views: Mapping[str, Mapping[str, list[str]]]) -> None:
        """Register views that track each table's latest version, regardless of which job writes it.

        `views` maps each table to view names and their SQL select lists. A database-qualified name creates
        a persistent catalog view; any other name creates a temporary view in the writing session.
        """
        merged = {
            table: {**self._views.get(table, {}), **views.get(table, {})}
            for table in {*self._views, *views}
        }
        if merged != self._views:
            self._views = merged
            self.commit([])
        self.bind_views(views)

    def bind_views(self, tables: Iterable[str]) -> None:
        """Point the tables' views at their current versions. Every commit does this unless it is interrupted."""
        for table in tables:
            for view, columns in self._views.get(table, {}).items():
                (folder,) = self.folders(table)
                kind = "VIEW" if "." in view else "TEMPORARY VIEW"
                source = quoted(Location(self.spark, folder).uri)
                self.spark.sql(
                    f"CREATE OR REPLACE {kind} {view} AS SELECT {', '.join(columns)} FROM parquet.{source}"
                )

    def stage_split(
        self, df: DataFrame, condition: Column, tables: tuple[str, str]
    ) -> list[Staged]:
        """Stage the rows that match `condition` and the remaining rows as two tables, in a single pass."""
        folder = self._write(
            tables[0], df.withColumn(_SIDE, when(condition, 0).otherwise(1)), _SIDE
        )
        staged = []
        for side, table in enumerate(tables):
            names = Location(
                self.spark, f"{self.root}/{folder}/{_SIDE}={side}"
            ).matches()
            layout = _Layout(
                df.schema.jsonValue(), [f"{folder}/{name}" for name in names]
            )
            staged.append(Staged(table, self._read(layout), layout.folders))
        return staged

    def commit(
        self, writes: Iterable[Write], marks: Mapping[str, str | int] | None = None
    ) -> None:
        """Atomically commit the writes and marks. Each write must target a different table."""
        written = dict(
            map_concurrently(
                self.spark, lambda write: (write.table, self._prepare(write)), writes
            )
        )
        with self._lock:
            version = self._version + 1
            layouts = {**self._layouts, **written}
            marks = {**self.marks, **(marks or {})}
            tables = {name: asdict(layout) for name, layout in layouts.items()}
            state = json.dumps(
                {
                    "version": version,
                    "marks": marks,
                    "tables": tables,
                    "views": self._views,
                }
            )
            self._commit_file(version).create_text(state)
            self._version, self._layouts, self.marks = version, layouts, marks
        logger.info(
            "Committed %s to %s as version %d", ", ".join(written), self.root, version
        )
        self.bind_views(written)

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:012d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no file listing is needed."""
        limit = 1
        while self._commit_file(limit).exists():
            limit *= 2
        return bisect_left(
            range(1, limit),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    def _prepare(self, write: Write) -> _Layout:
        old = self._layouts.get(write.table)
        schema = write.rows.schema.jsonValue()
        if isinstance(write, Staged):
            return _Layout(schema, list(write.folders))
        if isinstance(write, Replace) and write.partition_by:
            return self._prepare_partitions(write, old)
        if isinstance(write, Replace):
            return _Layout(
                schema,
                [self._write(write.table, write.rows)],
                built_from=write.built_from,
            )
        if not old:
            return _Layout(
                schema, [self._write(write.table, write.rows, key=write.key)]
            )
        return (
            self._prepare_upsert(write, old)
            if isinstance(write, Upsert)
            else self._prepare_append(write, old)
        )

    def _prepare_append(self, write: Append, old: _Layout) -> _Layout:
        num_retained = len(old.folders)
        df = write.rows
        appends = old.appends + 1
        while appends % APPENDS_PER_FOLD == 0:
            num_retained = num_retained - (APPENDS_PER_FOLD - 1)
            appends = appends // APPENDS_PER_FOLD
        if folders_to_compact := old.folders[num_retained:]:
            df = self._scan(old.schema, folders_to_compact).unionByName(df)
        folder = self._write(write.table, df, key=write.key)
        return replace(
            old, folders=[*old.folders[:num_retained], folder], appends=old.appends + 1
        )

    def _prepare_partitions(self, write: Replace, old: _Layout | None) -> _Layout:
        # Rebalance to avoid small files while still splitting date partitions that are too large for one task.
        folder = self._write(
            write.table,
            write.rows.hint("rebalance", write.partition_by),
            write.partition_by,
        )
        folders = [
            f"{folder}/{name}"
            for name in Location(self.spark, f"{self.root}/{folder}/*=*").matches()
        ]
        if old and write.partitions is not None:
            replaced = {
                *map(_partition_name, write.partitions),
                *map(_parse_partition_value, folders),
            }
            folders += [
                path
                for path in old.folders
                if _parse_partition_value(path) not in replaced
            ]
        return _Layout(write.rows.schema.jsonValue(), sorted(folders), partitioned=True)

    def _prepare_upsert(self, write: Upsert, old: _Layout) -> _Layout:
        df = write.rows.withColumn(_CLEARED, lit(False))
        if write.cleared is not None:
            tombstones = write.cleared.select(*write.key, lit(True).alias(_CLEARED))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        write_sorted = partial(self._write, write.table, key=write.key)
        folder = write_sorted(df.withColumn(_VERSION, lit(self._version).cast("long")))
        new = replace(old, key=list(write.key), upserts=[*old.upserts, folder])
        if len(new.upserts) < MAX_PENDING_UPSERTS:
            return new
        upsert_bytes, base_bytes = (
            estimate_size_bytes(self._scan(new.schema, paths))
            for paths in (new.upserts, new.folders)
        )
        if upsert_bytes < REWRITE_SHARE * base_bytes:
            return replace(new, upserts=[write_sorted(self._latest_upserts(new))])
        return _Layout(new.schema, [write_sorted(self._read(new))])

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> str:
        folder = f"{table}/{uuid4().hex}"
        df = df.sortWithinPartitions(*key) if key else df
        df.write.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def _read(self, layout: _Layout, key_filter: Column | None = None) -> DataFrame:
        """Read the table with pending upserts applied, optionally filtered by `key_filter`."""
        if not layout.folders:
            return create_empty_df(self.spark, StructType.fromJson(layout.schema))
        if layout.partitioned:
            return union_all(
                self._scan(
                    layout.schema, folders, key_filter, basePath=f"{self.root}/{parent}"
                )
                for parent, folders in groupby(layout.folders, dirname)
            ).select(*StructType.fromJson(layout.schema).names)
        base_df = self._scan(layout.schema, layout.folders, key_filter)
        if not layout.upserts:
            return base_df
        changed_keys = (
            self._scan(layout.schema, layout.upserts, key_filter)
            .select(*layout.key)
            .distinct()
        )
        upserted_df = (
            self._latest_upserts(layout, key_filter)
            .filter(~col(_CLEARED))
            .select(*base_df.columns)
        )
        return join_null_safe(
            base_df, changed_keys, layout.key, "left_anti"
        ).unionByName(upserted_df)

    def _latest_upserts(
        self, layout: _Layout, key_filter: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(layout.schema)
            .add(_CLEARED, "boolean")
            .add(_VERSION, "long")
        )
        upserts = self._scan(schema.jsonValue(), layout.upserts, key_filter)
        latest = upserts.groupBy(*layout.key).agg(F.max(_VERSION).alias(_VERSION))
        return join_null_safe(upserts, latest, latest.columns, "left_semi")

    def _scan(
        self,
        schema: dict,
        folders: Iterable[str],
        key_filter: Column | None = None,
        **options: str,
    ) -> DataFrame:
        df = (
            self.spark.read.schema(StructType.fromJson(schema))
            .options(**options)
            .parquet(*self._absolute(folders))
        )
        return df if key_filter is None else df.filter(key_filter)

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate of literal ranges for Parquet page skipping. It matches null and every value in `column`."""
    value = col(column)
    # Collect timestamps as epoch microseconds, since Python would receive them in ambiguous local time.
    is_timestamp = dict(keys.dtypes)[column] == "timestamp"
    values = keys.select(
        (unix_micros(value) if is_timestamp else value).alias(column)
    ).dropna()
    partitioned = values.repartitionByRange(LOOKUP_RANGES, column).withColumn(
        "_range", spark_partition_id()
    )
    ranges = partitioned.groupBy("_range").agg(F.min(value), F.max(value)).collect()
    to_literal = (lambda micros: timestamp_micros(lit(micros))) if is_timestamp else lit
    return value.isNull() | any_of(
        value.between(to_literal(low), to_literal(high)) for _, low, high in ranges
    )


def _partition_name(day: date | None) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _parse_partition_value(folder: str) -> str:
    return basename(folder).partition("=")[2]
