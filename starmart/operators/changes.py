"""Apply change data capture (CDC) feeds whose events may be late, duplicated or out of order.

Each key resolves to its latest change, with ties broken by the highest `change_id`. Because this
is a maximum, the result is unaffected by delivery order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from starmart.operators.groups import latest_per_key
from starmart.operators.keysets import KeySet

PRECEDENCE = ("changed_at", "change_id")


def is_insert() -> Column:
    return col("op") == "insert"


def is_delete() -> Column:
    return col("op") == "delete"


def get_latest_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key, including deletes. Changes with a null in any key column are dropped."""
    return latest_per_key(feed.dropna(subset=list(key)), key, PRECEDENCE)


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep changes that are newer than the last one applied to their key, or whose key has none applied."""
    version = struct(*PRECEDENCE)
    joined = latest_changes.join(
        applied_changes.select(*key, version.alias("_applied")), list(key), "left"
    )
    return joined.filter(col("_applied").isNull() | (version > col("_applied"))).drop(
        "_applied"
    )


def apply_changes(
    rows: DataFrame,
    latest_changes: DataFrame,
    key: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows for each changed key."""
    unchanged = KeySet(latest_changes.select(*key)).others(rows, probe)
    return unchanged.select(*rows.columns).unionByName(
        latest_changes.filter(~is_delete()).select(*rows.columns)
    )
