"""Find rows with duplicate keys in a single shuffle, regardless of key skew.

Each shard emits one unsalted row per key to detect duplicates across shards. Rows whose key is duplicated
within the shard are also emitted in small salted groups, so they are detected without a hot partition.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from starmart.llm.common.arrays import hash_pairs, duplicate_run_mask, run_start_mask

SALTED_KEYS_SCHEMA = "key long, salt long, id long"
_ROWS_PER_SALT = 16


def build_salted_keys(
    keys: np.ndarray, ids: np.ndarray, **extra_cols: np.ndarray
) -> dict[str, np.ndarray]:
    """Salt a shard's keys for `filter_duplicate_keys`. Return the `SALTED_KEYS_SCHEMA` columns, then `extra_cols`."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    # Never start a salt group at a key's second or last row, which would isolate a single duplicate.
    is_group_start = (
        (np.arange(len(keys)) % _ROWS_PER_SALT == 0)
        & ~np.roll(is_run_start, 1)
        & ~np.roll(is_run_start, -1)
    )
    salt_groups = np.empty(len(keys), np.int64)
    salt_groups[order] = np.cumsum(is_group_start)
    representatives = np.sort(order[is_run_start])
    duplicates = np.sort(order[duplicate_run_mask(is_run_start)])
    salts = np.concatenate(
        [
            np.zeros(len(representatives), np.uint64),
            hash_pairs(ids[:1], salt_groups[duplicates]) | np.uint64(1),
        ]
    )
    rows = np.concatenate([representatives, duplicates])
    columns = {
        "key": keys[rows].view(np.int64),
        "salt": salts.view(np.int64),
        "id": ids[rows],
    }
    return columns | {name: values[rows] for name, values in extra_cols.items()}


def filter_duplicate_keys(salted_df: DataFrame) -> DataFrame:
    """Return the rows whose key occurs more than once. A row may be returned twice."""
    key_count = count("*").over(Window.partitionBy("key", "salt"))
    return (
        salted_df.withColumn("met", key_count)
        .filter(col("met") > 1)
        .drop("met", "salt")
    )
