"""Skew-safe joins between a large DataFrame and a lookup table with one or a few rows per key."""

from collections.abc import Sequence
from functools import lru_cache
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.frames import (
    fits_broadcast,
    fits_hash_table,
    row_count,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from starmart.sources.scratch import materialize

SAMPLED_ROWS_PER_PARTITION = 400
# A key is hot when its rows alone would fill this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.25
# Each hot key is split into salt buckets of about this fraction of a partition, so all hot keys
# together need fewer than 32 replicas per partition.
SPLIT_PARTITION_SHARE = 1 / 16
# Any key beyond this limit has under 0.1% of the rows; it is joined unsalted and left to adaptive execution.
MAX_HOT_KEYS = 1000

_KEY, _SALT = "_lookup_key", "_salt"


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    sized: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without letting a skewed key in `rows` overload a task.

    If `table` is within the broadcast threshold, it is broadcast and `rows` is not shuffled. Otherwise,
    hot keys are detected by sampling. Their rows are salted by input partition id and the `spread_by`
    columns, and the matching rows of `table` are replicated according to each key's frequency. Unlike
    a random salt, this sends a row to the same partition when its task is retried. The choice of hot
    keys never affects the result.

    The sample is drawn from `probe` (default: `rows`). Pass a materialized table with the same keys when
    `rows` is a stream or expensive to compute. Filter `rows` before the call: Spark does not push
    filters down past the salt.

    With `sized`, the partition count scales with the row counts of `probe` and `table` to bound task memory.
    For the same reason, a table within the broadcast threshold is still shuffled if it is large uncompressed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join = join_null_safe if null_safe else DataFrame.join
    if fits_broadcast(table):
        if not sized or fits_hash_table(table):
            return join(rows, table, keys, how)
        table = table.hint("merge")
    probe = rows if probe is None else probe

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if not sized:
            return join(left, right, join_keys, how)
        if null_safe:
            # A null-safe comparison would trigger another shuffle. A struct key avoids it and also matches nulls.
            key = struct(*join_keys)
            left, right, join_keys = (
                left.withColumn(_KEY, key),
                right.withColumn(_KEY, key).drop(*join_keys),
                [_KEY],
            )
        left, right = (
            side.repartition(estimate_num_partitions(probe, table), *join_keys)
            for side in (left, right)
        )
        return left.join(right, join_keys, how).drop(_KEY)

    hot_hashes = hot_key_hashes(probe, *keys)
    if not hot_hashes:
        return shuffle_join(rows, table, keys)

    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    num_salts = coalesce(
        *(when(key_hash.isin(hashes), count) for count, hashes in hot_hashes.items()),
        lit(1),
    )
    salted = rows.withColumn(
        _SALT, pmod(xxhash64(spark_partition_id(), *spread_by), num_salts).cast("int")
    )
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted, replicated, [*keys, _SALT]).drop(_SALT)


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize a table unless it is already broadcastable, so that join planning uses its actual size.

    Spark estimates an aggregate to be as large as its input, and would otherwise shuffle the other side of the join.
    """
    return table if fits_broadcast(table) else materialize(table)


@lru_cache(maxsize=16)
def hot_key_hashes(rows: DataFrame, *keys: str) -> dict[int, list[int]]:
    """Return the hashes of keys (including null) that would skew a shuffle, grouped by the number of salts needed.

    Results are cached, so a DataFrame is counted only once and sampled only once per join key.
    """
    sample_size = SAMPLED_ROWS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(*keys).sample(
        sample_size / max(row_count(rows), sample_size), seed=0
    )
    counts = sample.groupBy(xxhash64(*keys).alias("key_hash")).count()
    hot_keys = counts.filter(
        col("count") >= HOT_PARTITION_SHARE * SAMPLED_ROWS_PER_PARTITION
    )
    hashes_by_salt_count: dict[int, list[int]] = {}
    for key_hash, count in (
        hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ):
        num_splits = count / (SPLIT_PARTITION_SHARE * SAMPLED_ROWS_PER_PARTITION)
        hashes_by_salt_count.setdefault(2 ** ceil(log2(num_splits)), []).append(
            key_hash
        )
    return hashes_by_salt_count


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
