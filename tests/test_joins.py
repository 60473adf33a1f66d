import pytest
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.operators.groups import with_group_totals
from starmart.operators.joins import hot_key_hashes, join_null_safe, skew_safe_join
from starmart.operators.tallies import IncrementalAggregate
from tests.compare import assert_tables_equal, values


@pytest.fixture
def skewed(crowded):
    """A DataFrame where a third of the rows have key 0 and another third have a null key."""
    bucket = col("id") % 3
    return crowded.range(6000, numPartitions=12).withColumn(
        "key", when(bucket == 0, 0).when(bucket == 1, col("id"))
    )


@pytest.fixture
def table(crowded):
    return crowded.range(3000).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(skewed, table, how):
    assert_tables_equal(
        skew_safe_join(skewed, table, "key", how), skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_sized_skew_safe_join_supports_null_safe_equality(skewed, table, how):
    table = table.withColumn("key", nullif("key", lit(1)))
    joined = skew_safe_join(skewed, table, "key", how, null_safe=True, sized=True)
    assert_tables_equal(joined, join_null_safe(skewed, table, ["key"], how))


def test_skew_safe_join_spreads_hot_and_null_keys_across_partitions(skewed, table):
    rows = (
        skew_safe_join(skewed, table, "key", "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for key in (0, None):
        assert len({row.task for row in rows if row.key == key}) == 3


def test_skew_safe_join_spreads_hot_key_from_single_input_partition(skewed, table):
    joined = skew_safe_join(skewed.coalesce(1), table, "key", spread_by=["id"])
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 0}) == 3


def test_hot_key_replication_is_proportional_to_frequency(crowded):
    df = crowded.range(1200).selectExpr(
        "CASE WHEN id < 800 THEN 0 WHEN id < 900 THEN 1 ELSE id END AS key"
    )
    hashes = values(
        df.filter("key < 2").distinct().withColumn("hash", xxhash64("key")),
        "key",
        "hash",
    )
    assert hot_key_hashes(df, "key") == {32: [hashes[0]], 4: [hashes[1]]}


def test_unrepresentative_probe_does_not_change_join_result(skewed, table, crowded):
    probe = crowded.range(2000).select(lit(4).cast("long").alias("key"))
    assert_tables_equal(
        skew_safe_join(skewed, table, "key", probe=probe), skewed.join(table, "key")
    )


def test_group_totals_treat_null_key_as_separate_group(skewed):
    sizes = values(
        with_group_totals(skewed, ["key"], size=count("*")).drop("id").distinct(),
        "key",
        "size",
    )
    assert (sizes[None], sizes[0], sizes[1]) == (2000, 2000, 1)


def test_incremental_aggregate_drops_empty_groups_and_resets_empty_sums(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "grp string, value int")

    aggregate = IncrementalAggregate(
        ["grp"], {"total": col("value")}, {"large": col("value") > 4}
    )
    before = aggregate.of(
        make_df(("gone", 1), ("nulled", 2), ("nulled", None), ("grown", 5))
    )
    after = aggregate.update(
        before,
        added=make_df(("grown", -5), (None, 7)),
        removed=make_df(("gone", 1), ("nulled", 2)),
    )
    assert_tables_equal(
        after,
        aggregate.of(make_df(("nulled", None), ("grown", 5), ("grown", -5), (None, 7))),
    )
