"""Compare the distributed window operators with Spark's built-in single-task window functions."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    last,
    lead,
    ntile,
    row_number,
    spark_partition_id,
    when,
)

from starmart.operators import ordered
from starmart.operators.groups import top_per_group
from starmart.operators.tiles import with_tiles
from tests.compare import assert_tables_equal


def make_tied_rows(spark, count):
    """Build a skewed DataFrame with many ties and nulls. One group has about half the rows; most others are tiny."""
    rng = Random(count)

    def make_row(key):
        group = rng.choice(
            [
                "big",
                "big",
                "big",
                None,
                f"a{rng.randrange(40)}",
                f"z{rng.randrange(40)}",
            ]
        )
        return (
            key,
            group,
            rng.choice(
                [None, Decimal(5), Decimal(5), Decimal(rng.randint(-300, 300)) / 100]
            ),
        )

    keys = rng.sample(range(-count, count), count)
    return spark.createDataFrame(
        [make_row(key) for key in keys], "key long, grp string, value decimal(38,2)"
    )


@pytest.mark.parametrize("partition_by", [[], ["grp"]])
@pytest.mark.parametrize(
    ("session", "count"),
    [("spark", 400), ("crowded", 400), ("crowded", 2), ("crowded", 0)],
)
def test_ordered_windows_match_builtin_windows(request, session, count, partition_by):
    df = make_tied_rows(request.getfixturevalue(session), count)
    order_by = [desc_nulls_first("value"), "key"]
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    sparse_key = when(col("key") % 97 == 0, col("key"))
    actual_df = ordered.with_ordered_windows(
        df,
        order_by,
        partition_by,
        position=ordered.row_number(),
        running=ordered.running_sum("value"),
        total=ordered.total("value"),
        before=ordered.last_preceding_value(sparse_key),
        final=ordered.last_group_value(sparse_key),
        following=ordered.lead_value("key"),
    )
    expected = {
        "position": row_number().over(window).cast("long"),
        "running": F.sum("value").over(window),
        "total": F.sum("value").over(window.rowsBetween(start, end)),
        "before": last(sparse_key, True).over(window.rowsBetween(start, -1)),
        "final": last(sparse_key, True).over(window.rowsBetween(start, end)),
        "following": lead("key").over(window),
    }
    assert_tables_equal(actual_df, df.withColumns(expected))


def test_tied_values_in_one_group_are_distributed_across_partitions(crowded):
    df = crowded.range(3000).withColumns({"grp": col("id") * 0, "value": col("id") * 0})
    ranked_df = ordered.with_ordered_windows(
        df, ["value", "id"], ["grp"], position=ordered.row_number()
    )
    row_counts = (
        ranked_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    assert max(row_counts.to_pylist()) < 1500


@pytest.mark.parametrize(
    ("session", "count", "tiles", "partition_by"),
    [
        ("spark", 403, 5, ["grp"]),
        ("crowded", 403, 5, ["grp"]),
        ("crowded", 403, 10, []),
        ("crowded", 7, 5, []),
        ("crowded", 3, 5, []),
        ("crowded", 3, 1, []),
        ("crowded", 0, 5, []),
    ],
)
def test_with_tiles_matches_ntile(request, session, count, tiles, partition_by):
    df = make_tied_rows(request.getfixturevalue(session), count)
    measures = {"by_value": col("value"), "by_remainder": col("key") % 3}
    window = Window.partitionBy(*partition_by)
    expected = {
        name: ntile(tiles).over(window.orderBy(measure, "key"))
        for name, measure in measures.items()
    }
    assert_tables_equal(
        with_tiles(df, measures, "key", tiles, partition_by), df.withColumns(expected)
    )


@pytest.mark.parametrize("limit", [3, 50])
def test_top_per_group_matches_row_number_filter(crowded, limit):
    df = make_tied_rows(crowded, 400)
    order_by = [desc("value"), "key"]
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("grp").orderBy(*order_by))
    )
    assert_tables_equal(
        top_per_group(df, ["grp"], order_by, limit, "rank"),
        ranked_df.filter(col("rank") <= limit),
    )
