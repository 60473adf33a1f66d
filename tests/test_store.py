from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from starmart.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from starmart.sources.store import Append, Replace, Store, Upsert
from tests.compare import values


def make_labelled_rows(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", lit(label))


def test_interrupted_commit_leaves_tables_and_marks_unchanged(spark, out_dir, faults):
    Store(spark, out_dir).commit(
        [Replace("a", spark.range(1)), Append("b", spark.range(1))], {"load": 1}
    )
    with faults.stop(out_dir, at_commit=1):
        Store(spark, out_dir).commit(
            [Replace("a", spark.range(5)), Append("b", spark.range(5))], {"load": 2}
        )
    store = Store(spark, out_dir)
    assert (store.read("a").count(), store.read("b").count(), store.marks) == (
        1,
        1,
        {"load": 1},
    )


def test_failed_write_aborts_entire_commit(spark, out_dir):
    failing_df = spark.range(1).select(raise_error("bad row").cast("int").alias("id"))
    with pytest.raises(Exception, match="bad row"):
        Store(spark, out_dir).commit(
            [Replace("good", spark.range(1)), Replace("bad", failing_df)]
        )
    assert Store(spark, out_dir).tables == []


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out_dir):
    snapshot_df = Store(spark, out_dir).publish("numbers", spark.range(2))
    Store(spark, out_dir).publish("numbers", spark.range(7))
    assert (snapshot_df.count(), spark.table("numbers").count()) == (2, 7)


def test_concurrent_commit_is_rejected(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.commit([], {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit([], {"writer": 2})
    assert Store(spark, out_dir).marks == {"writer": 1}


@pytest.mark.parametrize("size", [10, 50_000])
def test_upsert_results_are_unchanged_by_compaction(spark, out_dir, monkeypatch, size):
    monkeypatch.setattr("starmart.sources.store.MAX_PENDING_UPSERTS", 2)
    store = Store(spark, out_dir)
    store.commit([Upsert("t", make_labelled_rows(spark, 0, size, "first"), ["id"])])
    expected = dict.fromkeys(range(size), "first")
    for step in range(1, 4):
        df = make_labelled_rows(spark, step, step + 3, f"step {step}")
        delete_keys = spark.range(step + 3, step + 4)
        store.commit([Upsert("t", df, ["id"], delete_keys)])
        expected.update(dict.fromkeys(range(step, step + 3), f"step {step}"))
        del expected[step + 3]
        assert values(Store(spark, out_dir).read("t"), "id", "label") == expected
    assert len(store.folders("t")) <= 2


def test_small_appends_are_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr("starmart.sources.store.APPENDS_PER_FOLD", 3)
    folder_counts = []
    for batch in range(19):
        store = Store(spark, out_dir)
        store.commit(
            [Append("t", make_labelled_rows(spark, batch, batch + 1, "x"), ["id"])]
        )
        folder_counts.append(len(store.folders("t")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert values(Store(spark, out_dir).read("t"), "id", "label") == dict.fromkeys(
        range(19), "x"
    )


def test_sparse_key_lookup_avoids_full_table_scan(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store = Store(session, out_dir)
    store.commit(
        [
            Upsert(
                "t",
                session.range(10**6, numPartitions=1).selectExpr(
                    "id * 7919 % 1000000 AS id"
                ),
                ["id"],
            )
        ]
    )
    matched_df = store.matching("t", session.range(5, 10**6, 999_990), ["id"])
    assert sorted(matched_df.collect()) == [(5,), (999_995,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10**5


def test_empty_overwrite_clears_target_partition_and_preserves_null_partition(
    spark, out_dir
):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    df = spark.createDataFrame(
        [(january, 1), (february, 2), (None, 3)], "day date, value int"
    )
    store = Store(spark, out_dir)
    store.commit([Replace("t", df, "day")])
    store.commit([Replace("t", df.limit(0), "day", [january])])
    assert values(store.read("t"), "day", "value") == {february: 2, None: 3}


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_outlive_scope_defers_cleanup_to_parent_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        with scratch_scope():
            result_df = materialize(materialize(spark.range(3)), outlive_scope=True)
        assert (
            result_df.count() == 3
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
