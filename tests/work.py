"""Measure the rows shuffled by a block of code, using a Spark event log scoped to that block."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession, scratch: Path) -> Iterator[list[int]]:
    """Yield a list that is populated with each task's shuffle read record count when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(mkdtemp(dir=scratch))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    records_per_task: list[int] = []
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield records_per_task
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    records_per_task.extend(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )
