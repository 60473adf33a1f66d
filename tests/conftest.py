import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from tests.faults import Faults
from tests.odd_shop import make_edge_case_tables
from tests.shop import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths by disabling auto-broadcast and partition coalescing.

    Its time zone has a fractional-hour UTC offset, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def supplied() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Shop(tmp_path_factory.mktemp("odd")).add(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Shop(tmp_path_factory.mktemp("empty")).add()


@pytest.fixture
def shop(tmp_path: Path) -> Shop:
    return Shop(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def faults(monkeypatch: pytest.MonkeyPatch) -> Faults:
    return Faults(monkeypatch)


@pytest.fixture
def check_each(
    subtests: pytest.Subtests,
) -> Callable[[Callable[..., None], Iterable[tuple]], None]:
    """Return a runner that checks cases concurrently, since tiny jobs mostly wait, and reports each as a subtest."""

    def run_cases(check: Callable[..., None], cases: Iterable[tuple]) -> None:
        with ThreadPoolExecutor(7) as pool:
            futures = [(case, pool.submit(check, *case)) for case in cases]
        for case, future in futures:
            with subtests.test(repr(case)):
                future.result()

    return run_cases
