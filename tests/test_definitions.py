"""Compare each job with its reference SQL, and check that jobs without reference SQL handle empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from starmart.definitions import has_definition
from starmart.jobs import JOBS
from tests.compare import assert_matches_reference

JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_definition(name)]


@pytest.fixture(scope="module")
def folders(supplied, odd_dir, empty_dir) -> dict[str, str]:
    return {"supplied": str(supplied / "sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request, spark, crowded, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. Small jobs spend most of their time waiting, so run them concurrently."""

    def run_job(job: str, data: str) -> pa.Table:
        return JOBS[job](crowded if data == "odd" else spark, folders[data]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (params["job"], params["data"]): pool.submit(run_job, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, job, data):
    assert_matches_reference(results[job, data].result(), folders[data], job)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_input(results, job, data):
    rows = results[job, data].result().to_pylist()
    if job == "dashboard_hub_extracts":
        assert {row["table_name"] for row in rows if row["row_count"]} == {
            "product_hub_efficiency_fit"
        }
    else:
        assert rows == []
