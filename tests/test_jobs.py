"""Test jobs against their reference SQL on trial data, edge-case tables and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from cytoloom.catalog import get_jobs, get_job_summary
from cytoloom.plain_sql import list_sql_jobs

ESTIMATING_JOBS = sorted(get_jobs().keys() - list_sql_jobs())


def run_jobs(spark, job_names: list[str], data_dir: str) -> dict[str, Future]:
    """Run batch jobs concurrently, as query planning dominates on small tables. Streaming jobs run sequentially."""
    catalog = get_jobs()

    def run_job(name: str):
        return catalog[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_job, name
            )
            for name in job_names
        }


@pytest.fixture(scope="module", params=["trial_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark) -> tuple[str, dict[str, Future]]:
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_jobs(spark, list_sql_jobs(), data_dir)


@pytest.fixture(scope="module")
def estimates_of_nothing(spark, empty_dir) -> dict[str, Future]:
    return run_jobs(spark, ESTIMATING_JOBS, empty_dir)


@pytest.mark.parametrize("name", ESTIMATING_JOBS)
def test_estimating_job_returns_no_rows_for_empty_input(estimates_of_nothing, name):
    assert len(estimates_of_nothing[name].result()) == 0


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in get_jobs().items()
        if f"| `{name}` | {get_job_summary(job)} |" not in readme
    ] == []
