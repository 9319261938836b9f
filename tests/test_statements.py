"""Test that each job with a reference SQL query exactly matches that query's result in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from supplytrace.jobs import JOB_PACKAGES, PACKAGE, discover_jobs, get_reference_sql
from tests.comparing import DATASETS, assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


def compare(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            compare,
            large_spark if case["dataset"] == "awkward" else spark,
            JOBS_WITH_SQL[case["name"]],
            request.getfixturevalue(f"{case['dataset']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("dataset", DATASETS)
def test_job_matches_reference_sql(comparisons, dataset, name):
    comparisons[dataset, name].result()


def test_every_sql_file_has_matching_job():
    assert {
        path.stem
        for package in JOB_PACKAGES
        for path in (PACKAGE / package).glob("*.sql")
    } == set(JOBS_WITH_SQL)
