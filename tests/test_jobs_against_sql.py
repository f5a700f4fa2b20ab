"""Tests that every job with a reference SQL query returns the same result as that query."""

import importlib
import pkgutil
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import dipstick
from dipstick.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    force_skew_splitting,
    get_physical_plan,
    force_large_table_plans,
    write_tables,
)

SQL_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.walk_packages(dipstick.__path__, "dipstick.")
    if module.name.endswith("_sql")
]
STATEMENTS = {
    job: vars(module)[job.upper()]
    for job in JOBS
    for module in SQL_MODULES
    if job.upper() in vars(module)
}

parametrize_jobs = pytest.mark.parametrize("job", STATEMENTS)


def compare_jobs(spark, data_dir: str, request) -> dict[str, Future]:
    """Compare the selected jobs with their reference SQL concurrently; map each job to a future of its row count."""

    def compare_job(job: str) -> int:
        result_df = JOBS[job](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
            get_physical_plan(result_df),
        )
        return assert_matches_sql(result_df, STATEMENTS[job], data_dir)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(compare_job, job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def realistic_outcomes(spark, fleet, request):
    return compare_jobs(spark, fleet, request)


@pytest.fixture(scope="module")
def awkward_outcomes(spark, awkward_fleet, request):
    with force_skew_splitting(), force_large_table_plans(spark):
        return compare_jobs(spark, awkward_fleet, request)


@pytest.fixture(scope="module")
def empty_outcomes(spark, tmp_path_factory, request):
    return compare_jobs(spark, write_tables(tmp_path_factory.mktemp("empty")), request)


@parametrize_jobs
def test_matches_sql_on_realistic_fleet(realistic_outcomes, job):
    assert realistic_outcomes[job].result() > 0


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_plans(awkward_outcomes, job):
    assert awkward_outcomes[job].result() > 0


@parametrize_jobs
def test_matches_sql_on_empty_tables(empty_outcomes, job):
    assert empty_outcomes[job].result() == 0 or job in (
        "data_dictionary",
        "scheduled_refresh",
    )
