"""Check every job that has reference SQL against it on realistic, dirty and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from packlens.cli import JOBS
from packlens.plans.statements import get_sql_path
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
GLOB_INPUT_JOBS = [
    "basket_file_patterns",
    "delimited_file_fields",
    "delimited_file_profile",
]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in JOBS_WITH_SQL + GLOB_INPUT_JOBS
]
EMPTY_INPUT_ROW_COUNTS = {"approx_kpi_percentiles": 65, "repeatable_segments": 8}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Precompute job results for the selected tests in a thread pool to use all cores."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]

    def run_job(name, input_dir):
        result_df = JOBS[name](spark, input_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    pool = ThreadPoolExecutor(4)
    futures = {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, result_of, name, tables):
    assert_matches_sql(
        result_of(name, tables), JOBS[name], request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_run_on_empty_feeds(result_of, name, tables):
    assert result_of(name, tables).count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
