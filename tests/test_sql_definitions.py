"""Test jobs with SQL definitions, which must match DuckDB's results exactly and run entirely in the JVM."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from herdstats.jobs import discover_jobs
from tests.support import explain_plan

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a (plan, rows) future per selected case. Query planning dominates small jobs, so run them concurrently."""

    def run_job(input_dir: str, name: str):
        result = JOBS[name](spark, input_dir)
        return explain_plan(result), result.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_job, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["empty"])
def test_job_returns_no_rows_for_empty_input(outcomes, tables, name):
    _, actual = outcomes[tables, name].result()
    assert actual.num_rows == 0
