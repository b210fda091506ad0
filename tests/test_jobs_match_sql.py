"""Tests that every job with reference SQL matches it exactly on typical, edge-case, extreme and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from policyframe.catalog import JOBS, get_reference_sql
from tests.comparing import assert_matches_sql

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, at_scale, tiny_dir, awkward_dir, extreme_dir, empty_dir
):
    """Yield futures for the selected comparisons, run concurrently because each alone leaves most cores idle."""
    scenarios = {
        "ordinary": (spark, tiny_dir),
        "awkward": (at_scale, awkward_dir),
        "extreme": (spark.newSession(), extreme_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def assert_job_matches_sql(name, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, get_reference_sql(JOBS[name])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(assert_job_matches_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "extreme", "empty"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
