"""Test every job with an exact result against its reference SQL on stored, edge-case and empty tables."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from sluiceway.jobs.upgrades import saved_state_upgrade
from sluiceway.plans.pieces import MIN_CHUNK_ROWS_SETTING
from sluiceway.session import session_settings
from sluiceway.streaming.runs import MIN_BATCHES_SETTING
from tests.exact_jobs import EXACT_JOBS
from tests.support import to_multiset, query

SETTINGS_BY_DATASET = {
    "stored_dir": {},
    "awkward_dir": {MIN_CHUNK_ROWS_SETTING: 10, MIN_BATCHES_SETTING: 3},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases four at a time, since a job on small tables leaves most cores idle."""

    def run_job(job, data_dir, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            result_df = job(session, data_dir)
            return result_df.columns, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, dataset): pool.submit(
            run_job, job, request.getfixturevalue(dataset), SETTINGS_BY_DATASET[dataset]
        )
        for job, dataset in ((case["job"], case["tables"]) for case in cases)
        if dataset != "stored_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, results, job, tables):
    expected_columns, expected_rows = query(
        request.getfixturevalue(tables), EXACT_JOBS[job]
    )
    columns, rows = results[job, tables].result()
    assert columns == expected_columns
    assert rows == Counter(expected_rows)
    # The edge-case data ends before the upgrade point; the savepoint tests move that point into the data's range.
    assert (
        rows
        or tables == "empty_dir"
        or (job, tables) == (saved_state_upgrade, "awkward_dir")
    )
