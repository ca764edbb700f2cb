"""Tests that order-dependent jobs read a table in place when its files arrived in the required sort order."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluiceway.jobs import discover_jobs
from sluiceway.jobs.common import ARRIVAL_ORDER, SEQ_ORDER
from sluiceway.streaming.replay import Replay, are_files_ordered
from tests.exact_jobs import EXACT_JOBS
from tests.support import to_multiset, query

NUM_FILES = 4
JOBS = {
    SEQ_ORDER: [
        "running_level_total",
        "running_top_numbers",
        "word_count_running",
        "top_jumping_sensors",
        "event_time_timers",
        "late_window_revisions",
        "cancellable_event_timers",
    ],
    ARRIVAL_ORDER: [
        "arrival_window_sum",
        "idle_shard_windows",
        "session_windows",
        "silent_sensor_alerts",
        "window_custom_accumulator",
    ],
}


def land(folder, name, arrow_table, mtime_offset):
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table, folder / f"{name}.parquet")
    os.utime(folder / f"{name}.parquet", (1_700_000_000 + mtime_offset,) * 2)


def write_ordered_files(data_dir, output_dir, order):
    for name in (
        "readings.parquet",
        "sensor_lines.parquet",
        "number_lines.parquet",
        "text_lines.parquet",
    ):
        sorted_table = pq.read_table(Path(data_dir, name)).sort_by(
            [(column, "ascending") for column in order]
        )
        rows_per_file = sorted_table.num_rows // NUM_FILES + 1
        for part in range(NUM_FILES):
            land(
                output_dir / name,
                f"part-{part}",
                sorted_table.slice(part * rows_per_file, rows_per_file),
                part,
            )
    return str(output_dir)


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        pytest.param(
            [("a", [2, 1], 0), ("b", [], 1), ("c", [4, 3], 2)], True, id="in order"
        ),
        pytest.param(
            [("a b", [None, 1], 0), ("a!b", [2], 1), ("a+b", [3], 2)],
            True,
            id="odd names",
        ),
        pytest.param([("a", [1, 9], 0), ("b", [5, 10], 1)], False, id="overlapping"),
        pytest.param([("a", [1, 2], 0), ("b", [2, 3], 1)], False, id="tied rows"),
        pytest.param([("a", [1], 0), ("b", [None, 2], 1)], False, id="late null"),
        pytest.param([("a", [1], 0), ("b", [2], 0)], False, id="landed together"),
        pytest.param([("a", [1], 1), ("b", [2], 0)], False, id="landed backwards"),
    ],
)
def test_ordered_files_require_strictly_increasing_ranges_and_mtimes(
    spark, tmp_path, files, expected
):
    for name, values, mtime_offset in files:
        land(
            tmp_path,
            name,
            pa.table({"seq": pa.array(values, pa.int64())}),
            mtime_offset,
        )
    assert are_files_ordered(spark.read.parquet(str(tmp_path)), SEQ_ORDER) == expected


@pytest.mark.parametrize("order", JOBS, ids="-".join)
def test_jobs_match_reference_sql_without_copying_input(
    spark, awkward_dir, tmp_path, monkeypatch, order
):
    data_dir = write_ordered_files(awkward_dir, tmp_path, order)
    jobs = [discover_jobs()[name] for name in JOBS[order]]
    monkeypatch.setattr(
        Replay, "__init__", lambda *_: pytest.fail("the table was copied")
    )
    with ThreadPoolExecutor(len(jobs)) as pool:
        results = pool.map(
            lambda job: to_multiset(job(spark.newSession(), data_dir)), jobs
        )
    for job, rows in zip(jobs, results):
        assert rows and rows == Counter(
            query(awkward_dir, EXACT_JOBS[job])[1]
        ), job.__name__
