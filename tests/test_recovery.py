"""Tests that jobs return the same result when they crash and restart at every commit."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.jobs import discover_jobs
from sluiceway.storage import Location
from sluiceway.streaming.runs import StreamRun
from tests.exact_jobs import EXACT_JOBS
from tests.support import to_multiset, query_rows

CRASH_MESSAGE = "crashing on purpose"


def inject_write_failures(monkeypatch):
    """Fail each write once, alternating between just after and just before its commit. Return the failed writes."""
    failed_writes = set()
    original_make_empty_file = Location.make_empty_file
    original_play = StreamRun.play

    def make_marker_failing_once(marker):
        write_id = str(marker).rpartition("-")[0]
        if write_id in failed_writes:
            return original_make_empty_file(marker)
        failed_writes.add(write_id)
        if len(failed_writes) % 2:
            original_make_empty_file(marker)
        raise OSError(CRASH_MESSAGE)

    def play_with_retries(run, start, **options):
        while True:
            try:
                return original_play(run, start, **options)
            except StreamingQueryException as exc:
                if CRASH_MESSAGE not in str(exc):
                    raise

    monkeypatch.setattr(Location, "make_empty_file", make_marker_failing_once)
    monkeypatch.setattr(StreamRun, "play", play_with_retries)
    return failed_writes


@pytest.mark.parametrize(
    "name",
    ["count_window_sliding", "event_time_timers", "gate_window_join", "topic_consume"],
)
def test_crashes_do_not_change_the_result(spark, awkward_dir, monkeypatch, name):
    job = discover_jobs()[name]
    failed_writes = inject_write_failures(monkeypatch)
    assert to_multiset(job(spark, awkward_dir)) == Counter(
        query_rows(awkward_dir, EXACT_JOBS[job])
    )
    assert len(failed_writes) >= 4
