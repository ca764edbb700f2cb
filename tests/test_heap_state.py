"""Test that a large interval join replay keeps bounded state on the heap or falls back to RocksDB."""

from collections import Counter

import pytest

from sluiceway.jobs import joins
from sluiceway.session import session_settings
from sluiceway.streaming import runs
from tests.awkward_tables import EPOCH, write_tables
from tests.support import to_multiset, query_rows


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that runs the join as a large input, verifies the output and returns per-batch state metrics."""
    state_metrics = {}
    require_no_drops = runs.StreamRun._require_no_drops

    def record_state_metrics(self, query):
        state_metrics.update(
            {
                progress.batchId: progress.stateOperators[0]
                for progress in query.recentProgress
            }
        )
        require_no_drops(self, query)

    def run_join(move_times, reading_times):
        moves = [
            (seq, f"s{seq % 3}", time, EPOCH) for seq, time in enumerate(move_times)
        ]
        readings = [
            (seq, f"s{seq % 3}", time, seq, 1, EPOCH)
            for seq, time in enumerate(reading_times)
        ]
        data_dir = write_tables(tmp_path, {"gate_moves": moves, "readings": readings})
        with session_settings(spark, {"spark.sluiceway.batchStateBytes": 50_000}):
            joined_rows = to_multiset(
                joins.gate_interval_join_low_latency(spark, data_dir)
            )
        assert joined_rows and joined_rows == Counter(
            query_rows(data_dir, joins.INTERVAL_PAIRS_SQL)
        )
        return list(state_metrics.values())

    monkeypatch.setattr(runs, "MAX_BYTES_FOR_HEAP_STATE", 0)
    monkeypatch.setattr(runs.StreamRun, "_require_no_drops", record_state_metrics)
    return run_join


def is_in_rocksdb(state):
    return any(name.startswith("rocksdb") for name in state.customMetrics)


@pytest.mark.parametrize(
    "move_times", [range(0, 200, 4), [1, None]], ids=["busy", "quiet"]
)
def test_state_is_bounded_by_batch_size_not_input_size(replay, move_times):
    state_metrics = replay(move_times, [i // 3 for i in range(600)])
    assert not any(map(is_in_rocksdb, state_metrics))
    assert 0 < max(state.numRowsTotal for state in state_metrics) <= 170


@pytest.mark.parametrize(
    "times",
    [[7] * 300, range(2**60, 2**60 + 3_000, 10)],
    ids=["equal", "beyond the clock"],
)
def test_falls_back_to_rocksdb_when_too_many_rows_are_buffered(replay, times):
    assert all(map(is_in_rocksdb, replay(times[:2], times)))
