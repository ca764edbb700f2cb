"""Test jobs on timestamps across the full 64-bit range against Python references. All readings are synthetic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluiceway.functions.times import MAX_TIME, MIN_TIME
from sluiceway.jobs import estimates, joins, lateness, stream_windows
from sluiceway.operators.windows import WindowDefinition, aggregate_windows
from tests.awkward_tables import EPOCH, write_tables
from tests.support import to_multiset, run_available_now, stream

MILLISECOND = timedelta(milliseconds=1)
BASE_TIME_MICROS = 1_741_564_800_000_000
READINGS = [
    ("b", MIN_TIME + 8),
    ("b", -BASE_TIME_MICROS - 50),
    ("b", -BASE_TIME_MICROS),
    ("a", 1),
    *[("a", BASE_TIME_MICROS + offset) for offset in (0, 1, 20, 40)],
    ("a", MAX_TIME - 20),
    ("a", MAX_TIME),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "sensor_lines": [
            (seq, f"{sensor},{time},{seq}", EPOCH)
            for seq, (sensor, time) in enumerate(READINGS)
        ],
        "readings": [
            (seq, sensor, time, seq, 1, EPOCH)
            for seq, (sensor, time) in enumerate(READINGS)
        ],
        "gate_moves": [
            (seq, sensor, time - 2, EPOCH)
            for seq, (sensor, time) in enumerate(READINGS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), tables)


def expected_closed_windows(watermark_delay):
    windows = defaultdict(list)
    for seq, (sensor, time) in enumerate(READINGS):
        windows[sensor, time // 10 * 10, time // 10 * 10 + 10].append(f"{time}:{seq}")
    return {
        window: entries
        for window, entries in windows.items()
        if window[2] + watermark_delay <= MAX_TIME
    }


def test_ordered_windows(spark, data_dir):
    expected = Counter(
        (*window, len(entries), ",".join(entries))
        for window, entries in expected_closed_windows(0).items()
    )
    assert (
        to_multiset(stream_windows.ordered_stream_windows(spark, data_dir)) == expected
    )


def test_out_of_order_windows(spark, data_dir):
    expected = Counter(
        (*window, len(entries))
        for window, entries in expected_closed_windows(3).items()
    )
    assert (
        to_multiset(stream_windows.out_of_order_stream_windows(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    "job", [joins.gate_interval_join, joins.gate_interval_join_low_latency]
)
def test_interval_joins(spark, data_dir, job):
    expected = Counter(
        (gate_seq, reading_seq)
        for gate_seq, (gate_sensor, time) in enumerate(READINGS)
        for reading_seq, (sensor, reading_time) in enumerate(READINGS)
        if gate_sensor == sensor and abs(time - 2 - reading_time) <= 2
    )
    assert (
        to_multiset(job(spark, data_dir).select("gate_seq", "reading_seq")) == expected
    )


def test_late_rows_are_detected_beyond_millisecond_range(spark, tmp_path):
    readings = [
        (seq, "a", 2**62 - lag, 0, 1, EPOCH) for seq, lag in enumerate([0, 3, 4])
    ]
    audit_df = lateness.lateness_audit(
        spark, write_tables(tmp_path, {"readings": readings})
    )
    assert [row.is_late for row in audit_df.orderBy("seq").collect()] == [
        False,
        False,
        True,
    ]


def test_delay_quantiles_count_extreme_delays_without_precision_loss(spark, tmp_path):
    # Most of gateway 2's delays are too close together to distinguish in double precision.
    arrivals = {
        1: [(BASE_TIME_MICROS + offset, 0) for offset in range(1, 6)] + [(2**62, 0)],
        2: [(BASE_TIME_MICROS, ms) for ms in range(900)],
    }
    rows = [
        (gateway, time, ms)
        for gateway, gateway_arrivals in arrivals.items()
        for time, ms in gateway_arrivals
    ]
    rows += [(3, -(2**62), 0), (4, 1, 0)]
    readings = [
        (n, "a", time, 0, gateway, EPOCH + ms * MILLISECOND)
        for n, (gateway, time, ms) in enumerate(rows)
    ]
    result = estimates.delay_quantiles_approx(
        spark, write_tables(tmp_path, {"readings": readings})
    ).collect()
    assert len(result) == 16 and {row[2:] for row in result if row.gateway > 2} == {
        (1, None),
        (1, -1000),
    }
    for gateway, pct, n, delay in (row for row in result if row.gateway in arrivals):
        delays = sorted(ms - 1000 * time for time, ms in arrivals[gateway])
        assert n == len(delays) and delay in delays
        assert bisect_right(delays, delay) >= (pct / 100 - 0.001) * n - 1
        assert bisect_left(delays, delay) <= (pct / 100 + 0.001) * n + 1


def test_watermark_rejects_out_of_range_event_time(spark, tmp_path):
    stream_df = stream(spark, tmp_path / "in", "time bigint", [[(2**62,)]])
    with pytest.raises(StreamingQueryException, match="cannot hold the time"):
        run_available_now(
            aggregate_windows(
                stream_df,
                [],
                "time",
                WindowDefinition.tumbling(10),
                F.count("*").alias("n"),
            ),
            tmp_path,
        )
