"""Test jobs on small inputs against expected results computed by hand rather than with SQL."""

from collections import Counter
from datetime import timedelta

import pytest

from sluiceway.jobs import discover_jobs
from tests.awkward_tables import EPOCH, write_tables
from tests.support import to_multiset


def readings(*rows):
    return {"readings": [(seq, *row, 1, EPOCH) for seq, row in enumerate(rows)]}


def lines(table_name, *texts):
    return {table_name: [(seq, str(text), EPOCH) for seq, text in enumerate(texts)]}


def make_level_lines(*values):
    return lines(
        "sensor_lines",
        *[f"s1,{event_time},{level}" for event_time, level in enumerate(values, 1)],
    )


def times(*values):
    return lines("sensor_lines", *[f"s1,{time},{time}" for time in values])


def make_lines_with_arrival_times(*arrival_seconds, values=range(1, 99)):
    """Build lines ``s1,1,1``, ``s1,2,2``, ... arriving at the given seconds after EPOCH; ``values`` overrides the levels."""
    indexed_arrivals = enumerate(zip(arrival_seconds, values), 1)
    return {
        "sensor_lines": [
            (seq, f"s1,{seq},{level}", EPOCH + timedelta(seconds=offset))
            for seq, (offset, level) in indexed_arrivals
        ]
    }


TIED_PEAK_READINGS = readings(("s1", 1, 5), ("s1", 2, 9), ("s1", 3, 9), ("s1", 4, 2))
THREE_SENSOR_READINGS = readings(
    ("s1", 1, 1), ("s1", 11, 11), ("s2", 2, 2), ("s3", 3, 3)
)
READINGS_NEAR_GATE_MOVE = readings(*[("a", time, 0) for time in (1, 7, 11, 12)]) | {
    "gate_moves": [(0, "a", 9, EPOCH)]
}
OUT_OF_ORDER_READINGS = times(1, 12, 2, 13, 3, 15, 4)

EXAMPLES = {
    "rolling_sum": (
        THREE_SENSOR_READINGS,
        "first_ts vc_sum",
        [(1, 1), (1, 12), (2, 2), (3, 3)],
    ),
    "rolling_reduce": (
        THREE_SENSOR_READINGS,
        "ts vc_sum",
        [(1, 1), (11, 12), (2, 2), (3, 3)],
    ),
    "rolling_min_max": (
        TIED_PEAK_READINGS,
        "first_ts vc_min vc_max",
        [(1, 5, 5), (1, 5, 9), (1, 5, 9), (1, 2, 9)],
    ),
    "rolling_max_by": (
        TIED_PEAK_READINGS,
        "best_ts best_vc",
        [(1, 5), (2, 9), (2, 9), (2, 9)],
    ),
    "rolling_custom_fold": (
        TIED_PEAK_READINGS,
        "kept_ts kept_vc",
        [(1, 5), (2, 9), (3, 9), (3, 9)],
    ),
    "sensor_field_expansion": (
        THREE_SENSOR_READINGS,
        "pos field_text",
        [(0, "1"), (0, "11"), (0, "2"), (1, "2")],
    ),
    "sensor_id_hash": (
        THREE_SENSOR_READINGS,
        "id_hash",
        [(3614,), (3614,), (3615,), (3616,)],
    ),
    "number_parity_split": (
        lines("number_lines", -3, -2, 1, 2),
        "branch num",
        [("even", -2), ("odd", 1), ("even", 2)],
    ),
    "top_two_numbers": (
        lines("number_lines", 3, 6, 12, 5, 8, 9, 4),
        "place num",
        [(1, 12), (2, 9)],
    ),
    "level_jump_alerts": (
        make_level_lines(11, 21, 32, 5),
        "vc previous_vc",
        [(11, 0), (32, 21), (5, 32)],
    ),
    "running_top_levels": (
        make_level_lines(5, 9, 9, 2, 7),
        "top1 top2 top3",
        [(5, None, None), (9, 5, None), (9, 9, 5), (9, 9, 5), (9, 9, 7)],
    ),
    "last_high_level_ttl_read": (
        make_lines_with_arrival_times(0, 4, 8, 14, values=[20, 1, 1, 1]),
        "seq remembered_vc",
        [(1, None), (2, 20), (3, 20), (4, None)],
    ),
    "arrival_window_reduce": (
        make_lines_with_arrival_times(1, 2, 3, 11, 12, 13),
        "id ts vc_sum",
        [("s1", 3, 6), ("s1", 6, 15)],
    ),
    "arrival_window_sum": (
        make_lines_with_arrival_times(1, 2, 3, 9, 10, 11, 12),
        "window_start_ms vc_sum_text",
        [(0, "10"), (10_000, "18")],
    ),
    "arrival_window_contents": (
        make_lines_with_arrival_times(1, 2, 3, 4, 5, 11, 12),
        "n contents",
        [(5, "1:1,2:2,3:3,4:4,5:5"), (2, "6:6,7:7")],
    ),
    "count_window_sliding": (
        make_level_lines(*range(1, 8)),
        "first_seq last_seq n",
        [(0, 1, 2), (0, 3, 4), (1, 5, 5)],
    ),
    "window_top_levels": (
        times(1, 1, 2, 2, 2, 7),
        "window_end place vc n",
        [(5, 1, 2, 3), (5, 2, 1, 2), (10, 1, 2, 3), (10, 2, 1, 2), (15, 1, 7, 1)],
    ),
    "gate_window_join": (READINGS_NEAR_GATE_MOVE, "reading_ts", [(1,), (7,)]),
    "gate_interval_join": (READINGS_NEAR_GATE_MOVE, "reading_ts", [(7,), (11,)]),
    "late_window_revisions": (
        OUT_OF_ORDER_READINGS,
        "window_end revision n vc_sum",
        [(10, 0, 2, 3), (10, 1, 3, 6)],
    ),
    "late_readings_output": (OUT_OF_ORDER_READINGS, "ts window_end", [(4, 10)]),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(spark, tmp_path, name):
    input_tables, columns, expected = EXAMPLES[name]
    result_df = discover_jobs()[name](spark, write_tables(tmp_path, input_tables))
    assert to_multiset(result_df.select(*columns.split())) == Counter(expected)
