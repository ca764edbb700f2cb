"""Tests for windows, sessions and timers, in batch mode and with Spark's native watermark."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.times import MAX_TIME, MIN_TIME
from sluiceway.operators.ranking import most_frequent, top_n_per_group
from sluiceway.operators.sessions import sessionize_stream, sessionize_table
from sluiceway.operators.timers import (
    fire_timers,
    fire_ordered_timers,
    set_timers,
    detect_inactivity,
)
from sluiceway.operators.windows import WindowDefinition, aggregate_windows
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.streaming.clock import mark_heartbeats, with_processing_time
from tests.support import (
    to_multiset,
    run_available_now,
    collect_stream_rows,
    run_in_batches,
    land,
    count_state_rows,
    stream,
    table,
)

SCHEMA = "key string, time bigint"
WINDOW_SPECS = [
    WindowDefinition.tumbling(10),
    WindowDefinition(10, 5),
    WindowDefinition(7, 3, offset=1),
    WindowDefinition(2, 5),
]


def at(*times, key="k"):
    return [(key, time) for time in times]


def expected_window_counts(times, window_spec):
    starts = range(-300 + window_spec.offset, 300, window_spec.slide)
    counts = {
        start: sum(start <= time < start + window_spec.size for time in times)
        for start in starts
    }
    return Counter(
        ("k", start, start + window_spec.size, count)
        for start, count in counts.items()
        if count
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_batch_windows_align_across_negative_and_positive_times(spark, windows):
    times = [-11, -10, -3, 0, 0, 9, 10, 13, 27]
    result_df = aggregate_windows(
        table(spark, SCHEMA, at(*times, None)), ["key"], "time", windows, F.count("*")
    )
    assert to_multiset(result_df) == expected_window_counts(times, windows)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_streaming_windows_match_batch_windows(spark, tmp_path, windows):
    stream_df = stream(
        spark,
        tmp_path / "in",
        SCHEMA,
        [at(-11, -10, None), at(-3, 0), at(0, 9, 13, 1_000)],
    )
    result, _ = run_available_now(
        aggregate_windows(stream_df, ["key"], "time", windows, F.count("*").alias("n")),
        tmp_path,
    )
    assert result == expected_window_counts([-11, -10, -3, 0, 0, 9, 13], windows)


def test_streaming_window_accepts_out_of_order_rows_until_watermark_evicts_it(
    spark, tmp_path
):
    stream_df = stream(spark, tmp_path / "in", SCHEMA, [at(1, 12), at(2)])
    counts_df = aggregate_windows(
        stream_df,
        ["key"],
        "time",
        WindowDefinition.tumbling(10),
        F.count("*").alias("n"),
        wait=3,
    )
    assert not run_available_now(counts_df, tmp_path)[0]
    land(tmp_path / "in", SCHEMA, [at(13)])
    result, query = run_available_now(counts_df, tmp_path)
    assert result == Counter([("k", 0, 10, 2)])
    assert count_state_rows(query) == 1


def test_processing_time_window_closes_while_source_is_idle(spark, tmp_path):
    stream_df = with_processing_time(
        stream(spark, tmp_path / "in", SCHEMA, [at(1, 2)]), "now"
    )
    counts_df = aggregate_windows(
        stream_df,
        ["key"],
        "now",
        WindowDefinition.tumbling(500),
        F.count("*").alias("n"),
    )
    assert collect_stream_rows(counts_df.select("key", "n"), 1, tmp_path) == Counter(
        [("k", 2)]
    )


def test_window_bounds_are_clamped_for_extreme_times(spark):
    bounds_df = WindowDefinition.tumbling(10).assign(
        table(spark, SCHEMA, at(MIN_TIME, MAX_TIME)), "time"
    )
    expected = [(MIN_TIME, MIN_TIME + 8), (MAX_TIME - 7, MAX_TIME)]
    assert to_multiset(bounds_df.drop("key", "time")) == Counter(expected)


def test_window_definition_rejects_zero_slide():
    with pytest.raises(ValueError):
        WindowDefinition(10, 0)


def test_most_frequent_breaks_ties_by_the_smaller_item(spark):
    counts_df = table(
        spark, "team int, item int, n int", [(1, 7, 2), (1, 3, 2), (1, 9, 5), (2, 4, 1)]
    )
    assert to_multiset(most_frequent(counts_df, ["team"], "item", "n", 2)) == Counter(
        [(1, 1, 9, 5), (1, 2, 3, 2), (2, 1, 4, 1)]
    )


def test_top_n_assigns_distinct_ranks_to_ties(spark):
    numbers_df = table(spark, "num int", [(5,), (1,), (5,)])
    assert to_multiset(top_n_per_group(numbers_df, [], [F.desc("num")], 2)) == Counter(
        [(5, 1), (5, 2)]
    )


SPANS = [(0, 10), (2, 1), (8, 1), (10, 2), (13, 0), (14, 2), (17, 1)]
EXPECTED_SPAN_SESSIONS = Counter([("k", 0, 12, 4), ("k", 14, 16, 1), ("k", 17, 18, 1)])


def test_long_session_gap_merges_later_rows_across_chunks(spark, tiny_pieces):
    df = table(spark, f"{SCHEMA}, gap int", [("k", *span) for span in SPANS])
    assert (
        to_multiset(
            sessionize_table(
                df, SeriesSpec(["key"], ["time"]), F.col("gap"), F.count("*")
            )
        )
        == EXPECTED_SPAN_SESSIONS
    )


def test_long_session_gap_merges_later_rows_across_batches(
    spark, tmp_path, either_store
):
    spans = [("k", *span) for span in [*SPANS, (99, 1)]]
    stream_df = stream(
        spark, tmp_path / "in", f"{SCHEMA}, gap int", [spans[:2], spans[2:]]
    )
    sessions_df = sessionize_stream(
        stream_df, ["key"], "time", F.col("gap"), F.count("*").alias("n")
    )
    assert run_available_now(sessions_df, tmp_path)[0] == EXPECTED_SPAN_SESSIONS


def test_row_at_deadline_resets_inactivity_timer_even_in_later_batch(spark, tmp_path):
    batches = [at(0), at(5, key=None), at(5, key=None), at(5), at(11, key=None)]
    stream_df = mark_heartbeats(
        stream(spark, tmp_path / "in", SCHEMA, batches), F.col("key").isNull()
    )
    alerts_df = detect_inactivity(
        stream_df, ["key"], "time", 5, F.count("*").alias("n")
    )
    assert run_available_now(alerts_df, tmp_path)[0] == Counter([("k", 10, 2)])


def test_ordered_timers_fire_once_when_any_row_reaches_deadline(
    spark, tmp_path, either_store
):
    stream_df = stream(
        spark, tmp_path / "in", SCHEMA, [at(0), at(0, 1), at(5, key=None)]
    )
    result, query = run_available_now(
        fire_ordered_timers(
            mark_heartbeats(stream_df, F.col("key").isNull()), ["key"], "time", 5
        ),
        tmp_path,
    )
    assert result == Counter([("k", 5)])
    assert count_state_rows(query) == 1


def test_timer_fires_once_event_time_exceeds_deadline_plus_watermark_delay(
    spark, tmp_path
):
    def process_batch(batch_df, state_store):
        return fire_timers(set_timers(batch_df, ["key"], "time", 5), 5, 3, state_store)

    fired = run_in_batches(
        spark, tmp_path, SCHEMA, [at(0, 0), at(8), at(9), at(-20)], process_batch
    )
    assert fired == [Counter(), Counter(), Counter(at(5)), Counter(at(-15))]
