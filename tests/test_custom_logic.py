"""Test custom window logic, timers and named aggregates against plain Python reference implementations."""

import operator
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.aggregates import (
    call_aggregate,
    call_table_aggregate,
    register_aggregate,
    register_table_aggregate,
    run_sql,
)
from sluiceway.functions.times import MAX_TIME, MIN_TIME
from sluiceway.jobs.custom import CONSECUTIVE_RANGES, LARGEST_RISE
from sluiceway.operators.custom_windows import (
    WindowAccumulator,
    accumulate_windows,
    process_windows,
)
from sluiceway.operators.timers import TimerRules, cancellable_timers
from sluiceway.operators.windows import WindowDefinition
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sinks.tables import BatchTable
from sluiceway.streaming.memory import NO_STATE
from tests.support import BLOCK_ROWS, to_multiset, counted_work, run_in_batches, table

SCHEMA = "seq bigint, key string, time bigint, value int"
PER_KEY = SeriesSpec(["key"], ["seq"])
TUMBLING_WINDOW_ARGS = PER_KEY, "time", WindowDefinition.tumbling(10)


def numbered(rows):
    return [(seq, *row) for seq, row in enumerate(rows)]


def test_skewed_window_is_accumulated_in_chunks_merged_in_order_and_emitted_once(
    spark, tmp_path, tiny_pieces
):
    rows = numbered(
        [("hot", 3, value) for value in range(60)]
        + [(None, 9, 1), ("hot", 10, 2), ("hot", 11, 3)]
    )
    accumulator = WindowAccumulator(
        start=lambda: [[]],
        add=lambda chunks, row: [[*chunks[0], row.value]],
        merge=lambda left, right: left + right,
        finish=lambda chunks: (str(sum(chunks, [])), len(chunks) > 2),
        schema="listed string, was_cut boolean",
    )

    def process_batch(batch_df, memory):
        return accumulate_windows(
            batch_df, *TUMBLING_WINDOW_ARGS, ["value"], accumulator, memory
        )

    emitted = run_in_batches(
        spark,
        tmp_path,
        SCHEMA,
        [rows[:40][::-1], rows[40:-1], rows[-1:]],
        process_batch,
    )
    closed_windows = Counter(
        [("hot", 0, 10, str(list(range(60))), True), (None, 0, 10, "[1]", False)]
    )
    assert emitted == [Counter(), closed_windows, Counter()]
    assert BatchTable(spark, tmp_path / "open-accumulators-1").read().count() == 1


def collect_window_values(windows):
    """Return a micro-batch function that collects each window's values in order."""
    accumulator = WindowAccumulator(
        start=list,
        add=lambda acc, row: [*acc, row.value],
        merge=operator.add,
        finish=lambda acc: (str(acc),),
        schema="listed string",
    )
    return lambda rows, memory: accumulate_windows(
        rows, PER_KEY, "time", windows, ["value"], accumulator, memory
    )


def expected_window_values(rows, windows):
    values_by_window = defaultdict(list)
    timestamped_rows = [row for row in rows if row[2] is not None]
    for _, key, time, value in timestamped_rows:
        for start in range(
            time - time % windows.slide, time - windows.size, -windows.slide
        ):
            values_by_window[
                key, max(start, MIN_TIME), min(start + windows.size, MAX_TIME)
            ].append(value)
    max_event_time = max(time for _, _, time, _ in timestamped_rows)
    return Counter(
        (*window, str(values))
        for window, values in values_by_window.items()
        if window[-1] <= max_event_time
    )


def test_single_batch_windows_need_one_shuffle_and_three_scans(spark, tmp_path):
    rows = numbered((f"k{n % 7}", n, n % 31) for n in range(8_000))
    windows = WindowDefinition.tumbling(10)

    def process_batch(batch_df, memory):
        return collect_window_values(windows)(memory.reuse(batch_df), memory)

    with counted_work(spark) as metrics:
        assert run_in_batches(spark, tmp_path, SCHEMA, [rows], process_batch) == [
            expected_window_values(rows, windows)
        ]
    assert 1 <= metrics["shuffled"] / len(rows) < 1.1
    assert 1 <= metrics["read"] * BLOCK_ROWS / len(rows) < 3.5


@pytest.mark.parametrize(
    "windows",
    [WindowDefinition(10, 10), WindowDefinition(10, 4), WindowDefinition(3, 5)],
    ids=["even", "overlap", "gaps"],
)
def test_accumulate_windows_handles_nulls_duplicates_extreme_times_and_empty_batches(
    spark, tmp_path, tiny_pieces, windows
):
    regular_rows = [
        (key, time, time % 4 or None)
        for time in range(-12, 40)
        for key in (None, f"k{time % 5}")
    ]
    rows = numbered(
        [
            ("a", None, 1),
            ("a", MIN_TIME, 2),
            *regular_rows,
            *[("hot", 41, 3)] * 20,
            ("a", MAX_TIME, 4),
        ]
    )
    # Batch boundaries fall between the two rows at time 0 (a window start) and the two at time 19 (a window end).
    batches = [[], rows[:27], [], sorted(rows[27:65] * 2), rows[65:]]
    emitted = run_in_batches(
        spark, tmp_path, SCHEMA, batches, collect_window_values(windows)
    )
    assert sum(emitted, Counter()) == expected_window_values(sum(batches, []), windows)


def test_largest_rise_and_reducing_accumulators_on_static_table(spark, tiny_pieces):
    df = table(
        spark,
        SCHEMA,
        numbered(("k", time, value) for time, value in enumerate([9, 2, 5, 8, 1])),
    )
    assert accumulate_windows(
        df.withColumn("vc", df.value), *TUMBLING_WINDOW_ARGS, ["vc"], LARGEST_RISE
    ).first()[3:] == (5, 6)
    sum_accumulator = WindowAccumulator.reducing(
        lambda left, right: (right.time, left.value + right.value),
        "time bigint, sum int",
    )
    assert accumulate_windows(
        df, *TUMBLING_WINDOW_ARGS, ["time", "value"], sum_accumulator
    ).collect() == [("k", 0, 10, 4, 25)]


def test_process_windows_passes_key_bounds_and_ordered_rows_once(spark, tmp_path):
    rows = numbered([("a", 1, 5), ("b", 2, 1), ("a", 3, 4), ("a", 9, 7), ("b", 10, 2)])

    def compute_deltas(window, window_rows):
        values = [row.value for row in window_rows]
        return (
            (f"{window.key}<{window.window_end}", current - previous)
            for previous, current in zip(values, values[1:])
        )

    def process_batch(batch_df, memory):
        return process_windows(
            batch_df,
            *TUMBLING_WINDOW_ARGS,
            ["value"],
            compute_deltas,
            "label string, change int",
            memory,
        )["label", "change"]

    emitted = run_in_batches(
        spark, tmp_path, SCHEMA, [rows[:3][::-1], rows[3:], []], process_batch
    )
    assert emitted == [Counter(), Counter([("a<10", -1), ("a<10", 3)]), Counter()]
    assert BatchTable(spark, tmp_path / "open-window-rows-1").read().count() == 1


def fire(rows, memory):
    """Return fired timers. A value <= 0 cancels the key's pending timers; a nonzero value sets one at time + value."""
    value = F.col("value")
    rules = TimerRules(
        cancels=value <= 0, sets=value != 0, deadline=F.try_add("time", value)
    )
    return cancellable_timers(rows, PER_KEY, "time", rules, 3, memory)


def expected_timers(rows):
    pending, fired, max_event_time = defaultdict(dict), Counter(), rows[0][2]
    for seq, key, time, value in rows:
        if value <= 0:
            pending[key].clear()
        if value:
            pending[key].setdefault(time + value, seq)
        max_event_time = max(max_event_time, time)
        for timer_key, timers in pending.items():
            fired.update(
                (timer_key, deadline, timers.pop(deadline), seq)
                for deadline in list(timers)
                if deadline + 3 < max_event_time
            )
    return fired, Counter(
        (key, *timer) for key, timers in pending.items() for timer in timers.items()
    )


def test_timers_match_reference_and_state_holds_only_pending_timers(spark, tmp_path):
    rng = random.Random(9)
    values = [5, 5, 5, 5, 2, 0, -1, -6]
    time_offsets = [0, 0, -1, -12, 4]
    rows = numbered(
        (rng.choice("aaabc"), n // 3 + rng.choice(time_offsets), rng.choice(values))
        for n in range(300)
    )
    fired, pending = expected_timers(rows)
    assert (
        sum(
            run_in_batches(
                spark, tmp_path, SCHEMA, [rows[:100], rows[100:103], rows[103:]], fire
            ),
            Counter(),
        )
        == fired
    )
    assert (
        to_multiset(BatchTable(spark, tmp_path / "cancellable-timers-1").read())
        == pending
    )


def test_timer_cancellation_before_at_and_after_deadline(spark):
    set_timer_rows = [(key, 0, 5) for key in ("before", "at", "after")]
    rows = numbered(
        [
            *set_timer_rows,
            ("before", 8, 0),
            ("at", 9, 0),
            ("after", 9, 0),
            ("never", MAX_TIME, 5),
        ]
    )
    assert fire(table(spark, SCHEMA, rows), NO_STATE).collect() == [("after", 5, 2, 4)]


def test_timers_need_one_shuffle_and_bounded_scans_per_batch(
    spark, tmp_path, tiny_pieces
):
    rows = numbered(
        (f"k{n % 97}" if n % 5 else "hot", n // 100, 0 if n % 97 > 5 else 5)
        for n in range(8_000)
    )

    def process_batch(batch_df, memory):
        return fire(memory.reuse(batch_df), memory)

    with counted_work(spark) as metrics:
        assert run_in_batches(spark, tmp_path, SCHEMA, [rows], process_batch) == [
            expected_timers(rows)[0]
        ]
    assert 1 <= metrics["shuffled"] / len(rows) < 1.5
    assert 1 <= metrics["read"] * BLOCK_ROWS / len(rows) < 7


def test_timers_handle_nulls_duplicates_and_empty_batches(spark, tmp_path):
    first_batch = [
        (0, None, 0, 5),
        (1, "a", 0, 5),
        (1, "a", 0, 5),
        (2, "b", 0, 5),
        (3, "b", None, 0),
        (4, "c", None, 5),
    ]
    second_batch = [
        (5, "c", 9, None),
        (6, "a", 0, 5),
        (6, "a", 0, 5),
        (7, None, 8, 5),
        (7, None, 8, 5),
    ]
    late_batch = [(8, "b", 0, 5), (9, "b", 0, 0)]
    assert run_in_batches(
        spark, tmp_path, SCHEMA, [[], first_batch, [], second_batch, late_batch], fire
    ) == [
        *[Counter()] * 3,
        Counter([(None, 5, 0, 5), ("a", 5, 1, 5), ("a", 5, 6, 6), ("a", 5, 6, 6)]),
        Counter([("b", 5, 8, 8)]),
    ]
    assert BatchTable(spark, tmp_path / "cancellable-timers-1").read().collect() == [
        (None, 13, 7)
    ]


def test_row_with_null_seq_advances_event_time_first_and_sets_no_timer(spark):
    rows = [(0, "a", 0, 5), (None, "b", 9, 5), (1, "c", 9, 0), (2, "c", 99, 0)]
    assert fire(table(spark, SCHEMA, rows), NO_STATE).collect() == [("a", 5, 0, 0)]


def test_named_aggregate_is_expanded_only_at_call_sites(spark):
    register_aggregate(spark, "spread", "max({0}) - min({0})")
    numbers_df = spark.range(2, 9)
    sql = """
        SELECT 2 * SPREAD (coalesce(id, 0) + 1), 'it''s spread(id), (' AS `spread(x)` -- spread(
        FROM {numbers} /* spread() */ HAVING spread(id) > 0
    """
    assert run_sql(spark, sql, numbers=numbers_df).collect() == [
        (12, "it's spread(id), (")
    ]
    assert numbers_df.agg(call_aggregate(spark, "spread", "id")).first() == (6,)


def test_table_aggregate_supports_grouped_and_global_aggregation(spark):
    register_table_aggregate(spark, "ranges", CONSECUTIVE_RANGES)
    df = table(
        spark,
        "key string, value int",
        [("a", 9), ("a", 4), ("a", 3), ("a", 4), (None, 5)],
    )
    per_key_df = call_table_aggregate(df, "ranges", ["key"], "value")
    assert to_multiset(per_key_df) == Counter(
        [("a", 1, 3, 4, 3), ("a", 2, 9, 9, 1), (None, 1, 5, 5, 1)]
    )
    global_df = call_table_aggregate(
        df, "ranges", [], "value", outputs=["no", "start", "end", "n"]
    )
    assert to_multiset(global_df.select("start", "end", "n")) == Counter(
        [(3, 5, 4), (9, 9, 1)]
    )
