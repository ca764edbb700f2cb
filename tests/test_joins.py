"""Test static, stream-stream and micro-batch joins against a nested-loop reference implementation."""

import random
from collections import Counter
from pathlib import Path

import pytest

from sluiceway.functions.times import MAX_TIME, MIN_TIME
from sluiceway.operators.batched_joins import BatchedJoin
from sluiceway.operators.joins import IntervalJoin, KeyJoin, WindowJoin
from sluiceway.session import session_settings
from sluiceway.sinks.tables import BatchTable
from sluiceway.streaming.memory import TimeRangeState
from sluiceway.streaming.runs import SMALL_INPUT_SETTINGS
from tests.support import (
    BLOCK_ROWS,
    to_multiset,
    run_available_now,
    run_in_batches,
    land,
    count_state_rows,
    stream,
    table,
)

LEFT = "key string, left_no int, left_time bigint"
RIGHT = "key string, right_no int, right_time bigint"

TIME_JOINS = {
    "window": (
        WindowJoin(["key"], "left_time", "right_time", 10),
        lambda left, right: left // 10 == right // 10,
    ),
    "around": (
        IntervalJoin(["key"], "left_time", "right_time", -2, 2),
        lambda left, right: abs(left - right) <= 2,
    ),
    "after": (
        IntervalJoin(["key"], "left_time", "right_time", 1, 4),
        lambda left, right: 1 <= right - left <= 4,
    ),
}
JOINS = {"history": (KeyJoin(["key"]), lambda left, right: True), **TIME_JOINS}


def side(seed):
    """Generate time-ordered rows for one join side, skewed so that a third share the same key and time."""
    rng = random.Random(seed)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-25, 25)) for _ in range(40)
    ] + [("a", 3)] * 20
    return [
        (key, seq, time)
        for seq, (key, time) in enumerate(sorted(rows, key=lambda row: row[1]))
    ]


def split_into_thirds(rows):
    return [
        rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3] for part in range(3)
    ]


def expected_join_rows(time_predicate):
    return Counter(
        (*left, *right[1:])
        for left in side(1)
        for right in side(2)
        if left[0] is not None
        and left[0] == right[0]
        and time_predicate(left[2], right[2])
    )


@pytest.mark.parametrize("name", JOINS)
def test_static_join_matches_reference(spark, name):
    join, time_predicate = JOINS[name]
    assert to_multiset(
        join(table(spark, LEFT, side(1)), table(spark, RIGHT, side(2)))
    ) == expected_join_rows(time_predicate)


@pytest.mark.parametrize("name", JOINS)
def test_stream_join_with_salted_hot_keys_matches_reference(
    spark, tmp_path, tiny_pieces, name
):
    join, time_predicate = JOINS[name]
    hot_keys = join.profile(table(spark, LEFT, side(1)), table(spark, RIGHT, side(2)))
    assert hot_keys.left and hot_keys.right
    left_df = stream(spark, tmp_path / "left", LEFT, split_into_thirds(side(1)))
    right_df = stream(spark, tmp_path / "right", RIGHT, split_into_thirds(side(2)))
    assert run_available_now(join(left_df, right_df, hot_keys), tmp_path)[
        0
    ] == expected_join_rows(time_predicate)


@pytest.mark.parametrize("name", TIME_JOINS)
def test_stream_join_evicts_expired_rows_from_state(
    spark, tmp_path, either_store, name
):
    left_df = stream(spark, tmp_path / "left", LEFT, [[*side(1), ("a", 0, 1_000)]])
    right_df = stream(spark, tmp_path / "right", RIGHT, [[*side(2), ("b", 0, 1_000)]])
    _, finished_query = run_available_now(
        TIME_JOINS[name][0](left_df, right_df), tmp_path
    )
    assert count_state_rows(finished_query) <= 3


def test_match_is_emitted_when_second_row_arrives(spark, tmp_path):
    left_df = stream(spark, tmp_path / "left", LEFT, [[("a", 0, 0)]])
    right_df = stream(spark, tmp_path / "right", RIGHT, [[("b", 1, 0)]])
    joined_df = KeyJoin(["key"])(left_df, right_df).select("key")
    assert not run_available_now(joined_df, tmp_path)[0]
    land(tmp_path / "left", LEFT, [[("b", 2, 0)]])
    land(tmp_path / "right", RIGHT, [[("a", 3, 0)]])
    assert run_available_now(joined_df, tmp_path)[0] == Counter([("a",), ("b",)])


def apply_join_to_batch(join, batch_df, order_cols=()):
    """Split a batch on its ``side`` column and return a ``BatchedJoin`` of the two inputs."""
    side_dfs = [
        batch_df.filter(f"side = '{name}'").selectExpr(
            "key", f"no AS {name}_no", f"time AS {name}_time", *order_cols
        )
        for name in ("left", "right")
    ]
    return BatchedJoin(join, *side_dfs, order_cols)


COMBINED_SCHEMA = "side string, key string, no int, time bigint"


@pytest.mark.parametrize("name", TIME_JOINS)
def test_micro_batch_join_matches_reference_and_evicts_state(spark, tmp_path, name):
    join, time_predicate = TIME_JOINS[name]
    rows = sorted(
        [("left", *row) for row in side(1)] + [("right", *row) for row in side(2)],
        key=lambda row: row[3],
    )
    far_future_rows = [("left", "y", 0, 1_000), ("right", "z", 0, 1_000)]

    def process_batch(batch_df, state):
        batched_join = apply_join_to_batch(join, batch_df)
        return batched_join.pairs(batched_join.merged, state)

    emitted = run_in_batches(
        spark,
        tmp_path,
        COMBINED_SCHEMA,
        split_into_thirds(rows + far_future_rows),
        process_batch,
    )
    assert sum(emitted, Counter()) == expected_join_rows(time_predicate)
    assert BatchTable(spark, tmp_path / "joinable-rows-1").read().count() <= 2


def test_lateness_uses_watermark_of_slower_side(spark, tmp_path):
    arrivals = [
        ("left", 10),
        ("left", 1),
        ("right", 11),
        ("left", 2),
        ("right", 3),
        ("left", 9),
    ]
    rows = [
        (side_name, "k", seq, time) for seq, (side_name, time) in enumerate(arrivals)
    ]
    late_rows = Counter()

    def process_batch(batch_df, state):
        batched_join = apply_join_to_batch(
            IntervalJoin(["key"], "left_time", "right_time", -2, 2, wait=3),
            batch_df,
            ["no"],
        )
        outputs = batched_join.pairs_and_late_rows(batched_join.merged, state)
        late_rows.update(
            to_multiset(outputs.left_late.selectExpr("'left'", "left_time"))
        )
        late_rows.update(
            to_multiset(outputs.right_late.selectExpr("'right'", "right_time"))
        )
        return outputs.pairs.select("left_time", "right_time")

    assert run_in_batches(
        spark, tmp_path, COMBINED_SCHEMA, [rows[:3], rows[3:]], process_batch
    ) == [Counter([(10, 11)]), Counter([(9, 11)])]
    assert late_rows == Counter([("left", 2), ("right", 3)])


@pytest.mark.parametrize(("name", "needed"), [("window", 10), ("around", 3)])
@pytest.mark.parametrize("early", [[], [("left", "k", 0, 5)]], ids=["empty", "ended"])
def test_idle_side_does_not_block_state_eviction(spark, tmp_path, name, needed, early):
    def process_batch(batch_df, state):
        batched_join = apply_join_to_batch(TIME_JOINS[name][0], batch_df)
        return batched_join.pairs(batched_join.merged, state)

    right_rows = [("right", "k", time, time) for time in range(400)]
    run_in_batches(
        spark,
        tmp_path,
        COMBINED_SCHEMA,
        [early + right_rows[:200], right_rows[200:]],
        process_batch,
    )
    assert BatchTable(spark, tmp_path / "joinable-rows-1").read().count() == needed


def test_rows_buffered_for_idle_side_are_written_once_and_pruned_by_time_range(
    spark, tmp_path
):
    right_rows = [("right", "k", time, time) for time in range(300)]
    batches = [
        *split_into_thirds(right_rows),
        [("left", "k", 300, 150)],
        [("left", "k", 301, 298)],
    ]
    batches_read = []

    def process_batch(batch_df, state):
        batched_join = apply_join_to_batch(
            IntervalJoin(["key"], "left_time", "right_time", -2, 2, wait=3),
            batch_df,
            ["no"],
        )
        joined_df = batched_join.pairs_and_late_rows(batched_join.merged, state).pairs
        batches_read.append(
            {Path(file).parent.name.split("-")[0] for file in joined_df.inputFiles()}
        )
        return joined_df.select("right_time")

    emitted = run_in_batches(spark, tmp_path, COMBINED_SCHEMA, batches, process_batch)
    assert [sorted(time for (time,) in joined_rows) for joined_rows in emitted[3:]] == [
        [*range(148, 153)],
        [*range(296, 300)],
    ]
    assert batches_read == [set(), set(), set(), {"1"}, {"2"}]
    assert spark.read.parquet(str(tmp_path / "held-rows-2" / "*-*")).count() == len(
        right_rows
    )


def count_cached_rows_scanned(df):
    """Execute a plan over one cached table and return the number of rows in the blocks that were not pruned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", TIME_JOINS)
def test_selecting_rows_to_buffer_avoids_full_batch_scan(spark, tmp_path, name):
    rows = [("left" if time % 2 else "right", "k", time, time) for time in range(2_000)]
    recorded_scans = []

    class SpyTimeRangeState(TimeRangeState):
        def advance(self, df, time_range, horizon):
            recorded_scans.append((count_cached_rows_scanned(df), df.columns))

    def process_batch(batch_df, state):
        state.timeline = lambda _: SpyTimeRangeState()
        batched_join = apply_join_to_batch(TIME_JOINS[name][0], batch_df, ["no"])
        return batched_join.pairs_and_late_rows(batched_join.merged, state).left_late

    with session_settings(
        spark,
        {
            **SMALL_INPUT_SETTINGS,
            "spark.sql.inMemoryColumnarStorage.batchSize": BLOCK_ROWS,
        },
    ):
        run_in_batches(spark, tmp_path, COMBINED_SCHEMA, [rows], process_batch)
    assert len(recorded_scans) == 2
    for rows_scanned, columns in recorded_scans:
        assert 0 < rows_scanned <= 2 * BLOCK_ROWS
        assert "no" not in columns


@pytest.mark.parametrize(
    "start", [MIN_TIME, 2, MAX_TIME - 15], ids=["earliest", "usual", "latest"]
)
@pytest.mark.parametrize("name", TIME_JOINS)
def test_buffered_rows_match_at_time_boundary_with_nulls_and_duplicates(
    spark, tmp_path, name, start
):
    join = TIME_JOINS[name][0]
    times = [None, *range(start, start + 8), *range(start + 7, start + 16)]
    arrivals = [
        (side_name, key, time)
        for time in times
        for side_name in ("left", "right")
        for key in ("k", None)
    ]
    rows = [
        (side_name, key, seq, time)
        for seq, (side_name, key, time) in enumerate(arrivals)
    ]
    batches = [rows[:36] * 2, [], rows[36:]]

    def process_batch(batch_df, state):
        batched_join = apply_join_to_batch(join, batch_df, ["no"])
        return batched_join.pairs_and_late_rows(batched_join.merged, state).pairs

    left_rows, right_rows = (
        [row[1:] for row in sum(batches, []) if row[0] == side_name]
        for side_name in ("left", "right")
    )
    static_result = to_multiset(
        join(table(spark, LEFT, left_rows), table(spark, RIGHT, right_rows))
    )
    assert {key for key, *_ in static_result} == {"k"}
    assert (
        sum(
            run_in_batches(spark, tmp_path, COMBINED_SCHEMA, batches, process_batch),
            Counter(),
        )
        == static_result
    )
