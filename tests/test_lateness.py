"""Test per-row event-time progress and late data handling: what is emitted, and in which micro-batch."""

from collections import Counter

from sluiceway.functions import folds
from sluiceway.functions.times import MAX_TIME
from sluiceway.operators.lateness import (
    LatenessPolicy,
    aggregate_closed_windows,
    compare_lateness_policies,
    aggregate_with_revisions,
)
from sluiceway.operators.progress import (
    shard_progress_report,
    track_progress,
    track_shard_progress,
    with_periodic_progress,
)
from sluiceway.operators.windows import WindowDefinition
from sluiceway.sinks.tables import BatchTable
from tests.support import to_multiset, run_in_batches, table

SCHEMA = "seq bigint, time bigint"
TUMBLING_WINDOWS = WindowDefinition.tumbling(10)
ROWS = list(enumerate([1, 12, 2, 13, 3, 15, 4]))


def test_progress_is_max_event_time_of_preceding_rows(spark, tiny_pieces):
    tracked = track_progress(table(spark, SCHEMA, ROWS), "time", ["seq"])
    assert [row.progress for row in tracked.rows.orderBy("seq").collect()] == [
        None,
        1,
        12,
        12,
        13,
        13,
        15,
    ]


def test_window_is_emitted_then_revised_then_closed(spark, tmp_path):
    too_late_rows = Counter()

    def process_batch(batch_df, state):
        tracked = track_progress(batch_df, "time", ["seq"], state)
        revised = aggregate_with_revisions(
            tracked,
            [],
            "time",
            TUMBLING_WINDOWS,
            {"sum": folds.total("time")},
            LatenessPolicy(3, 2),
            state,
        )
        too_late_rows.update(to_multiset(revised.too_late.select("time")))
        return revised.results

    emitted = run_in_batches(
        spark,
        tmp_path,
        SCHEMA,
        [ROWS[:3], ROWS[3:4], ROWS[4:5], ROWS[5:]],
        process_batch,
    )
    assert emitted == [
        Counter(),
        Counter([(0, 10, 0, 3)]),
        Counter([(0, 10, 1, 6)]),
        Counter(),
    ]
    assert too_late_rows == Counter([(4,)])
    assert to_multiset(
        BatchTable(spark, tmp_path / "revisable-windows-1")
        .read()
        .select("window_start")
    ) == Counter([(10,)])


def test_window_with_only_late_rows_starts_at_revision_one(spark):
    tracked = track_progress(
        table(spark, SCHEMA, list(enumerate([13, 1, 2]))), "time", ["seq"]
    )
    revised = aggregate_with_revisions(
        tracked,
        [],
        "time",
        TUMBLING_WINDOWS,
        {"n": folds.count()},
        LatenessPolicy(3, 2),
    )
    assert to_multiset(revised.results) == Counter([(0, 10, 1, 1), (0, 10, 2, 2)])


def test_closed_window_ignores_late_rows_while_emission_is_delayed(spark, tmp_path):
    def process_batch(batch_df, state):
        tracked = track_progress(batch_df, "time", ["seq"], state)
        return aggregate_closed_windows(
            tracked,
            [],
            "time",
            TUMBLING_WINDOWS,
            {"n": folds.count()},
            3,
            state,
            hold=1,
        )

    assert run_in_batches(
        spark, tmp_path, SCHEMA, [ROWS[:5], ROWS[5:]], process_batch
    ) == [Counter(), Counter([(0, 10, 2)])]


def test_outlier_event_time_closes_earlier_windows(spark):
    tracked = track_progress(
        table(spark, SCHEMA, list(enumerate([1, MAX_TIME, 2]))), "time", ["seq"]
    )
    assert to_multiset(
        aggregate_closed_windows(
            tracked, [], "time", TUMBLING_WINDOWS, {"n": folds.count()}, 3
        )
    ) == Counter([(0, 10, 1)])


def test_every_row_has_exactly_one_outcome(spark):
    tracked = track_progress(table(spark, SCHEMA, ROWS), "time", ["seq"])
    outcomes_df = compare_lateness_policies(
        tracked, "time", TUMBLING_WINDOWS, [LatenessPolicy(0), LatenessPolicy(3, 2)]
    )
    assert to_multiset(outcomes_df) == Counter([(0, 0, 4, 0, 3), (3, 2, 5, 1, 1)])


def test_idle_shard_stops_blocking_progress(spark):
    rows = [
        (0, "a", 1),
        (1, "b", 20),
        (4, "b", 30),
        (5, "b", 40),
        (6, "a", 2),
        (7, "a", 3),
    ]
    arrivals_df = table(spark, "arrival bigint, shard string, time bigint", rows)
    tracked = track_shard_progress(
        arrivals_df, "time", ["arrival"], "shard", ["a", "b"], idle_after=5
    )
    assert [row.progress for row in tracked.rows.orderBy("arrival").collect()] == [
        None,
        1,
        1,
        1,
        40,
        40,
    ]


def test_periodic_progress_uses_only_earlier_periods(spark):
    result_df = with_periodic_progress(
        table(spark, SCHEMA, ROWS), "time", "seq", period=3
    )
    assert [row.progress for row in result_df.orderBy("seq").collect()] == [
        None,
        None,
        None,
        12,
        12,
        12,
        15,
    ]


def test_overall_progress_is_null_when_active_shard_has_no_event_time(spark):
    df = table(
        spark,
        "shard int, time bigint, arrival bigint",
        [(1, 50, 10), (2, None, 6), (3, 7, 5)],
    )
    assert to_multiset(
        shard_progress_report(df, "shard", "time", "arrival", 5)[
            "shard", "is_idle", "overall"
        ]
    ) == Counter([(1, False, None), (2, False, None), (3, True, None)])
    assert to_multiset(
        shard_progress_report(df, "shard", "time", "arrival", 4).select("overall")
    ) == Counter({(50,): 3})
