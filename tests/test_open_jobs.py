"""Tests for approximate or nondeterministic jobs, checked against brute force, round trips or held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from sluiceway.jobs import (
    delivery,
    estimates,
    generated,
    layout,
    routing,
    stream_windows,
    words,
)
from sluiceway.jobs.common_sql import (
    ARRIVAL_MS,
    NUMBERS,
    PARSED_LINES,
    floor_sql,
    tumbling_sql,
    with_progress_sql,
)
from sluiceway.operators.limits import with_limits
from sluiceway.session import session_settings
from sluiceway.sources.files import BATCH_BYTES_SETTING
from sluiceway.streaming.runs import MIN_BATCHES_SETTING
from tests.awkward_tables import EPOCH, write_tables
from tests.support import to_multiset, query_rows, table

OPEN_JOBS = [
    delivery.hourly_text_archive,
    delivery.custom_writer_delivery,
    estimates.delay_quantiles_approx,
    estimates.active_sensors_approx,
    estimates.learned_level_limits,
    generated.field_spec_source,
    layout.partition_by_sensor,
    layout.rebalance_rows,
    routing.number_increment_lifecycle,
    stream_windows.live_clock_windows,
    stream_windows.out_of_order_stream_windows,
    words.frequent_words_approx,
]


@pytest.fixture(params=["stored_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_plausible_count(count, expected):
    return abs(count - expected) <= 5 + 6 * math.sqrt(expected)


@pytest.mark.parametrize("job", OPEN_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_text_archive_round_trips_lines_partitioned_by_hour(spark, data_dir):
    archived_df = delivery.hourly_text_archive(spark, data_dir)
    expected = query_rows(
        data_dir, "SELECT strftime(arrival_time, '%Y-%m-%d %H'), line FROM sensor_lines"
    )
    assert to_multiset(archived_df.select("hour_bucket", "line")) == Counter(expected)
    assert archived_df.filter("file_name IS NULL OR file_name = ''").isEmpty()


def test_custom_writer_round_trips_every_line(spark, data_dir):
    delivered_df = delivery.custom_writer_delivery(spark, data_dir)
    assert to_multiset(delivered_df.drop("session")) == Counter(
        query_rows(data_dir, "SELECT seq, line FROM sensor_lines")
    )
    assert 1 <= delivered_df.select("session").dropna().distinct().count() <= 2


def test_increment_avoids_overflow_and_reports_task_index(spark, data_dir):
    incremented_df = routing.number_increment_lifecycle(spark, data_dir)
    expected = query_rows(data_dir, f"SELECT seq, num::BIGINT + 1 FROM {NUMBERS}")
    assert to_multiset(
        incremented_df.filter("task_index >= 0").drop("task_index")
    ) == Counter(expected)


def test_each_sensor_maps_to_one_partition(spark, data_dir):
    rows = layout.partition_by_sensor(spark, data_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        query_rows(data_dir, "SELECT seq, id, ts, vc FROM readings")
    )
    assert len({(row.id, row.partition_no) for row in rows}) == len(
        {row.id for row in rows}
    )
    assert 1 < len({row.partition_no for row in rows}) <= rows[0].n_partitions


@pytest.mark.parametrize("in_turn", [False, True])
def test_rebalance_distributes_all_rows_and_hot_key_evenly(spark, data_dir, in_turn):
    rows = layout.rebalance_rows(
        spark, data_dir, partitions=3, in_turn=in_turn
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        query_rows(data_dir, "SELECT seq, id, ts, vc FROM readings")
    )
    for group in (rows, [row for row in rows if row.id == "s1"]):
        partition_sizes = Counter(row.partition_no for row in group)
        assert all(
            is_plausible_count(partition_sizes[partition], len(group) / 3)
            for partition in range(3)
        )


def test_generated_fields_are_sequential_or_uniform_and_independent(spark, stored_dir):
    rows = generated.field_spec_source(spark, stored_dir).collect()
    [(row_count,)] = query_rows(stored_dir, "SELECT count(*) FROM readings")
    assert sorted(row.ts for row in rows) == list(range(1, row_count + 1))
    id_counts = Counter(row.id for row in rows)
    level_counts = Counter(row.vc for row in rows)
    pair_counts = Counter((row.id, row.vc) for row in rows)
    assert set(id_counts) == set(range(1, 11)) and set(level_counts) == set(
        range(1, 101)
    )
    for counts, cardinality in (
        (id_counts, 10),
        (level_counts, 100),
        (pair_counts, 1000),
    ):
        assert all(
            is_plausible_count(observed, row_count / cardinality)
            for observed in counts.values()
        )


def test_processing_time_windows_cover_all_readings_and_overlap_the_run(
    spark, data_dir
):
    [(started_ms,)] = spark.sql("SELECT unix_millis(now())").collect()
    windows_df = stream_windows.live_clock_windows(spark, data_dir)
    expected = query_rows(
        data_dir, f"SELECT id, count(*), sum(vc) FROM {PARSED_LINES} GROUP BY id"
    )
    during_run_df = windows_df.filter(
        f"window_end_ms > {started_ms} AND window_start_ms <= unix_millis(now())"
    )
    assert to_multiset(during_run_df.groupBy("id").sum("n", "vc_sum")) == Counter(
        expected
    )


def test_periodic_watermark_windows_count_at_least_on_time_readings(spark, data_dir):
    bounds = query_rows(
        data_dir,
        f"""
        SELECT id, window_start, count(*) FILTER (coalesce(progress < window_end + 3, true)), count(*)
        FROM {tumbling_sql(with_progress_sql(PARSED_LINES))}
        WHERE window_end + 3 <= (SELECT max(ts) FROM {PARSED_LINES}) GROUP BY ALL
        """,
    )
    with session_settings(spark, {MIN_BATCHES_SETTING: 5}):
        rows = stream_windows.out_of_order_stream_windows(spark, data_dir).collect()
    counts = {(row.id, row.window_start): row.n for row in rows}
    assert len(counts) == len(rows)
    for sensor, window_start, on_time_count, total_count in bounds:
        assert on_time_count <= counts.pop((sensor, window_start), 0) <= total_count
    assert not counts


def test_delay_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"SELECT gateway, list_sort(list({ARRIVAL_MS} - 1000 * ts)) FROM readings WHERE ts IS NOT NULL GROUP BY ALL"
    delays = dict(query_rows(data_dir, sql))
    rows = estimates.delay_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (gateway, pct) for gateway in sorted(delays) for pct in (50, 90, 95, 99)
    ]
    for gateway, pct, n, delay in rows:
        assert n == len(delays[gateway]) and delay in delays[gateway]
        assert bisect_right(delays[gateway], delay) >= (pct / 100 - 0.001) * n - 1
        assert bisect_left(delays[gateway], delay) <= (pct / 100 + 0.001) * n + 1


def test_active_sensor_count_is_exact_at_low_cardinality(spark, data_dir):
    hour_expr = f"{floor_sql(ARRIVAL_MS, 3_600_000)} // 1000"
    sql = f"SELECT {hour_expr}, count(*), count(DISTINCT id) FROM readings WHERE id IS NOT NULL GROUP BY ALL"
    assert to_multiset(estimates.active_sensors_approx(spark, data_dir)) == Counter(
        query_rows(data_dir, sql)
    )


def test_active_sensor_count_is_within_five_percent_at_high_cardinality(
    spark, tmp_path
):
    readings = [(seq, f"s{seq % 70_000}", 0, 0, 1, EPOCH) for seq in range(100_000)]
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        [row] = estimates.active_sensors_approx(
            spark, write_tables(tmp_path, {"readings": readings})
        ).collect()
        duplicates = [(-1 - seq, *rest) for seq, *rest in readings[:20_000]]
        [rerun_row] = estimates.active_sensors_approx(
            spark, write_tables(tmp_path, {"readings": duplicates})
        ).collect()
    assert rerun_row.n_sensors == row.n_sensors
    assert row.n_readings == 100_000
    assert row.n_sensors == pytest.approx(70_000, rel=0.05)


def assert_frequent_words(spark, data_dir):
    counts = dict(query_rows(data_dir, words.WORD_COUNT_SQL))
    total = sum(counts.values())
    rows = words.frequent_words_approx(spark, data_dir).collect()
    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.0005 * total


def test_frequent_words_are_within_error_bounds(spark, data_dir):
    assert_frequent_words(spark, data_dir)


def test_frequent_words_are_within_error_bounds_when_sketch_overflows(spark, tmp_path):
    def make_line(seq):
        return " ".join(
            [
                f"mid{math.isqrt(seq % 3_600)}",
                *[f"rare{seq}-{index}" for index in range(9)],
            ]
        )

    lines = [(seq, make_line(seq), EPOCH) for seq in range(20_000)]
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert_frequent_words(spark, write_tables(tmp_path, {"text_lines": lines}))


def test_learned_limits_report_exact_row_and_alert_counts(spark, data_dir):
    history, holdout = split_history_and_new_rows(data_dir)
    report = {
        row.id: row for row in estimates.learned_level_limits(spark, data_dir).collect()
    }
    assert set(report) == set(history) | set(holdout)
    for sensor, row in report.items():
        assert math.isfinite(row.level_limit)
        assert (row.n_history, row.n_later) == (
            len(history[sensor]),
            len(holdout[sensor]),
        )
        assert row.n_alerts == sum(level > row.level_limit for level in holdout[sensor])


def test_learned_limits_outperform_global_limit_and_are_reusable(
    spark, stored_dir, tmp_path
):
    history, holdout = split_history_and_new_rows(stored_dir)
    report_df = estimates.learned_level_limits(spark, stored_dir, tmp_path)
    learned_limits = {row.id: row.level_limit for row in report_df.collect()}
    all_levels = sorted(level for levels in history.values() for level in levels)
    global_limit = all_levels[math.ceil(0.95 * len(all_levels)) - 1]

    def capped_pinball_loss(levels_by_sensor, get_limit):
        residuals = [
            level - get_limit(sensor)
            for sensor, levels in levels_by_sensor.items()
            for level in levels
        ]
        return sum(
            min(50, max(0.95 * residual, -0.05 * residual)) for residual in residuals
        )

    assert capped_pinball_loss(history, learned_limits.get) < capped_pinball_loss(
        history, lambda _: global_limit
    )
    assert capped_pinball_loss(holdout, learned_limits.get) < capped_pinball_loss(
        holdout, lambda _: global_limit
    )

    limits_df = spark.read.parquet(str(tmp_path / "limits"))
    applied_limits = dict(
        with_limits(
            table(spark, "id string", [("s1",), ("unknown",)]), limits_df, "id"
        ).collect()
    )
    assert applied_limits == {
        "s1": learned_limits["s1"],
        "unknown": pytest.approx(global_limit, abs=1),
    }


def split_history_and_new_rows(data_dir):
    rows = query_rows(
        data_dir,
        "SELECT id, vc FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL ORDER BY seq",
    )
    history = defaultdict(list)
    holdout = defaultdict(list)
    for index, (sensor, level) in enumerate(rows):
        (history if index < len(rows) * 7 // 10 else holdout)[sensor].append(level)
    return history, holdout
