"""Tests for order-dependent operators against plain Python, with hot-key chunking and uneven micro-batches."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.operators.alerts import with_ttl_value, jumps, with_latest_setting
from sluiceway.operators.custom_fold import custom_fold
from sluiceway.operators.running import (
    before,
    to_changelog,
    running,
    running_histogram,
    running_top_k,
)
from sluiceway.operators.windows import aggregate_count_windows
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sinks import tables
from sluiceway.streaming.memory import NO_STATE
from tests.support import to_multiset, run_in_batches, table

pytestmark = pytest.mark.usefixtures("tiny_pieces")

SCHEMA = "seq bigint, key string, value int"
PER_KEY = SeriesSpec(["key"], ["seq"])


def generate_skewed_rows(count=60, seed=1):
    rng = random.Random(seed)
    keys = ["hot"] * 4 + ["", None, "rare"]
    values = [None, -(2**31), 2**31 - 1, *range(-3, 25, 3)]
    return [
        (seq * seq - 100, rng.choice(keys), rng.choice(values)) for seq in range(count)
    ]


def get_running_values(rows):
    """Yield each row's seq and key, plus that key's values up to and including the row."""
    values_by_key = defaultdict(list)
    for seq, key, value in rows:
        values_by_key[key].append(value)
        yield seq, key, list(values_by_key[key])


def drop_nulls(values):
    return [value for value in values if value is not None]


def make_single_key_rows(*values):
    return [(seq, "k", value) for seq, value in enumerate(values)]


@pytest.fixture(params=["table", "batches"])
def run(request, spark, tmp_path):
    """Return a runner that applies a transform to one DataFrame, or to uneven micro-batches including an empty one."""

    def run_as_table(rows, transform, schema=SCHEMA):
        return to_multiset(transform(table(spark, schema, rows[::-1]), NO_STATE))

    def run_as_micro_batches(rows, transform, schema=SCHEMA):
        boundaries = [0, len(rows) // 4, len(rows) // 4, len(rows) * 2 // 3, len(rows)]
        batches = [rows[start:end][::-1] for start, end in pairwise(boundaries)]
        return sum(
            run_in_batches(spark, tmp_path, schema, batches, transform), Counter()
        )

    return run_as_table if request.param == "table" else run_as_micro_batches


def test_running_aggregates_match_reference(run):
    aggregates = {
        "n": folds.count(),
        "sum": folds.total("value"),
        "low": folds.min_aggregate("value"),
        "first": folds.first("value", ["seq"]),
        "last": folds.last("value", ["seq"]),
    }
    rows = generate_skewed_rows()
    result = run(
        rows,
        lambda df, state: running(df, PER_KEY, aggregates, state).select(
            "seq", "n", before("n"), "sum", "low", "first", before("last")
        ),
    )
    assert result == Counter(
        (
            seq,
            len(values),
            len(values) - 1,
            sum(drop_nulls(values)) if drop_nulls(values) else None,
            min(drop_nulls(values), default=None),
            values[0],
            [None, *values][-2],
        )
        for seq, _, values in get_running_values(rows)
    )


def test_series_without_keys_aggregates_globally(run):
    rows = generate_skewed_rows()
    result = run(
        rows,
        lambda df, state: running(
            df, SeriesSpec([], ["seq"]), {"n": folds.count()}, state
        )["seq", "n"],
    )
    assert result == Counter(
        (row[0], row_number) for row_number, row in enumerate(rows, 1)
    )


@pytest.mark.parametrize("k", [1, 5])
def test_running_top_k_matches_reference(run, k):
    rows = generate_skewed_rows()
    result = run(
        rows,
        lambda df, state: running_top_k(df, PER_KEY, "value", k, state).drop(
            "key", "value"
        ),
    )
    expected = (
        (seq, *(sorted(drop_nulls(values), reverse=True) + [None] * k)[:k])
        for seq, _, values in get_running_values(rows)
    )
    assert result == Counter(expected)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 3)),
        min_size=8,
        max_size=40,
    )
)
def test_running_histogram_matches_reference(spark, pairs):
    rows = [(seq, *pair) for seq, pair in enumerate(pairs)]
    result = running_histogram(table(spark, SCHEMA, rows), PER_KEY, "value").select(
        "seq", "n", "n_distinct"
    )
    assert to_multiset(result) == Counter(
        (seq, seen.count(seen[-1]), len(set(seen)))
        for seq, _, seen in get_running_values(rows)
    )


def test_max_by_and_min_by_break_ties_by_earliest_row(spark):
    aggregates = {
        "high": folds.max_by_aggregate("value", "seq", ["seq"]),
        "low": folds.min_by_aggregate("value", "seq", ["seq"]),
    }
    result = running(
        table(spark, SCHEMA, make_single_key_rows(None, 5, 9, 9, 2, 2)),
        PER_KEY,
        aggregates,
    ).orderBy("seq")
    assert result.select("high.seq", "low.seq").collect() == [
        (None, None),
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 4),
        (2, 4),
    ]


def test_changelog_retracts_previous_sum_even_if_unchanged(run):
    result = run(
        make_single_key_rows(None, 1, 0),
        lambda df, state: to_changelog(df, PER_KEY, "sum", folds.total("value"), state),
    )
    expected = [
        (0, "+I", None),
        (1, "-U", None),
        (1, "+U", 1),
        (2, "-U", 1),
        (2, "+U", 1),
    ]
    assert result == Counter((seq, "k", op, total) for seq, op, total in expected)


def test_jumps_use_zero_baseline_and_do_not_overflow(run):
    rows = make_single_key_rows(11, 21, None, 32, 5, 2**31 - 1, -(2**31))
    result = run(
        rows,
        lambda df, state: jumps(df, PER_KEY, "value", 10, state)["value", "previous"],
    )
    assert result == Counter(
        [(11, 0), (32, 21), (5, 32), (2**31 - 1, 5), (-(2**31), 2**31 - 1)]
    )


def test_custom_fold_supports_associative_non_commutative_function(run):
    rows = [(seq, key, str(value)) for seq, key, value in generate_skewed_rows()]

    def concatenate(df, state):
        folded_df = custom_fold(
            df,
            PER_KEY,
            ["value"],
            lambda a, b: (a.value + b.value,),
            state,
            associative=True,
        )
        return folded_df.select("seq", "result.value")

    result = run(rows, concatenate, "seq bigint, key string, value string")
    assert result == Counter(
        (seq, "".join(values)) for seq, _, values in get_running_values(rows)
    )


def test_custom_fold_supports_non_associative_function(run):
    rows = [(seq, key, seq % 7) for seq, key, _ in generate_skewed_rows()]

    def subtract(df, state):
        folded_df = custom_fold(
            df,
            PER_KEY,
            ["value"],
            lambda a, b: (a.value - b.value,),
            state,
            associative=False,
        )
        return folded_df.select("seq", "result.value")

    assert run(rows, subtract) == Counter(
        (seq, values[0] - sum(values[1:]))
        for seq, _, values in get_running_values(rows)
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 2), (3, 3), (1, 1), (2, 5)])
def test_count_windows_match_reference(run, size, slide):
    rows = generate_skewed_rows()

    def aggregate_windows(df, state):
        aggregates = F.max("seq"), F.count("*")
        return aggregate_count_windows(
            df, PER_KEY, size, slide, *aggregates, memory=state
        )

    assert run(rows, aggregate_windows) == Counter(
        (key, len(values) // slide, seq, len(values[-size:]))
        for seq, key, values in get_running_values(rows)
        if len(values) % slide == 0
    )


@pytest.mark.parametrize("renew_on_read", [True, False])
def test_ttl_values_match_reference(run, renew_on_read):
    rng = random.Random(3)
    rows = [
        (time, rng.choice("aab"), rng.choice([None, None, time]))
        for time in sorted(rng.sample(range(120), 70))
    ]
    expected, state_by_key = Counter(), {}
    for time, key, value in rows:
        stored_value, renewed_at = state_by_key.get(key, (None, time))
        stored_value = stored_value if time - renewed_at < 5 else None
        expected[time, stored_value] += 1
        if value is not None or renew_on_read:
            state_by_key[key] = (stored_value if value is None else value, time)

    def add_ttl_value(df, state):
        return with_ttl_value(
            df, PER_KEY, F.col("value"), 5, state, renew_on_read=renew_on_read
        )["seq", "remembered"]

    assert run(rows, add_ttl_value) == expected


def test_expired_values_are_evicted_from_state(spark, tmp_path):
    def add_ttl_value(df, state):
        return with_ttl_value(df, PER_KEY, F.col("value"), 5, state, renew_on_read=True)

    run_in_batches(
        spark,
        tmp_path,
        SCHEMA,
        [[(0, "old", 1), (1, "read", 2)], [(5, "read", None)]],
        add_ttl_value,
    )
    assert to_multiset(
        tables.BatchTable(spark, tmp_path / "live-values-1").read()
    ) == Counter([("read", 5, 2)])


@pytest.mark.parametrize("max_updates_in_plan", [100, 3])
def test_latest_setting_matches_for_lookup_and_scan_strategies(
    spark, max_updates_in_plan
):
    updates = [(3, 1, 30), (3, 0, 31), (5, 2, 50), (9, 3, 90), (10, 4, 100)]
    rows = [(time, seq) for time in range(12) for seq in range(2)]
    result = with_latest_setting(
        table(spark, "time bigint, seq bigint", rows),
        table(spark, "time bigint, seq bigint, level int", updates),
        "time",
        "seq",
        "level",
        default=-1,
        max_updates_in_plan=max_updates_in_plan,
    )
    expected = [
        (
            *row,
            max([update for update in updates if update[0] < row[0]], default=[-1])[-1],
        )
        for row in rows
    ]
    assert to_multiset(result) == Counter(expected)


def test_state_survives_batch_retries_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    batches = [
        [(0, "a", 1), (1, None, 10)],
        [(2, "a", 2)],
        [(3, "a", 3)],
        [(4, "a", 4), (5, None, 20)],
    ]

    def compute_running_sum(df, state):
        return running(df, PER_KEY, {"sum": folds.total("value")}, state).select(
            "key", "sum"
        )

    outputs = run_in_batches(
        spark, tmp_path, SCHEMA, batches, compute_running_sum, attempts=2
    )
    assert outputs[-1] == Counter([("a", 10), (None, 30)])
