"""Tests for skew handling and the physical plans of batch jobs."""

import re

import pytest
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.lookup import SortedLookup
from sluiceway.jobs import lateness, rolling, routing, sql, windows, words
from sluiceway.operators.running import running
from sluiceway.plans.layout import repartition_by_expression
from sluiceway.plans.pieces import (
    MIN_CHUNK_ROWS_SETTING,
    CHUNK_COL,
    SeriesSpec,
    plan_hot_key_chunks,
)
from sluiceway.plans.salting import (
    HotKeys,
    find_hot_keys,
    load_or_find_hot_keys,
    salt_join_inputs,
)
from sluiceway.session import session_settings
from sluiceway.storage import Location

ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are null and `seq` is skewed toward low values."""
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: 100}):
        yield spark.range(ROWS).selectExpr(
            "id * id * id AS seq", "if(id % 3 = 0, NULL, id % 5000) AS key"
        )


def max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_only_hot_key_is_split_into_chunks(skewed):
    chunk_plan = plan_hot_key_chunks(skewed, SeriesSpec(["key"], ["seq"]))
    assert skewed.where(chunk_plan.is_cut).select("key").distinct().collect() == [
        (None,)
    ]
    assert max_group_size(chunk_plan.numbered(skewed), "key", CHUNK_COL) < ROWS / 16


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregate_balances_rows_across_tasks(skewed, keys):
    counted_df = running(skewed, SeriesSpec(keys, ["seq"]), {"n": folds.count()}).where(
        "n > 0"
    )
    assert (
        max_group_size(counted_df.withColumn("task", F.spark_partition_id()), "task")
        < 1.6 * ROWS / 8
    )


def test_running_aggregate_shuffles_input_once(skewed, capsys):
    plan = get_query_plan(
        running(skewed, SeriesSpec(["key"], ["seq"]), {"n": folds.count()}), capsys
    )
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert "Join" not in plan


def test_salting_spreads_hot_key_and_replicates_only_matching_rows(spark, skewed):
    left = skewed.fillna(0)
    right = spark.range(5_000).toDF("key")
    left, right, salt_cols = salt_join_inputs(
        left, right, ["key"], find_hot_keys(left, right, ["key"])
    )
    assert left.count() == ROWS
    assert max_group_size(left, "key", *salt_cols) < ROWS / 16
    assert right.where("key <> 0").count() == 4_999


def test_salting_spreads_join_output_of_small_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    left, right, salt_cols = salt_join_inputs(
        left, right, ["key"], find_hot_keys(left, right, ["key"])
    )
    joined_df = left.join(right, ["key", *salt_cols])
    assert joined_df.count() == 1_000 * 1_000 + 2_000
    assert max_group_size(joined_df, "key", *salt_cols) < 1_000 * 1_000 / 16


def test_later_run_reuses_persisted_hot_keys(spark, tmp_path):
    initial_hot_keys = HotKeys({-(2**63): 3}, {})
    assert (
        load_or_find_hot_keys(Location(spark, tmp_path), lambda: initial_hot_keys)
        == initial_hot_keys
    )
    assert (
        load_or_find_hot_keys(Location(spark, tmp_path), lambda: HotKeys({}, {1: 2}))
        == initial_hot_keys
    )


def test_large_lookup_keeps_plan_small_when_filtered(spark, capsys):
    lookup = SortedLookup.collect(
        spark.range(0, 15_000, 3).toDF("start"), at_most=5_000
    )
    counted_df = lookup.with_count(
        spark.range(-2, 15_005), "n", lambda entry: entry["start"] < F.col("id")
    )
    mismatched_df = counted_df.where("n <> least(5000, greatest(0, ceil(id / 3)))")
    assert get_query_plan(mismatched_df, capsys).count("CASE WHEN") <= 13
    assert mismatched_df.isEmpty()


def test_partition_expression_determines_physical_partition(spark):
    df = repartition_by_expression(spark.range(-5, 9), 3, F.col("id")).withColumn(
        "task", F.spark_partition_id()
    )
    assert all(row.task == row.id % 3 for row in df.collect())


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (routing.sensor_field_expansion, 0),
        (routing.number_union, 0),
        (sql.sensor_id_hash, 0),
        (words.split_words_lateral, 0),
        (words.split_words_left_lateral, 0),
        (rolling.rolling_max_by, 1),
        (sql.weighted_score_average, 1),
        (windows.event_window_sliding, 1),
        (windows.window_top_levels, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(
    spark, stored_dir, capsys, job, shuffles
):
    plan = get_query_plan(job(spark, stored_dir), capsys)
    assert plan.count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_lateness_audit_avoids_single_partition_sort(spark, stored_dir, capsys):
    plan = get_query_plan(lateness.lateness_audit(spark, stored_dir), capsys)
    assert "SinglePartition" not in plan[: plan.index("Union")]


def test_filters_and_projections_are_pushed_down(spark, stored_dir, capsys):
    assert "EqualTo(id,s1)" in get_query_plan(
        routing.sensor_filter(spark, stored_dir), capsys
    )
    plan = get_query_plan(sql.sql_view_chain(spark, stored_dir), capsys)
    assert (
        "GreaterThan(gateway,7)" in plan
        and "ReadSchema: struct<vc:int,gateway:int>" in plan
    )


def test_weighted_average_uses_partial_aggregation_before_shuffle(
    spark, stored_dir, capsys
):
    plan = get_query_plan(sql.weighted_score_average(spark, stored_dir), capsys)
    assert plan[plan.index("Exchange") :].count("partial_sum") == 2
