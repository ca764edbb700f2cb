"""Tests for incremental state reads and writes, state retention, and savepoints."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from sluiceway.jobs import upgrades
from sluiceway.operators.alerts import with_latest_setting
from sluiceway.operators.running import running_count, with_stored_counts
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sinks import tables
from sluiceway.sinks.tables import BatchTable, MergedTable, NamedTables
from sluiceway.streaming.memory import MicroBatchStateStore, TimeRange
from sluiceway.streaming.queries import start_stateful_query
from tests.awkward_tables import EPOCH, make_edge_case_tables
from tests.support import to_multiset, run_in_batches, stream


def test_small_batch_updates_state_only_for_its_keys(spark, tmp_path, either_store):
    batches = [[(seq, f"word{seq}") for seq in range(20_000)], [(20_000, "word7")]]
    stream_df = with_stored_counts(
        stream(spark, tmp_path / "in", "seq int, word string", batches), ["word"]
    )
    output = BatchTable(spark, tmp_path / "output")

    def add_running_count(batch_df, state_store):
        return running_count(batch_df, SeriesSpec(["word"], ["seq"]), "n", state_store)

    query = start_stateful_query(
        stream_df, add_running_count, output.append, tmp_path / "checkpoint"
    )
    query.awaitTermination()
    [state_metrics] = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (20_000, 1)
    assert output.read().filter("n > 1").collect() == [(20_000, "word7", 2)]
    assert not (tmp_path / "checkpoint" / "memory").exists()


def test_compacting_small_batches_does_not_rewrite_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 3)
    totals = MergedTable(
        spark, tmp_path, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        totals.merge(
            spark.range(1 if batch_id else 50_000).withColumn("n", F.lit(1)), batch_id
        )
    assert (
        list(tmp_path.glob("*-since1-*"))
        and not list(tmp_path.glob("*-all-*"))
        and not list(tmp_path.glob("1-*"))
    )
    assert to_multiset(totals.read().groupBy("n").count()) == Counter(
        [(1, 49_999), (7, 1)]
    )


def test_timeline_evicts_time_range_one_batch_after_expiry(spark, tmp_path):
    state_sink = NamedTables(spark, tmp_path)
    retained_batch_ids = []
    for batch_id in (0, 1, 1, 2):
        MicroBatchStateStore(state_sink, batch_id).timeline("rows").advance(
            spark.range(1), TimeRange(batch_id, batch_id), batch_id
        )
        retained_batch_ids.append(
            sorted(batch_dir.name[0] for batch_dir in tmp_path.glob("rows-1/*-add-*"))
        )
    assert retained_batch_ids == [["0"], ["0", "1"], ["0", "1"], ["1", "2"]]


def test_retains_only_setting_updates_that_future_rows_can_match(spark, tmp_path):
    def process_batch(batch_df, state_store):
        events_df = batch_df.filter("level IS NULL").drop("level")
        updates_df = batch_df.filter("level IS NOT NULL")
        return with_latest_setting(
            events_df, updates_df, "time", "seq", "level", -1, state_store
        ).select("level")

    first_batch = [(time, time, 10 * time) for time in range(1, 7)] + [(5, 0, None)]
    emitted = run_in_batches(
        spark,
        tmp_path,
        "time bigint, seq bigint, level int",
        [first_batch, [], [(5, 1, None)]],
        process_batch,
    )
    assert emitted == [Counter([(40,)]), Counter(), Counter([(40,)])]
    assert sorted(
        row.time
        for row in BatchTable(spark, tmp_path / "setting-updates-1").read().collect()
    ) == [4, 5, 6]


def test_savepoint_restores_repeatedly_with_different_parallelism(
    spark, awkward_dir, tmp_path
):
    savepoint_time = EPOCH + timedelta(seconds=100)
    levels_by_sensor = {}
    expected = []
    for seq, sensor, _, level, _, arrival_time in sorted(
        make_edge_case_tables()["readings"], key=lambda row: (row[-1], row[0])
    ):
        if sensor is not None and level is not None:
            previous_levels = levels_by_sensor.setdefault(sensor, [])
            if arrival_time >= savepoint_time and (level - 10) * len(
                previous_levels
            ) > sum(previous_levels):
                alert_number = 1 + sum(alert[1] == sensor for alert in expected)
                expected.append(
                    (
                        seq,
                        sensor,
                        level,
                        len(previous_levels),
                        sum(previous_levels),
                        alert_number,
                    )
                )
            previous_levels.append(level)

    upgrades.save_totals(tmp_path, spark, awkward_dir, savepoint_time)
    for num_tasks in (1, 5):
        assert (
            to_multiset(
                upgrades.alert_above_mean(tmp_path, spark, awkward_dir, num_tasks)
            )
            == Counter(expected)
            != Counter()
        )
