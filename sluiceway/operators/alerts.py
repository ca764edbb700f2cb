"""Operators that compare each row with earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import folds
from sluiceway.functions.lookup import SortedLookup
from sluiceway.functions.times import time_literal
from sluiceway.operators.progress import measure_batch_progress
from sluiceway.operators.ranking import top_n_per_group
from sluiceway.operators.running import before, running
from sluiceway.plans.pieces import SeriesSpec, plan_hot_key_chunks
from sluiceway.streaming.memory import NO_STATE, Memory

MAX_UPDATES_IN_PLAN = 20_000


def jumps(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    threshold: int,
    state_store: Memory = NO_STATE,
    initial: int = 0,
) -> DataFrame:
    """Return the rows whose value differs from the key's previous value by more than ``threshold``.

    The previous value is added as ``previous``. A key's first row is compared with ``initial``. Rows with a null
    value are skipped.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    scanned_df = running(
        non_null_df,
        series,
        {"_value": folds.last(value_col, series.order)},
        state_store,
    )
    with_previous_df = scanned_df.select(
        *df.columns, F.coalesce(before("_value"), F.lit(initial)).alias("previous")
    )
    widened_value = F.col(value_col) + F.lit(0).cast("bigint")
    return with_previous_df.filter(F.abs(widened_value - F.col("previous")) > threshold)


def with_ttl_value(
    df: DataFrame,
    series: SeriesSpec,
    value_to_store: Column,
    ttl: int,
    state_store: Memory = NO_STATE,
    *,
    renew_on_read: bool,
) -> DataFrame:
    """Add ``remembered``: the last non-null ``value_to_store`` among the key's earlier rows, unless it has expired.

    The first order column is the event time. A value expires ``ttl`` after it was stored or, with
    ``renew_on_read``, after the key's latest row. Streams must arrive in event-time order, and only
    unexpired values are kept in state.
    """
    event_time = F.col(series.order[0])
    state_slot = state_store.slot("live-values")
    state_columns = [*series.keys, *series.order, "_stored"]

    # Replay each value from an earlier batch as a row that writes it at its last renewal time.
    events = df.withColumns({"_stored": value_to_store, "_is_input": F.lit(True)})
    restored_df = state_slot.recall(events.select(*state_columns).schema)
    if restored_df is not None:
        events = events.unionByName(restored_df, allowMissingColumns=True)
    apply_ttl = _with_ttl_since_access if renew_on_read else _with_ttl_since_write
    result_df = state_store.reuse(
        apply_ttl(events, series, ttl).select(*events.columns, "remembered")
    )

    renewals_df = (
        result_df.withColumn("_stored", F.coalesce("_stored", "remembered"))
        if renew_on_read
        else result_df
    )
    max_event_time = events.agg(F.max(event_time)).scalar()
    unexpired_df = renewals_df.filter(
        F.col("_stored").isNotNull() & (max_event_time - event_time < ttl)
    ).select(*state_columns)
    state_slot.keep(
        top_n_per_group(
            unexpired_df,
            series.keys,
            [F.desc(name) for name in series.order],
            1,
            place=None,
        )
    )
    return result_df.filter("_is_input").select(*df.columns, "remembered")


def _with_ttl_since_write(events: DataFrame, series: SeriesSpec, ttl: int) -> DataFrame:
    event_time = F.col(series.order[0])
    stored_value = F.col("_stored")
    last_write_agg = folds.last(
        F.struct(event_time.alias("time"), stored_value.alias("value")),
        series.order,
        stored_value.isNotNull(),
    )
    last_write = F.col(before("_write"))
    unexpired_value = F.when(event_time - last_write["time"] < ttl, last_write["value"])
    return running(events, series, {"_write": last_write_agg}).withColumn(
        "remembered", unexpired_value
    )


def _with_ttl_since_access(
    events: DataFrame, series: SeriesSpec, ttl: int
) -> DataFrame:
    event_time = F.col(series.order[0])
    stored_value = F.col("_stored")
    chunk_plan = plan_hot_key_chunks(events, series)
    last_access_df = running(
        events, series, {"_seen": folds.max_aggregate(event_time)}, pieces=chunk_plan
    )
    is_expired = event_time - F.col(before("_seen")) >= ttl
    # A row that finds the value expired overwrites it, even if its own value is null.
    last_write_agg = folds.last(
        stored_value, series.order, stored_value.isNotNull() | is_expired
    )
    last_value_df = running(
        last_access_df, series, {"_held": last_write_agg}, pieces=chunk_plan
    )
    return last_value_df.withColumn(
        "remembered", F.when(~is_expired, F.col(before("_held")))
    )


def with_latest_setting(
    df: DataFrame,
    updates_df: DataFrame,
    time_col: str,
    position_col: str,
    setting_col: str,
    default: object,
    state_store: Memory = NO_STATE,
    max_updates_in_plan: int = MAX_UPDATES_IN_PLAN,
) -> DataFrame:
    """As-of join: add ``setting_col`` from the latest update strictly before each row, or ``default`` if there is none.

    Both inputs must have ``time_col`` and ``position_col``; ties between updates are broken by the highest
    position. Up to ``max_updates_in_plan`` updates are embedded in the plan as a lookup, which avoids shuffling
    the rows. Above that limit, the updates are unioned with the rows and forward-filled by a parallel scan.

    On a stream, rows must arrive in event-time order. Updates may run ahead of them, but must not lag behind.
    Only the update in effect at the latest row and any later updates are kept in state.
    """
    state_slot = state_store.slot("setting-updates")
    all_updates_df = state_store.reuse(
        state_slot.with_recalled(updates_df.select(time_col, position_col, setting_col))
    )
    if state_store is not NO_STATE:
        is_past = (
            F.col(time_col)
            < time_literal(measure_batch_progress(df, time_col, state_store).now)
        ).eqNullSafe(True)
        active_update_df = (
            all_updates_df.filter(is_past)
            .orderBy(F.desc(time_col), F.desc(position_col))
            .limit(1)
        )
        state_slot.keep(all_updates_df.filter(~is_past).union(active_update_df))

    lookup = SortedLookup.collect(all_updates_df, at_most=max_updates_in_plan + 1)
    if len(lookup) <= max_updates_in_plan:
        matched_df = lookup.with_last(
            df, setting_col, lambda update: update[time_col] < F.col(time_col)
        )
        return matched_df.withColumn(
            setting_col, F.coalesce(F.col(setting_col)[setting_col], F.lit(default))
        )

    merged_df = df.withColumn("_is_update", F.lit(False)).unionByName(
        all_updates_df.withColumn("_is_update", F.lit(True)), allowMissingColumns=True
    )
    order_cols = [time_col, "_is_update", position_col]
    filled_df = running(
        merged_df,
        SeriesSpec([], order_cols),
        {setting_col: folds.last(setting_col, order_cols, F.col("_is_update"))},
    )
    return filled_df.filter(~F.col("_is_update")).select(
        *df.columns, F.coalesce(setting_col, F.lit(default)).alias(setting_col)
    )
