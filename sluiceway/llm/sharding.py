"""Stratified sharding: split a corpus into shards with equal row counts that preserve its source distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.frames import (
    ROW,
    GROUP_SIZE,
    pack_columns,
    row_hash,
    deterministic_uniform,
    unpack_columns,
)
from sluiceway.session import get_shuffle_partitions
from sluiceway.storage import PathLike, materialize

SLICES_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    stratum: str = "source",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based position within that shard.

    Rows in a stratum are ordered by a seeded hash of their ``identity`` columns, and row ``r`` of ``n`` gets the
    fractional rank ``(r + phase) / n``. The phase is a random offset per stratum, so that very small strata are also
    spread out. When sorted by this rank, every contiguous range has the same distribution as the full corpus. Shards
    are consecutive ranges whose row counts differ by at most one.

    Both rankings range-partition the rows into slices and use cumulative slice counts as offsets, so no task has to
    sort an entire stratum.

    Null is treated as its own stratum. Rows with duplicate or null identities each get a distinct slot, ordered by a
    hash of the full row; if such rows are common, add a distinguishing column to ``identity``. If there are fewer
    rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = SLICES_PER_PARTITION * num_partitions
    # Wrap the stratum in a struct to make the join null-safe.
    keys = {
        "stratum": F.struct(F.col(stratum).alias("value")),
        "draw": deterministic_uniform(seed, *identity),
    }
    sliced_df = pack_columns(df, **keys).withColumn(
        "slice", F.floor(F.col("draw") * num_slices)
    )
    stratum_offsets_df = materialize(_compute_slice_offsets(sliced_df, ["stratum"]))

    def with_fractional_rank(ranked_df: DataFrame, *keep_columns: str) -> DataFrame:
        fraction = (F.col("rank") + deterministic_uniform(seed + 1, "stratum")) / F.col(
            "total"
        )
        return ranked_df.select(
            *keep_columns,
            fraction.alias("fraction"),
            F.floor(fraction * num_slices).alias("slice"),
        )

    # The fractional ranks depend only on the counts, so generate them from those to avoid rescanning the input.
    exploded_rank = F.explode(
        F.sequence("before", F.col("before") + F.col(GROUP_SIZE) - 1)
    )
    ranks_df = stratum_offsets_df.repartition(num_partitions, "slice").withColumn(
        "rank", exploded_rank
    )
    global_offsets_df = materialize(
        _compute_slice_offsets(with_fractional_rank(ranks_df), [])
    )

    stratum_ranked_df = _with_rank(
        sliced_df, stratum_offsets_df, ["stratum"], ["draw", row_hash()]
    )
    interleaved_df = _with_rank(
        with_fractional_rank(stratum_ranked_df, ROW, "stratum"),
        global_offsets_df,
        [],
        ["fraction", "stratum"],
    )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"rank * {num_shards} div total")
    )
    slot = F.expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}")
    return unpack_columns(
        sharded_df, {"shard": F.col("shard").cast("int"), "slot": slot}
    )


def write_shards(sharded_df: DataFrame, num_shards: int, output_dir: PathLike) -> None:
    """Write the output of ``assign_shards`` to a new directory, as one Parquet file per shard sorted by slot."""
    sorted_df = sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))


def _compute_slice_offsets(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each slice's row count (``GROUP_SIZE``), offset within its group (``before``) and group ``total``."""
    counts_df = df.groupBy(*group_by, "slice").agg(F.count("*").alias(GROUP_SIZE))
    group_window = Window.partitionBy(*group_by)
    offset = F.sum(GROUP_SIZE).over(group_window.orderBy("slice")) - F.col(GROUP_SIZE)
    return counts_df.withColumns(
        {"before": offset, "total": F.sum(GROUP_SIZE).over(group_window)}
    )


def _with_rank(
    df: DataFrame,
    offsets_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    )
    return df.join(offsets_df, [*group_by, "slice"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
