"""Find linked pairs within groups using bounded-size tiles, without materializing the pairs as rows.

Each group is hash-partitioned into blocks. A tile pairs a block with itself or with another block, so the tiles of a
large group are distributed across all tasks. A large group is first screened against one member, its pivot. Members
close enough to the pivot ("settled" members) are treated as linked to each other without being compared, so a large
group of near-duplicates takes linear work. Every other pair is compared in exactly one tile.

When only members that share a bucket can be linked, each member is compared only with the blocks that contain a member
of one of its buckets. A large group that is only transitively connected then takes linear work too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import limit_arrow_batch_size, expand_ranges, split_by_size
from sluiceway.llm.components import union_edges
from sluiceway.llm.frames import GROUP_SIZE, salted_join
from sluiceway.session import get_shuffle_partitions
from sluiceway.storage import materialize

_TILE_KEY_COLUMNS = ("group", "low", "high")
_RESULT_COLUMNS = ("node", "root", "links")
_PAIR_BATCH_SIZE = 2**15

Pairs = tuple[np.ndarray, np.ndarray]


class TileBatch:
    """A batch of complete tiles. Tile ``t`` consists of ``rows[bounds[t]:bounds[t + 1]]``.

    ``is_screened`` flags the rows whose tile compares members with their pivot.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.is_screened = rows["screened"].to_numpy()
        self.bounds = np.append(_tile_starts(rows), rows.num_rows)
        tile_sizes = np.diff(self.bounds)
        in_high_block = rows["in_high_block"].to_numpy()
        high_block_starts = self.bounds[1:] - np.add.reduceat(
            in_high_block, self.bounds[:-1], dtype=np.int64
        )
        is_diagonal = rows["low"].to_numpy() == rows["high"].to_numpy()
        self._first_partner = np.where(
            is_diagonal,
            np.arange(rows.num_rows) + 1,
            np.repeat(high_block_starts, tile_sizes),
        )
        self._partners = np.where(
            in_high_block,
            0,
            np.repeat(self.bounds[1:], tile_sizes) - self._first_partner,
        )

    def pairs(self, start: int = 0, end: int | None = None) -> Iterator[Pairs]:
        """Yield candidate pairs of row indices in bounded batches, optionally only for a range of rows."""
        partner_counts = self._partners[start:end]
        first_partner = self._first_partner[start:end]
        for low, high in split_by_size(partner_counts, _PAIR_BATCH_SIZE):
            left, right = expand_ranges(
                first_partner[low:high], partner_counts[low:high]
            )
            yield left + low + start, right


Linker = Callable[[TileBatch], Iterator[Pairs]]


def link_groups(
    members_df: DataFrame,
    load_features: Callable[[DataFrame], DataFrame],
    linker: Linker,
    buckets_df: DataFrame | None = None,
) -> DataFrame:
    """Link the members of each group and return rows of ``node``, a ``root`` connected to it, and ``links``.

    A node may have several rows. Its ``links`` sum to the total ``copies`` of the nodes it is linked to.

    Args:
        members_df: A materialized table of ``group``, ``node`` and the node's ``copies``, with the group's ``pivot``
            and its number of ``blocks``.
        load_features: Adds the columns that ``linker`` needs to the members.
        linker: Yields the linked pairs in a batch of tiles; for screened tiles, the pairs close to the pivot.
        buckets_df: Rows of ``node``, a ``bucket`` that contains it, and a ``crowded`` flag that must be set for every
            bucket above a fixed size. If given, members that share no bucket need not be compared.
    """
    num_blocks = F.col("blocks")
    is_settled = F.col("settled")
    settled_share = F.col("settled_share")
    is_large = num_blocks > 1
    screening_df = members_df.withColumns(
        {"screened": is_large, "settled": is_large & (F.col("node") != F.col("pivot"))}
    )
    first_pass_df = materialize(
        _link_tiles(
            _assign_blocks(
                load_features(screening_df),
                F.lit(1),
                F.when(is_large, num_blocks).otherwise(0),
            ),
            linker,
        )
    )
    if members_df.filter(is_large).isEmpty():
        return first_pass_df.select(*_RESULT_COLUMNS)

    pivot_matches_df = first_pass_df.filter("screened AND node != root").select(
        "group", "node", F.lit(True).alias("settled")
    )
    flagged_df = members_df.filter(is_large).join(
        pivot_matches_df, ["group", "node"], "left"
    )
    flagged_df = materialize(
        flagged_df.withColumn(
            "settled", F.coalesce(is_settled, F.col("node") == F.col("pivot"))
        )
    )
    group_stats_df = flagged_df.groupBy("group").agg(
        F.count("*").alias(GROUP_SIZE),
        F.avg(is_settled.cast("int")).alias("settled_share"),
        F.sum(F.when(is_settled, F.col("copies"))).alias("settled_copies"),
    )
    with_stats_df = salted_join(
        flagged_df, materialize(group_stats_df), ["group"], ["node"]
    ).withColumn("screened", F.lit(False))
    settled_links_df = with_stats_df.filter(is_settled).select(
        "node", "pivot", F.col("settled_copies") - F.col("copies")
    )
    assigned_df = _assign_blocks(
        with_stats_df.filter(settled_share < 1),
        F.ceil(num_blocks * (1 - settled_share)),
        F.ceil(num_blocks * settled_share),
    )
    second_pass_df = _link_tiles(
        load_features(
            assigned_df
            if buckets_df is None
            else _prune_candidate_blocks(assigned_df, buckets_df)
        ),
        linker,
    )
    return (
        first_pass_df.filter("NOT screened")
        .select(*_RESULT_COLUMNS)
        .union(
            materialize(second_pass_df.select(*_RESULT_COLUMNS).union(settled_links_df))
        )
    )


def _assign_blocks(
    members_df: DataFrame, num_unsettled_blocks: Column, num_settled_blocks: Column
) -> DataFrame:
    """Hash ``settled`` and unsettled members into separate blocks. Only pairs of settled blocks are skipped.

    A member of a ``block`` is compared with the blocks numbered below its ``reach``: those listed in ``visits``, or
    all of them if ``visits`` is null.
    """
    is_settled = F.col("settled")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        is_settled, num_unsettled_blocks + F.pmod(node_hash, num_settled_blocks)
    ).otherwise(F.pmod(node_hash, num_unsettled_blocks))
    block_limit = F.when(is_settled, num_unsettled_blocks).otherwise(
        num_unsettled_blocks + num_settled_blocks
    )
    return members_df.withColumns(
        {
            "block": block_id,
            "reach": block_limit,
            "visits": F.lit(None).cast("array<bigint>"),
        }
    )


def _prune_candidate_blocks(assigned_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Restrict each member's ``visits`` to the blocks that share a bucket with it, unless it is in a crowded bucket."""
    bucketed_df = assigned_df.select("group", "node", "block").join(buckets_df, "node")
    # Partition crowded buckets by node as well, so that no window or collected list outgrows a small bucket.
    bucket_window = Window.partitionBy(
        "group", "bucket", F.when(F.col("crowded"), F.col("node"))
    )
    candidate_blocks = F.when(
        ~F.bool_or("crowded"), F.array_distinct(F.flatten(F.collect_list("near")))
    )
    candidates_df = (
        bucketed_df.withColumn("near", F.collect_set("block").over(bucket_window))
        .groupBy("node")
        .agg(candidate_blocks.alias("visits"))
    )
    return assigned_df.drop("visits").join(
        candidates_df.filter(F.col("visits").isNotNull()), "node", "left"
    )


def _link_tiles(assigned_df: DataFrame, linker: Linker) -> DataFrame:
    """Replicate each member into one tile per candidate block, then link the pairs within each tile."""
    limit_arrow_batch_size(assigned_df.sparkSession)
    own_block = F.col("block")
    block_limit = F.col("reach")
    other_block = F.col("other")
    candidate_blocks = F.coalesce(
        F.filter("visits", lambda block: block < block_limit),
        F.sequence(F.lit(0), block_limit - 1),
    )
    tile_columns = {
        "low": F.least(own_block, other_block),
        "high": F.greatest(own_block, other_block),
        "in_high_block": own_block > other_block,
    }
    replicated_df = (
        assigned_df.withColumn("other", F.explode(candidate_blocks))
        .withColumns(tile_columns)
        .drop("block", "reach", "visits", "other")
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _summarize_links(TileBatch(rows), linker)
            for rows in _rebatch_by_tile(batches)
        )

    # Tiles cost far more to compute than their byte size suggests, so partitions must not be coalesced by size.
    partitioned_df = replicated_df.repartition(
        get_shuffle_partitions(assigned_df.sparkSession), *_TILE_KEY_COLUMNS
    )
    schema = "group bigint, screened boolean, node bigint, root bigint, links bigint"
    return partitioned_df.sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "in_high_block", "node"
    ).mapInArrow(link_partition, schema)


def _summarize_links(tiles: TileBatch, linker: Linker) -> pa.RecordBatch:
    """Reduce the linked pairs to a spanning forest and a link count per row."""
    groups, nodes, copies = (
        tiles.rows[name].to_numpy() for name in ("group", "node", "copies")
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in linker(tiles):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_edges(roots, left, right)
    columns = {
        "group": groups,
        "screened": tiles.is_screened,
        "node": nodes,
        "root": nodes[roots],
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _tile_starts(rows: pa.Table) -> np.ndarray:
    keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEY_COLUMNS])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a sorted stream so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_starts(rows)[-1]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        pending = rows.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
