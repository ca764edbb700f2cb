"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    expand_ranges,
    build_list_array,
    flatten_list_array,
    sizes_to_offsets,
)
from sluiceway.llm.hnsw import NO_NODE, HnswGraph
from sluiceway.session import get_shuffle_partitions
from sluiceway.storage import PathLike, materialize

QUERY_BLOCK_ROWS = 16_384
_QUERY_BLOCK_SIZE = 256
_INDEX_SCHEMA = "shard int, links int, vectors array<double>, neighbours array<int>, copies array<int>, ids array<long>"
_HIT_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Build parameters for the HNSW index.

    Attributes:
        shard_rows: Upper bound on the expected number of rows per shard, which limits memory use per task.
        links: Number of neighbours per node (HNSW ``M``). The bottom layer has twice as many.
        build_width: Beam width used to find a new node's neighbours (HNSW ``efConstruction``).
    """

    shard_rows: int = 16_384
    links: int = 24
    build_width: int = 64


def build_index(
    vectors: DataFrame,
    config: IndexConfig = IndexConfig(),
    output_dir: PathLike | None = None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build the index and write it to a new directory, as one Parquet row of flat arrays per shard.

    Rows are hash-partitioned by id, so a large group of identical vectors does not cause skew. Within a shard,
    identical vectors share one node, and ``copies`` holds the number of ``ids`` that belong to each node.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite
    component. Vectors of different lengths are zero-padded. Duplicate rows are indexed once.
    """
    if config.links < 2:
        raise ValueError("a node needs at least two links")
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    num_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, config)

    sharded_df = valid_df.withColumn("shard", _hash_bucket(num_shards)).repartitionById(
        num_shards, "shard"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA), output_dir
    )


def search_index(
    index_df: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    width: int = 160,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding the query's own id.

    Each query block searches each shard's graph in single precision with a beam width of ``width``. Candidates are
    rescored in double precision against the original vectors, and the per-shard top hits are merged. Returns
    ``query_id``, a 1-based ``rank``, the id and ``score``; ties go to the smaller id. Invalid queries are skipped by
    the same rules as in ``build_index``. If different vectors share an id, the highest score is used.
    """
    hits_df = _search_shards(
        index_df,
        _select_valid_vectors(queries, id_column, vector_column),
        k,
        partial(_search_graph, max(width, k + 1)),
    )
    return hits_df.withColumnRenamed("id", id_column)


def measure_recall(
    index_df: DataFrame,
    queries: DataFrame,
    found: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall@k of ``found`` against a brute-force search, or 1 if there are no true neighbours."""
    ground_truth_df = _search_shards(
        index_df,
        _select_valid_vectors(queries, id_column, vector_column),
        k,
        partial(_search_brute_force, k + 1),
    )
    hits_df = found.select(
        "query_id", F.col(id_column).alias("id"), F.lit(1).alias("hit")
    )
    recall = (
        ground_truth_df.join(hits_df, ["query_id", "id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    ).filter(is_valid)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")


class _Shard:
    """One index row, deserialized into NumPy arrays and an HNSW graph."""

    def __init__(self, row: pa.Table) -> None:
        self.ids = flatten_list_array(row["ids"])[0]
        self.copies = flatten_list_array(row["copies"])[0]
        self.id_starts = sizes_to_offsets(self.copies)[:-1]
        self.vectors = flatten_list_array(row["vectors"])[0].reshape(
            len(self.copies), -1
        )
        self.graph = HnswGraph.from_flat(
            _to_scaled_float32(self.vectors),
            flatten_list_array(row["neighbours"])[0],
            row["links"][0].as_py(),
        )


_CandidateFinder = Callable[[_Shard, np.ndarray], np.ndarray]


def _search_shards(
    index_df: DataFrame, queries: DataFrame, k: int, find_candidates: _CandidateFinder
) -> DataFrame:
    """Cogroup every query block with every shard and merge the hits into the top ``k`` per query."""
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / QUERY_BLOCK_ROWS), 1)
    num_tasks = min(
        num_shards * num_blocks,
        max(num_shards, get_shuffle_partitions(index_df.sparkSession)),
    )

    def replicate_and_group(
        rows: DataFrame, replica_column: str, count: int
    ) -> GroupedData:
        replicated_df = rows.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        )
        task_id = F.pmod(
            F.col("shard").cast("long") * num_blocks + F.col("block"), F.lit(num_tasks)
        ).cast("int")
        return (
            replicated_df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "block")
        )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_query_block(shard, block, k, find_candidates)

    grouped_queries = replicate_and_group(
        queries.withColumn("block", _hash_bucket(num_blocks)), "shard", num_shards
    )
    hits_df = (
        replicate_and_group(index_df, "block", num_blocks)
        .cogroup(grouped_queries)
        .applyInArrow(search_block, _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a float64 matrix, truncated or zero-padded to ``width`` (default: the longest vector)."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32, scaled so that inner products cannot overflow."""
    return (
        vectors / np.abs(vectors).max(axis, keepdims=True, initial=np.finfo(float).tiny)
    ).astype(np.float32)


def _build_shard(rows: pa.Table, config: IndexConfig) -> pa.Table:
    shard_id = rows["shard"][0].as_py()
    vectors, vector_indices = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(shard_id).permutation(len(vectors))
    nodes, ids = np.unique(
        np.stack([np.argsort(permutation)[vector_indices], rows["id"].to_numpy()]),
        axis=1,
    )
    graph = HnswGraph.build(
        _to_scaled_float32(vectors[permutation]), config.links, config.build_width
    )
    arrays = {
        "vectors": vectors[permutation].ravel(),
        "neighbours": graph.flat_neighbours(),
        "copies": np.bincount(nodes).astype(np.int32),
        "ids": ids,
    }
    list_columns = {
        name: build_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "shard": np.int32([shard_id]),
            "links": np.int32([config.links]),
            **list_columns,
        }
    )


def _search_graph(width: int, shard: _Shard, queries: np.ndarray) -> np.ndarray:
    return shard.graph.search(_to_scaled_float32(queries, axis=1), width)


def _search_brute_force(count: int, shard: _Shard, queries: np.ndarray) -> np.ndarray:
    nodes_by_id = np.argsort(shard.ids[shard.id_starts])
    return nodes_by_id[
        np.argsort(-queries @ shard.vectors[nodes_by_id].T, stable=True)[:, :count]
    ]


def _search_query_block(
    row: pa.Table, block: pa.Table, k: int, find_candidates: _CandidateFinder
) -> pa.Table:
    """Return the top ``k`` hits for each query in one shard, with exact scores."""
    if not row.num_rows or not block.num_rows:
        return pa.table(
            {"query_id": np.int64([]), "id": np.int64([]), "score": np.float64([])}
        )
    shard, batch_results = _Shard(row), []
    for start in range(0, block.num_rows, _QUERY_BLOCK_SIZE):
        batch = block.slice(start, _QUERY_BLOCK_SIZE)
        queries = _to_matrix(batch["vector"], shard.vectors.shape[1])
        candidates = find_candidates(shard, queries)
        query_indices = np.nonzero(candidates != NO_NODE)[0]
        nodes = candidates[candidates != NO_NODE]
        scores = np.einsum("ij,ij->i", queries[query_indices], shard.vectors[nodes])
        # A node's ids are sorted ascending, so only the first k can rank, or k + 1 if they include the query's own id.
        pair_indices, id_positions = expand_ranges(
            shard.id_starts[nodes], np.minimum(shard.copies[nodes], k + 1)
        )
        query_ids = batch["id"].to_numpy()[query_indices[pair_indices]]
        ids = shard.ids[id_positions]
        hits = pa.table(
            {"query_id": query_ids, "id": ids, "score": scores[pair_indices]}
        ).filter(query_ids != ids)
        batch_results.append(_top_k_hits(hits, k))
    return _top_k_hits(pa.concat_tables(batch_results), k)


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    distinct_hits = hits.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("id", "ascending"),
    ]
    sorted_hits = distinct_hits.rename_columns({"score_max": "score"}).sort_by(
        sort_keys
    )
    query_ids = sorted_hits["query_id"].to_numpy()
    return sorted_hits.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )
