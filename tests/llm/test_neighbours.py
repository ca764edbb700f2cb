"""Test HNSW approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from sluiceway.llm import neighbours
from sluiceway.llm.hnsw import NO_NODE, HnswGraph
from sluiceway.llm.neighbours import (
    IndexConfig,
    build_index,
    measure_recall,
    search_index,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import table

SCHEMA = "vec_id bigint, embedding array<float>"


def make_random_vectors(kind, count, dim=32):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((count, dim))
    if kind == "clustered":
        vectors = (
            0.05 * vectors + rng.standard_normal((30, dim))[rng.zipf(1.5, count) % 30]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * (rng.lognormal(0, 0.7, (count, 1)) if kind == "uneven" else 1)
    ).astype(np.float32)


def reference_nearest_neighbours(rows, query_id, k):
    query = dict(rows)[query_id]
    scores = [
        (sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
    return [
        (query_id, rank, vec_id, score)
        for rank, (score, vec_id) in enumerate(top_k, start=1)
    ]


@pytest.mark.parametrize("kind", ["even", "uneven", "clustered"])
def test_deserialized_graph_has_high_recall(kind):
    vectors = make_random_vectors(kind, 3_000)
    config = IndexConfig()
    flat_neighbours = HnswGraph.build(
        vectors, config.links, config.build_width
    ).flat_neighbours()
    graph = HnswGraph.from_flat(vectors, flat_neighbours, config.links)
    assert [len(layer) for layer in graph.layers] == [3_000, 125, 5]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbour_ids = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert (
                len(set(neighbour_ids)) == len(neighbour_ids)
                and node not in neighbour_ids
                and max(neighbour_ids) < len(layer)
            )
    queries = vectors[::15]
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                len(set(a) & set(b)) / 20
                for a, b in zip(graph.search(queries, 160), ground_truth)
            ]
        )
        >= 0.95
    )


def test_sharded_search_meets_recall_target_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 25)
    rows = list(enumerate(make_random_vectors("even", 1_200).tolist()))
    vectors_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    index_df = build_index(vectors_df, IndexConfig(shard_rows=500))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    hits_df = search_index(index_df, queries_df, 10)
    hits = {(hit.query_id, hit.vec_id): hit.score for hit in hits_df.collect()}
    ground_truth = {
        (hit[0], hit[2]): hit[3]
        for query_id in range(0, 1_200, 20)
        for hit in reference_nearest_neighbours(rows, query_id, 10)
    }
    true_positives = hits.keys() & ground_truth.keys()
    assert (
        index_df.count() == 3
        and len(hits) == len(ground_truth)
        and len(true_positives) >= 0.9 * len(ground_truth)
    )
    assert all(
        hits[pair] == pytest.approx(ground_truth[pair], abs=1e-14)
        for pair in true_positives
    )
    odd_id_recall = sum(vec_id % 2 for _, vec_id in true_positives) / len(ground_truth)
    assert measure_recall(
        index_df, queries_df, hits_df.filter("vec_id % 2 = 1"), 10
    ) == pytest.approx(odd_id_recall)


@pytest.mark.parametrize("k", [3, 400])
def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark, k):
    valid_rows = [(vec_id, [1.0, 2.0]) for vec_id in range(300)] + [
        (300, [4.0]),
        (400, [-1.0, 0.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    rows = (
        valid_rows
        + valid_rows[::100]
        + list(zip(range(500, 1_100, 100), invalid_vectors))
        + [(None, [9.0, 9.0])]
    )
    vectors_df = table(spark, SCHEMA, rows)
    hits_df = search_index(
        build_index(vectors_df, IndexConfig(shard_rows=200)),
        vectors_df.filter("vec_id % 100 = 0"),
        k,
    )
    assert sorted(hits_df.collect()) == [
        hit
        for query_id in range(0, 500, 100)
        for hit in reference_nearest_neighbours(valid_rows, query_id, k)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "single"])
def test_returns_no_hits_without_candidates(spark, rows):
    vectors_df = table(spark, SCHEMA, rows)
    assert search_index(build_index(vectors_df), vectors_df, 5).collect() == []
