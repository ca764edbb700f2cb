"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the vectors of one shard.

Similarity is the inner product. Searches are batched and vectorized, so each step takes only a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_NODE_BATCH_SIZE = 512
_DESCENT_BEAM_WIDTH = 4
# A beam entry is packed into one int64 that sorts best first: negated score, node id, then an "expanded" flag bit.
_EMPTY_BEAM_ENTRY = np.iinfo(np.int64).max


@dataclass
class HnswGraph:
    """An HNSW index. Nodes are numbered from the top layer down, so each layer is a prefix and node 0 is the entry point.

    Attributes:
        vectors: One float32 row per node.
        layers: Adjacency lists for each layer, bottom layer first, with one row per node padded with ``NO_NODE``.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, num_links: int, beam_width: int) -> HnswGraph:
        """Build the graph by inserting vectors in batches, using beam search. The vectors must be in random order."""
        num_slots = sum(
            size * degree for size, degree in _layer_shapes(len(vectors), num_links)
        )
        graph = cls.from_flat(vectors, np.full(num_slots, NO_NODE, np.int32), num_links)
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, _NODE_BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, num_links, beam_width)
            num_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, num_links: int
    ) -> HnswGraph:
        """Create a graph whose layers are views into an array in the format returned by ``flat_neighbours``."""
        shapes = _layer_shapes(len(vectors), num_links)
        flat_layers = np.split(
            neighbours, np.cumsum([size * degree for size, degree in shapes])[:-1]
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, best first, padded with ``NO_NODE``."""
        nearest = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            nearest = self._beam(
                self.layers[level],
                queries,
                nearest,
                _DESCENT_BEAM_WIDTH if level else beam_width,
            )
        return nearest

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's best unexpanded node until its whole beam is expanded."""
        # The extra last column is a sentinel for NO_NODE.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        results = np.full((len(queries), beam_width), _EMPTY_BEAM_ENTRY)
        active = np.arange(len(queries))
        beams = results.copy()
        frontier = entry_points
        while len(active):
            rows, columns = np.nonzero(~visited[active[:, None], frontier])
            query_ids = active[rows]
            nodes = frontier[rows, columns]
            visited[query_ids, nodes] = True
            scores = np.einsum(
                "ij,ij->i", queries.take(query_ids, 0), self.vectors.take(nodes, 0)
            )
            new_entries = np.full(frontier.shape, _EMPTY_BEAM_ENTRY)
            new_entries[rows, columns] = _encode_beam_entries(scores, nodes)
            beams = np.sort(np.hstack([beams, new_entries]))[:, :beam_width]

            best_positions = (beams & 1).argmin(axis=1)
            best_entries = beams[np.arange(len(active)), best_positions]
            beams[np.arange(len(active)), best_positions] |= 1
            has_unexpanded = best_entries & 1 == 0
            if not has_unexpanded.all():
                results[active[~has_unexpanded]] = beams[~has_unexpanded]
                active = active[has_unexpanded]
                beams = beams[has_unexpanded]
                best_entries = best_entries[has_unexpanded]
            frontier = layer.take(_decode_beam_nodes(best_entries), 0)
        return _decode_beam_nodes(results)

    def _insert(self, batch: np.ndarray, num_links: int, beam_width: int) -> None:
        nearest = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(self.layers):
            nodes = batch[batch < len(layer)]
            nearest = self._beam(
                layer,
                self.vectors[batch],
                nearest,
                beam_width if len(nodes) else _DESCENT_BEAM_WIDTH,
            )
            if len(nodes):
                neighbours = self._select(
                    nodes,
                    np.hstack(
                        [nearest[: len(nodes)], self._nearest_mates(nodes, num_links)]
                    ),
                    num_links,
                )
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, nodes, neighbours)

    def _nearest_mates(self, nodes: np.ndarray, count: int) -> np.ndarray:
        """Find nearest neighbours within a batch by brute force, since its nodes are not yet reachable in the graph."""
        scores = self.vectors[nodes] @ self.vectors[nodes].T
        np.fill_diagonal(scores, -np.inf)
        return nodes[np.argsort(-scores)[:, : min(count, len(nodes) - 1)]]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic, then backfill with the nearest pruned candidates."""
        scores = (self.vectors[candidates] @ self.vectors[nodes][:, :, None])[:, :, 0]
        entries = np.sort(
            np.where(
                candidates == NO_NODE,
                _EMPTY_BEAM_ENTRY,
                _encode_beam_entries(scores, candidates),
            )
        )
        candidates = _decode_beam_nodes(
            entries[:, : (entries != _EMPTY_BEAM_ENTRY).sum(axis=1).max()]
        )
        vectors = self.vectors[candidates]
        # Prune a candidate if it is closer to a higher-ranked selected candidate than to the node itself.
        dominates = vectors @ vectors.transpose(0, 2, 1) > self.vectors[nodes][
            :, None
        ] @ vectors.transpose(0, 2, 1)
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, stable=True)[:, :count], axis=1
        )

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and rerun neighbour selection for adjacency lists that overflow."""
        degree = layer.shape[1]
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], stable=True)
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        unique_targets, offsets, rows, counts = np.unique(
            targets, return_index=True, return_inverse=True, return_counts=True
        )
        used_slots = (layer[unique_targets] != NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[unique_targets],
            [(0, 0), (0, counts.max(initial=0))],
            constant_values=NO_NODE,
        )
        adjacency[rows, used_slots[rows] + np.arange(len(rows)) - offsets[rows]] = (
            sources
        )

        lengths = used_slots + counts
        overflowing = np.argsort(lengths, stable=True)[
            np.count_nonzero(lengths <= degree) :
        ]
        for start in range(0, len(overflowing), _NODE_BATCH_SIZE // 4):
            batch = overflowing[start : start + _NODE_BATCH_SIZE // 4]
            adjacency[batch, :degree] = self._select(
                unique_targets[batch], adjacency[batch, : lengths[batch].max()], degree
            )
        layer[unique_targets] = adjacency[:, :degree]


def _layer_shapes(node_count: int, num_links: int) -> list[tuple[int, int]]:
    """Return each layer's node count and maximum degree. One in every ``num_links`` nodes is also in the layer above."""
    shapes = [(node_count, 2 * num_links)]
    while shapes[-1][0] >= 2 * num_links:
        shapes.append((shapes[-1][0] // num_links, num_links))
    return shapes


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32).astype(np.int64)
    # Negative floats sort in reverse order when viewed as integers, so flip their magnitude bits.
    return (bits ^ ((bits >> 31) & 0x7FFFFFFF)) << 32 | nodes.astype(np.int64) << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
