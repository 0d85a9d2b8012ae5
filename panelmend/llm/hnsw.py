"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelmend.llm.arrays import concat_ranges, runs

# Number of neighbours a new node links to on each layer (M in the HNSW paper). Nodes store up to
# 2 * DEGREE neighbours, and one in DEGREE is promoted to the next layer.
DEGREE = 16

# Number of vectors inserted or queried per batch.
BATCH_SIZE = 512

_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 4
_NO_NODE = -1

# Tolerance in radians for single-precision rounding error during candidate selection.
_ANGLE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index: ``layers`` of adjacency lists over ``vectors``, which must be in random order.

    Each layer contains a prefix of the layer below. A cluster of near duplicates would trap the
    search, so only its first vector becomes a node. ``host`` maps each vector to its representative
    node, and ``spread`` is the maximum angle between a node and the vectors it represents.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    host: np.ndarray
    spread: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, duplicate_threshold: float) -> "Hnsw":
        """Build the graph, assigning a vector to an existing node at cosine >= the threshold."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        layers = [
            np.full((size, 2 * DEGREE), _NO_NODE, np.int32) for size in layer_sizes
        ]
        graph = cls(
            np.float32(vectors),
            layers,
            np.arange(layer_sizes[0]),
            np.zeros(layer_sizes[0]),
        )
        for nodes in _insertion_batches(layer_sizes):
            graph._insert(nodes, duplicate_threshold)
        angles = _angle(np.einsum("nd,nd->n", vectors, vectors[graph.host]))
        np.maximum.at(graph.spread, graph.host, angles)
        return graph

    def candidates(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-vector mask of candidate pairs whose similarity may reach ``min_cosine``.

        Queries whose matches fill more than half the beam are retried with a wider one. If the beam
        is at least as wide as the graph, every vector is a candidate.
        """
        is_candidate = np.zeros((len(queries), len(self.vectors)), bool)
        if beam_width >= len(self.vectors):
            return ~is_candidate
        *_, (nodes, scores) = self._descend(
            np.float32(queries), len(self.vectors), beam_width, 1
        )
        max_angle = _angle(min_cosine) + self.spread[nodes] + _ANGLE_TOLERANCE
        is_near = (nodes != _NO_NODE) & (_angle(scores) <= max_angle)
        is_candidate[np.nonzero(is_near)[0], nodes[is_near]] = True
        is_candidate = is_candidate[:, self.host]
        if (is_saturated := 2 * is_near.sum(axis=1) > beam_width).any():
            is_candidate[is_saturated] = self.candidates(
                queries[is_saturated], min_cosine, 4 * beam_width
            )
        return is_candidate

    def _descend(
        self,
        queries: np.ndarray,
        num_inserted: int,
        beam_width: int,
        num_result_layers: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nearest nodes and their cosines for the lowest ``num_result_layers``, top down."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for level, adjacency in reversed(list(enumerate(self.layers))):
            width = beam_width if level < num_result_layers else _DESCENT_BEAM_WIDTH
            nodes, scores = self._search(
                adjacency[:num_inserted], queries, entry_points[:, :width], width
            )
            entry_points = nodes[:, :_DESCENT_BEAM_WIDTH]
            if level < num_result_layers:
                yield nodes, scores

    def _search(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer, expanding one node per query in each step."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=_NO_NODE,
        )
        is_open = nodes != _NO_NODE
        scores = self._cosines(queries, nodes, is_open)
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], scores[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            cosines = self._cosines(queries[active], neighbours, is_new)
            improved = np.flatnonzero(cosines.max(axis=1) > scores[active].min(axis=1))
            rows = active[improved]
            merged_scores = np.hstack([scores[rows], cosines[improved]])
            top = (
                np.arange(len(rows))[:, None],
                np.argpartition(merged_scores, -beam_width, axis=1)[:, -beam_width:],
            )
            scores[rows] = merged_scores[top]
            nodes[rows] = np.hstack(
                [nodes[rows], np.where(is_new, neighbours, _NO_NODE)[improved]]
            )[top]
            is_open[rows] = np.hstack([is_open[rows], is_new[improved]])[top]
        return _top_k(nodes, scores, beam_width)

    def _cosines(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(mask, cosines, -np.inf)

    def _insert(self, new_ids: np.ndarray, duplicate_threshold: float) -> None:
        """Insert consecutive vectors that belong to the same layers; they may link to each other."""
        vectors = self.vectors[new_ids]
        layers = [adjacency for adjacency in self.layers if new_ids[0] < len(adjacency)]
        layer_results = list(
            self._descend(vectors, new_ids[0], _BUILD_BEAM_WIDTH, len(layers))
        )[::-1]
        nearest, cosines = (ranked[:, 0] for ranked in layer_results[0])
        self.host[new_ids] = np.where(cosines >= duplicate_threshold, nearest, new_ids)
        peer_scores = np.where(new_ids < new_ids[:, None], vectors @ vectors.T, -np.inf)
        for row in np.flatnonzero(
            (cosines < duplicate_threshold)
            & (peer_scores.max(axis=1) >= duplicate_threshold)
        ):
            representatives = new_ids[
                (peer_scores[row] >= duplicate_threshold)
                & (self.host[new_ids] == new_ids)
            ]
            self.host[new_ids[row]] = representatives.min(initial=new_ids[row])
        is_node = self.host[new_ids] == new_ids
        new_ids, peer_scores = new_ids[is_node], peer_scores[is_node][:, is_node]
        peers = np.where(peer_scores > -np.inf, new_ids, _NO_NODE)
        for adjacency, (nodes, scores) in zip(layers, layer_results):
            candidates = np.hstack([nodes[is_node], peers]), np.hstack(
                [scores[is_node], peer_scores]
            )
            adjacency[new_ids, :DEGREE] = self._diverse(
                *_top_k(*candidates, _BUILD_BEAM_WIDTH), DEGREE
            )
            self._link_back(adjacency, new_ids)

    def _link_back(self, adjacency: np.ndarray, new_ids: np.ndarray) -> None:
        """Add reverse edges to ``new_ids`` and prune neighbour lists that overflow."""
        row, column = np.nonzero(adjacency[new_ids] != _NO_NODE)
        targets = adjacency[new_ids[row], column]
        order = np.argsort(targets, kind="stable")
        targets = targets[order]
        sources = new_ids[row[order]]
        counts = np.diff(runs(targets))
        batch_ids, slot = np.divmod(
            concat_ranges(np.zeros_like(counts), counts), DEGREE
        )
        for in_batch in (
            batch_ids == batch_id for batch_id in range(batch_ids.max(initial=-1) + 1)
        ):
            nodes, row = np.unique(targets[in_batch], return_inverse=True)
            candidates = np.pad(
                adjacency[nodes], ((0, 0), (0, DEGREE)), constant_values=_NO_NODE
            )
            candidates[row, 2 * DEGREE + slot[in_batch]] = sources[in_batch]
            candidates = -np.sort(-candidates, axis=1)
            adjacency[nodes] = candidates[:, : 2 * DEGREE]
            overflow_rows = np.flatnonzero(candidates[:, 2 * DEGREE] != _NO_NODE)
            for rows in np.split(
                overflow_rows, range(BATCH_SIZE, len(overflow_rows), BATCH_SIZE)
            ):
                scores = self._cosines(
                    self.vectors[nodes[rows]], candidates[rows], candidates[rows] >= 0
                )
                ranked = _top_k(candidates[rows], scores, 3 * DEGREE)
                adjacency[nodes[rows]] = self._diverse(*ranked, 2 * DEGREE)

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours from each row's ranked ``nodes`` with the HNSW diversity heuristic.

        A node is preferred if it is closer to the row's own vector than to any node already selected.
        """
        vectors = self.vectors.take(nodes, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1]):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                occludes[:, rank, remaining] & ~is_pruned[:, rank, None]
            )
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(nodes, order, axis=1)


def _insertion_batches(layer_sizes: list[int]) -> Iterator[np.ndarray]:
    """Yield id batches from 1 on, none exceeding the current graph size or crossing a layer's end."""
    start = 1
    while start < layer_sizes[0]:
        stop = min(
            2 * start,
            start + BATCH_SIZE,
            *(size for size in layer_sizes if size > start),
        )
        yield np.arange(start, stop)
        start = stop


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


def _angle(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
