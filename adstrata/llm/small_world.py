"""Per-shard hierarchical navigable small world (HNSW) index for inner product search (Malkov and Yashunin, 2016).

Inserts and queries are vectorized in batches, so each step takes only a few numpy calls.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4


@dataclass(frozen=True)
class SmallWorld:
    """HNSW graph. Nodes are numbered top-down, so each layer holds a prefix of the ids and node 0 is the entry point.

    `layers[level][node]` is a node's adjacency list, padded with `NO_NODE`. Level 0 holds all nodes.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph from distinct, randomly ordered vectors. Layer sizes shrink by a factor of `degree`."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        layer_size = len(vectors) // degree
        while layer_size:
            layers.append(np.full((layer_size, degree), NO_NODE, np.int32))
            layer_size //= degree
        graph = cls(to_scaled_float32(vectors), layers)
        num_inserted = 1
        while num_inserted < len(vectors):
            batch_end = min(
                len(vectors),
                num_inserted + min(SEARCH_BATCH_SIZE, max(degree, num_inserted // 4)),
            )
            graph._insert(np.arange(num_inserted, batch_end), degree, beam)
            num_inserted = batch_end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours for each of at most `SEARCH_BATCH_SIZE` queries."""
        scaled_queries = to_scaled_float32(queries, axis=1)
        candidates = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates, _ = self._walk(
                level, scaled_queries, candidates[:, 0], 1 if level else beam
            )
        return candidates

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_nodes = np.zeros(len(nodes), np.int32)
        for level in reversed(range(len(self.layers))):
            layer_nodes = nodes[nodes < len(self.layers[level])]
            in_layer = slice(len(layer_nodes))
            below_layer = slice(len(layer_nodes), None)
            entry_nodes[below_layer] = self._walk(
                level, self.points[nodes[below_layer]], entry_nodes[below_layer], 1
            )[0][:, 0]
            if len(layer_nodes):
                points = self.points[layer_nodes]
                candidates, scores = self._walk(
                    level, points, entry_nodes[in_layer], beam
                )
                entry_nodes[in_layer] = candidates[:, 0]
                # Nodes in the same batch are not yet reachable in the graph, so add them as candidates.
                peers = np.where(
                    np.eye(len(layer_nodes), dtype=bool), NO_NODE, layer_nodes
                )
                candidates, scores = _select_top_k(
                    np.hstack([candidates, peers]),
                    np.hstack([scores, points @ points.T]),
                    beam,
                )
                self._link(
                    self.layers[level],
                    layer_nodes,
                    self._diverse(candidates, scores, degree),
                )

    def _walk(
        self, level: int, queries: np.ndarray, entry_nodes: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search in one layer until each query's top `beam` nodes have all been expanded."""
        adjacency = self.layers[level]
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_nodes, np.einsum(
            "ij,ij->i", queries, self.points[entry_nodes]
        )
        pending = nodes != NO_NODE
        # The extra last column is the slot indexed by `NO_NODE`.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = visited[rows[:, 0], entry_nodes] = True
        while len(rows := rows[pending[rows[:, 0]].any(axis=1)]):
            active = rows[:, 0]
            positions = np.argsort(~pending[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            pending[rows, positions] = False
            discovered = []
            for expanded in nodes[rows, positions].T:
                neighbours = np.where(
                    expanded[:, None] == NO_NODE, NO_NODE, adjacency[expanded]
                )
                discovered.append(
                    np.where(visited[rows, neighbours], NO_NODE, neighbours)
                )
                visited[rows, neighbours] = True
            new_nodes = np.hstack(discovered)
            nodes[active], scores[active], pending[active] = _select_top_k(
                np.hstack([nodes[active], new_nodes]),
                np.hstack([scores[active], self._scores(queries[active], new_nodes)]),
                beam,
                np.hstack([pending[active], new_nodes != NO_NODE]),
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with each node in the corresponding row."""
        scores = np.full(nodes.shape, -np.inf, np.float32)
        rows, positions = np.nonzero(nodes != NO_NODE)
        scores[rows, positions] = np.einsum(
            "ij,ij->i",
            queries.take(rows, 0),
            self.points.take(nodes[rows, positions], 0),
        )
        return scores

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Select `k` of each row's sorted candidates with the HNSW diversity heuristic.

        Candidates that are more similar to an already selected neighbour than to the query rank last.
        """
        points = self.points[candidates]
        pruned = candidates == NO_NODE
        dominates = points @ points.transpose(0, 2, 1) > scores[:, None, :]
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :k], axis=1
        )

    def _link(
        self, adjacency: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges, then prune the neighbours of any node that exceeds the maximum degree."""
        adjacency[nodes, : neighbours.shape[1]] = neighbours
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        missing = np.flatnonzero(
            (targets != NO_NODE) & (adjacency[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        unique_targets, first_indices, rows = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        positions = np.arange(len(missing)) - first_indices[rows]
        reverse_edges = np.full(
            (len(unique_targets), positions.max(initial=0) + 1), NO_NODE, np.int32
        )
        reverse_edges[rows, positions] = sources[missing]
        merged = -np.sort(
            -np.hstack([adjacency[unique_targets], reverse_edges]), axis=1
        )
        max_degree = adjacency.shape[1]
        adjacency[unique_targets] = merged[:, :max_degree]
        degrees = (merged != NO_NODE).sum(axis=1)
        rows_to_prune = np.argsort(degrees, kind="stable")[
            np.count_nonzero(degrees <= max_degree) :
        ]
        for start in range(0, len(rows_to_prune), SEARCH_BATCH_SIZE):
            batch = rows_to_prune[start : start + SEARCH_BATCH_SIZE]
            scores = self._scores(self.points[unique_targets[batch]], merged[batch])
            adjacency[unique_targets[batch]] = self._diverse(
                *_select_top_k(merged[batch], scores, degrees[batch].max()), max_degree
            )


def to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors so inner products cannot overflow, then cast to float32. Preserves each query's ranking."""
    max_abs = np.abs(vectors).max(
        axis=axis, keepdims=True, initial=np.finfo(np.float64).tiny
    )
    return (vectors / max_abs).astype(np.float32)


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int, *extra_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top `k` nodes, best first, with their scores and the matching entries of `extra_arrays`."""
    scores = np.where(nodes == NO_NODE, -np.inf, scores)
    flat_indices = (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(len(nodes))[:, None] * nodes.shape[1]
    )
    return [values.take(flat_indices) for values in (nodes, scores, *extra_arrays)]
