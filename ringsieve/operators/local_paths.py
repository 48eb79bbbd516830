"""In-memory path search for :mod:`ringsieve.operators.paths`, on a block of components that fits in one task."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_block_paths(block: pa.Table, max_paths: int, max_hops: int) -> pa.Table:
    """Return ``path_no`` and ``path`` for the ``(src, dst)`` queries flagged ``is_question``. Other rows are edges."""
    endpoints = pa.chunked_array([*block["src"].chunks, *block["dst"].chunks])
    # Index nodes in sorted order so that comparing paths by index is equivalent to comparing them by name.
    node_names = pc.unique(endpoints).sort()
    pairs = pc.index_in(endpoints, node_names).to_numpy().reshape(2, -1)
    is_query = block["is_question"].to_numpy()
    src, dst = np.hstack([pairs[:, ~is_query], pairs[::-1, ~is_query]])
    order = np.lexsort((dst, src))
    offsets = np.searchsorted(src[order], np.arange(len(node_names) + 1)).tolist()
    targets = dst[order].tolist()
    neighbors = [targets[start:end] for start, end in zip(offsets, offsets[1:])]

    ranked_paths = [
        ranked_path
        for source, target in pairs[:, is_query].T.tolist()
        for ranked_path in enumerate(
            _iter_shortest_paths(neighbors, source, target, max_paths, max_hops + 1), 1
        )
    ]
    paths = pa.array([path for _, path in ranked_paths], pa.list_(pa.int32()))
    decoded_paths = pa.ListArray.from_arrays(
        paths.offsets, node_names.take(paths.values)
    )
    return pa.table(
        [pa.array([rank for rank, _ in ranked_paths], pa.int32()), decoded_paths],
        names=["path_no", "path"],
    )


def _iter_shortest_paths(
    neighbors: Sequence[list[int]],
    source: int,
    target: int,
    max_paths: int,
    max_nodes: int,
) -> Iterator[list[int]]:
    """Yield up to ``max_paths`` shortest paths, each the best deviation from an earlier one (Yen's algorithm)."""
    candidates, deviations = [], [([source], ())]
    for num_remaining in range(max_paths, 0, -1):
        for root_path, excluded in deviations:
            max_length = (
                candidates[num_remaining - 1][0]
                if len(candidates) >= num_remaining
                else max_nodes
            )
            if path := _bidirectional_search(
                neighbors, root_path, excluded, target, max_length
            ):
                insort(candidates, (len(path), path, len(root_path), excluded))
        if not candidates:
            return
        length, path, root_length, excluded = candidates.pop(0)
        yield path
        deviations = [
            (path[:i], (*(excluded if i == root_length else ()), path[i]))
            for i in range(root_length, length)
        ]


def _bidirectional_search(
    neighbors: Sequence[list[int]],
    root_path: list[int],
    excluded: tuple[int, ...],
    target: int,
    max_nodes: int,
) -> list[int] | None:
    """Find the shortest path extending ``root_path`` whose next hop is not ``excluded``, expanding the cheaper frontier."""
    spur_node = root_path[-1]
    parents = dict(zip(root_path, [None, *root_path])), dict.fromkeys(
        [*root_path[:-1], target]
    )
    frontiers = [[spur_node], [target]]
    edge_counts = [len(neighbors[spur_node]), len(neighbors[target])]

    def backtrack(side: int, node: int | None) -> Iterator[int]:
        while node is not None:
            yield node
            node = parents[side][node]

    for _ in range(max_nodes - len(root_path)):
        side = int(edge_counts[1] < edge_counts[0])
        visited, layer = parents[side], []
        for node in frontiers[side]:
            blocked = (
                excluded
                if node == spur_node
                else (spur_node,) if node in excluded else ()
            )
            for neighbor in neighbors[node]:
                if neighbor not in visited and neighbor not in blocked:
                    visited[neighbor] = node
                    layer.append(neighbor)
        if meeting_nodes := [node for node in layer if node in parents[1 - side]]:
            return min(
                [*backtrack(0, node)][:0:-1] + [*backtrack(1, node)]
                for node in meeting_nodes
            )
        if not layer:
            break
        # This ordering ensures that each node is first reached via its lexicographically smallest path.
        frontiers[side], edge_counts[side] = sorted(layer) if side else layer, sum(
            len(neighbors[node]) for node in layer
        )
    return None
