"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

Nodes are numbered so that every layer holds the first so many of them. All
queries of a call walk the graph side by side, so a step is one matrix
operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Neighbours of a node, and how many times fewer nodes the next layer has.
DEGREE, SPREAD = 24, 16
_AT_ONCE = 512
#: Nodes of a beam whose neighbours are looked at in one step.
_STEP = 4


@dataclass
class Graph:
    """``vectors`` are unit rows; ``layers`` have the neighbours of the first nodes, from the top down, -1 for none."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Up to ``beam`` nodes near each query, -1 for none."""
        parts = [self._walk(queries[i : i + _AT_ONCE], beam)[0] for i in range(0, len(queries), _AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, beam), np.int64)

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        top = len(self.layers[0]) if self.layers else len(self.vectors)
        ids = np.broadcast_to(np.arange(top), (len(queries), top))
        ids, near = _best(ids, queries @ self.vectors[:top].T, beam)
        for depth, layer in enumerate(self.layers[1:], 2):
            width = beam if depth == len(self.layers) else max(8, beam // 4)
            ids, near = self._descend(layer, queries, *_best(ids, near, width))
        return ids, near

    def _descend(self, layer: np.ndarray, queries: np.ndarray, ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        done = ids < 0
        moving = np.arange(len(queries))
        while len(moving):
            i, s, d = ids[moving], near[moving], done[moving]
            pick = np.argpartition(np.where(d, np.inf, -s), min(_STEP, i.shape[1] - 1), axis=1)[:, :_STEP]
            fresh = ~np.take_along_axis(d, pick, 1)
            np.put_along_axis(d, pick, True, 1)
            step = layer[np.take_along_axis(i, pick, 1)]
            step = np.where(fresh[:, :, None], step, -1).reshape(len(moving), -1)
            close = np.matmul(self.vectors[step], queries[moving][:, :, None])[:, :, 0]
            # Sorted by node, with the copy that the beam already has in front; the others go.
            key = np.hstack([i * 2, step * 2 + 1])
            order = np.argsort(key, axis=1)
            key = np.take_along_axis(key, order, 1)
            again = np.zeros(key.shape, bool)
            again[:, 1:] = key[:, 1:] >> 1 == key[:, :-1] >> 1
            s = np.take_along_axis(np.hstack([s, close]), order, 1)
            s[again | (key < 0)] = -np.inf
            d = np.take_along_axis(np.hstack([d, np.zeros(step.shape, bool)]), order, 1) | np.isneginf(s)
            best = np.argpartition(-s, ids.shape[1] - 1, axis=1)[:, : ids.shape[1]]
            s = np.take_along_axis(s, best, 1)
            ids[moving] = np.where(np.isneginf(s), -1, np.take_along_axis(key, best, 1) >> 1)
            near[moving], done[moving] = s, np.take_along_axis(d, best, 1)
            moving = moving[~done[moving].all(1)]
        return ids, near


def _best(ids: np.ndarray, near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest of each row, filled up with -1."""
    order = np.argsort(-near, axis=1)[:, :width]
    room = ((0, 0), (0, width - order.shape[1]))
    return (
        np.pad(np.take_along_axis(ids, order, 1), room, constant_values=-1),
        np.pad(np.take_along_axis(near, order, 1), room, constant_values=-np.inf),
    )


def _diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``DEGREE`` of the candidates ``ids``: first those nearer to the node than to one chosen before, then the rest."""
    ids, near = _best(ids, near, ids.shape[1])
    v = vectors[ids]
    between = np.matmul(v, v.transpose(0, 2, 1))
    apart = ids >= 0
    for k in range(ids.shape[1]):
        hidden = apart[:, k, None] & (between[:, k] > near)
        hidden[:, : k + 1] = False
        apart &= ~hidden
    order = np.argsort(np.where(ids < 0, 2, ~apart), axis=1, kind="stable")[:, :DEGREE]
    return _best(np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), DEGREE)[0]


def _linked_back(vectors: np.ndarray, layer: np.ndarray, first: int, last: int) -> None:
    """Adds the new nodes to the lists of their neighbours."""
    source = np.repeat(np.arange(first, last), DEGREE)
    target = layer[first:last].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, start = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(start, np.diff([*start, len(target)]))
    room = np.full((len(nodes), DEGREE), -1)
    fits = place < DEGREE
    room[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
    for i in range(0, len(nodes), _AT_ONCE):
        at = nodes[i : i + _AT_ONCE]
        ids = np.sort(np.hstack([layer[at], room[i : i + _AT_ONCE]]), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        close = np.matmul(vectors[ids], vectors[at][:, :, None])[:, :, 0]
        layer[at] = _diverse(vectors, ids, np.where(ids < 0, -np.inf, close))


def build(vectors: np.ndarray, beam: int = 32) -> Graph:
    """A graph of unit rows, which should come in random order.

    A layer starts as a copy of the one above. Nodes join in groups: each
    finds neighbours by a search of the layer so far and within its group.
    """
    vectors = np.ascontiguousarray(vectors, np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > 4 * SPREAD:
        sizes.append(-(-sizes[-1] // SPREAD))
    graph = Graph(vectors, [])
    for size in reversed(sizes):
        layer = np.full((size, DEGREE), -1)
        have = len(graph.layers[-1]) if graph.layers else 0
        if have:
            layer[:have] = graph.layers[-1]
        graph.layers.append(layer)
        while have < size:
            last = min(size, have + max(_AT_ONCE, min(have, 2 * _AT_ONCE)))
            new = vectors[have:last]
            inside = new @ new.T
            np.fill_diagonal(inside, -np.inf)
            ids, near = _best(np.broadcast_to(np.arange(have, last), inside.shape), inside, beam // 2)
            ids[np.isneginf(near)] = -1
            if have:
                found, close = graph._walk(new, beam)
                ids, near = np.hstack([ids, found]), np.hstack([near, close])
            for i in range(0, len(new), _AT_ONCE):
                layer[have + i : min(have + i + _AT_ONCE, last)] = _diverse(vectors, ids[i : i + _AT_ONCE], near[i : i + _AT_ONCE])
            _linked_back(vectors, layer, have, last)
            have = last
    return graph
