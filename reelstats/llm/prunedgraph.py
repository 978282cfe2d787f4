"""A robust-pruned directed graph over vectors, built and searched with numpy.

Every vector keeps a few edges.  A greedy search of the graph so far proposes
neighbours for a new vector; of these, pruning keeps the nearest and drops
those much nearer to a kept neighbour than to the vector itself, so that edges
point in different directions and searches need few steps.  All steps work on
many vectors at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Edges per vector, width of the search while building, and how much nearer to a kept neighbour is too near.
DEGREE = 28
BUILD_BEAM = 48
RELAXED = 1.2
#: Beam entries whose edges are followed in one step.
STEP = 4
#: Points where a search starts; smaller graphs are seen whole.
ENTRIES = 32


@dataclass
class Graph:
    points: np.ndarray  # (n, d), of length 1
    edges: np.ndarray  # (n, DEGREE), filled up with -1
    entries: np.ndarray  # where searches start


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions, as vectors of length 1."""
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares in range
    vectors = vectors / largest
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def build(vectors: np.ndarray) -> Graph:
    points = unit(vectors)
    count = len(points)
    order = np.random.default_rng(count).permutation(count)
    graph = Graph(points, np.full((count, DEGREE), -1, np.int32), order[:1])
    # The graph at most doubles in one step; a second round lets early points see late ones.
    cuts = [1]
    while cuts[-1] < count:
        cuts.append(min(count, cuts[-1] * 2, cuts[-1] + 1000))
    rounds = [order[a:b] for a, b in zip(cuts, cuts[1:])] + [order[a : a + 1000] for a in range(0, count, 1000)]
    for step, batch in enumerate(rounds):
        graph.entries = order[: min(ENTRIES, cuts[min(step, len(cuts) - 1)])]
        found, _ = search(graph, points[batch], BUILD_BEAM)
        old = graph.edges[batch]
        _link(graph, batch, np.hstack([found, old]))
    graph.entries = order[:ENTRIES]
    return graph


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest points found for each query by beam search, best first, and their inner products."""
    count, lanes = len(queries), np.arange(len(queries))[:, None]
    width = max(beam, len(graph.entries))
    ids = np.full((count, width), -1, np.int32)
    near = np.full((count, width), -np.inf, np.float32)
    starts = queries @ graph.points[graph.entries].T
    best = np.argsort(-starts, axis=1, kind="stable")
    ids[:, : best.shape[1]], near[:, : best.shape[1]] = graph.entries[best], np.take_along_axis(starts, best, 1)
    done = ids < 0
    active = np.arange(count)
    while len(active):
        rows = lanes[: len(active)]
        own, score, seen = ids[active], near[active], done[active]
        # The best entries whose edges were not followed yet.
        pick = np.argsort(seen, axis=1, kind="stable")[:, :STEP]
        fresh = ~seen[rows, pick]
        seen[rows, pick] = True
        new = np.where(fresh[:, :, None], graph.edges[own[rows, pick]], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        value = np.einsum("qed,qd->qe", graph.points[new], queries[active])
        value[(new < 0) | (value <= score[:, -1:])] = -np.inf
        value[(new[:, :, None] == own[:, None, :]).any(axis=2)] = -np.inf
        own, score = np.hstack([own, np.where(value == -np.inf, -1, new)]), np.hstack([score, value])
        seen = np.hstack([seen, value == -np.inf])
        best = np.argsort(-score, axis=1, kind="stable")[:, :width]
        ids[active], near[active], done[active] = own[rows, best], score[rows, best], seen[rows, best]
        active = active[~done[active].all(axis=1)]
    return ids, near


def _prune(graph: Graph, nodes: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each node out of those offered."""
    offered = np.sort(offered, axis=1)
    offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
    offered[offered == nodes[:, None]] = -1
    places = graph.points[offered]
    far = 2 - 2 * np.einsum("qed,qd->qe", places, graph.points[nodes])  # squared distance of unit vectors
    far[offered < 0] = np.inf
    kept = np.full((len(nodes), DEGREE), -1, np.int32)
    rows, left = np.arange(len(nodes)), far.copy()
    for slot in range(DEGREE):
        best = left.argmin(axis=1)
        open_ = left[rows, best] < np.inf
        if not open_.any():
            break
        kept[open_, slot] = offered[rows, best][open_]
        between = 2 - 2 * np.einsum("qed,qd->qe", places, places[rows, best])
        left[RELAXED**2 * between <= far] = np.inf
        left[rows, best] = np.inf
    return kept


def _link(graph: Graph, batch: np.ndarray, offered: np.ndarray) -> None:
    """Give the batch its edges, and the other ends edges back."""
    graph.edges[batch] = _prune(graph, batch, offered)
    sources = np.repeat(batch, DEGREE)
    targets = graph.edges[batch].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    # Nodes that gain many edges at once are pruned in several steps.
    for start in range(0, int(counts.max(initial=0)), DEGREE):
        some = counts > start
        place = first[some, None] + start + np.arange(DEGREE)
        inside = place < (first + counts)[some, None]
        gained = np.where(inside, sources[np.minimum(place, len(sources) - 1)], -1)
        graph.edges[nodes[some]] = _prune(graph, nodes[some], np.hstack([graph.edges[nodes[some]], gained]))
