"""A flat proximity graph over unit vectors: robust pruning and greedy search for many queries at once.

After Subramanya et al., "DiskANN": a vector's links are pruned so that none is
much nearer to another linked vector, which leaves short and long links.
Graphs are built and searched in single precision; what is in range is decided in the
precision of the given vectors.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 64
#: How much nearer a link must be to a kept link than to the vector itself to be dropped.
ALPHA = 1.2
_BATCH = 256
_EXPAND = 4
#: More than single precision can be wrong by in a cosine.
_ROUNDING = 1e-5


def medoid(vectors: np.ndarray) -> int:
    """The vector nearest to the mean."""
    return int((vectors @ vectors.mean(0)).argmax())


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """At most ``degree`` links for each node from its row of candidates (-1: none), padded with -1."""
    own, far = vectors[nodes], vectors.take(candidates, 0)
    distance = 1 - np.einsum("nd,ncd->nc", own, far)
    distance[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    links, rows = np.full((len(nodes), degree), -1), np.arange(len(nodes))
    for i in range(degree):
        nearest = distance.argmin(1)
        open_ = np.isfinite(distance[rows, nearest])
        if not open_.any():
            break
        links[open_, i] = candidates[rows, nearest][open_]
        between = 1 - np.einsum("nd,ncd->nc", far[rows, nearest], far)
        distance[(ALPHA * between <= distance) & open_[:, None]] = np.inf
        distance[rows, nearest] = np.inf
    return links


def greedy_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes met for each query, and their cosines."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    met = np.zeros((n, len(vectors) + 1), bool)
    met[:, entry] = met[:, -1] = True
    best, cosine = np.full((n, beam), -1), np.full((n, beam), -np.inf, vectors.dtype)
    best[:, 0], cosine[:, 0] = entry, queries @ vectors[entry]
    expanded = np.zeros((n, beam), bool)
    while True:
        waiting = np.where(expanded, -np.inf, cosine)
        chosen = np.argpartition(-waiting, min(_EXPAND, beam - 1), axis=1)[:, :_EXPAND]
        usable = np.isfinite(waiting[rows, chosen])
        if not usable.any():
            return best, cosine
        expanded[rows, chosen] = True
        found = np.where(usable[:, :, None], links[best[rows, chosen]], -1).reshape(n, -1)
        found = np.where(met[rows, found], -1, found)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        met[rows, found] = True
        query, place = np.nonzero(found >= 0)
        near = np.full(found.shape, -np.inf, vectors.dtype)
        near[query, place] = np.einsum("nd,nd->n", queries.take(query, 0), vectors.take(found[query, place], 0))
        everything, cosines, done = np.concatenate([best, found], 1), np.concatenate([cosine, near], 1), np.concatenate([expanded, np.zeros(found.shape, bool)], 1)
        top = np.argpartition(-cosines, beam - 1, axis=1)[:, :beam]
        best, cosine, expanded = everything[rows, top], cosines[rows, top], done[rows, top]


def build(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Links of every vector, inserted in random order in batches that double in size."""
    n, vectors = len(vectors), vectors.astype(np.float32)
    links, entry = np.full((n, DEGREE), -1), medoid(vectors)
    order = np.random.default_rng(seed).permutation(n)
    order, done = order[order != entry], 0
    while done < len(order):
        batch = order[done : done + min(_BATCH, max(1, done))]
        done += len(batch)
        best, _ = greedy_search(vectors, links, vectors[batch], entry)
        links[batch] = robust_prune(vectors, batch, best)
        source, target = np.repeat(batch, DEGREE), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        kept = place < 2 * BEAM
        back = np.full((len(nodes), min(int(count.max()), 2 * BEAM)), -1)
        back[np.repeat(np.arange(len(nodes)), count)[kept], place[kept]] = source[kept]
        links[nodes] = robust_prune(vectors, nodes, np.concatenate([links[nodes], back], 1))
    return links


def within_range(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: int, least: float, beam: int = BEAM, slack: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Query and node numbers with a cosine of at least ``least``.

    Greedy search leads to the nearest nodes; from there the search spreads over
    all nodes that are within the range or up to ``slack`` outside it.  It follows
    links both ways: in a dense group most vectors link to a few that cannot link
    back to all of them.
    """
    found_query, found_node = [], []
    rough, asked = vectors.astype(np.float32), queries.astype(np.float32)
    source, target = np.repeat(np.arange(len(links)), links.shape[1]), links.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(np.concatenate([source, target]), kind="stable")
    beside, counts = np.concatenate([target, source])[order], np.bincount(np.concatenate([source, target]), minlength=len(links))
    first = np.cumsum(counts) - counts
    for start in range(0, len(queries), _BATCH):
        part = asked[start : start + _BATCH]
        best, cosine = greedy_search(rough, links, part, entry, beam)
        query, place = np.nonzero(cosine >= least - slack)
        node, near = best[query, place], cosine[query, place]
        met = np.zeros((len(part), len(vectors)), bool)  # nodes that the beam had no room for are met anew
        met[query, node] = True
        while len(query):
            likely = np.flatnonzero(near >= least - _ROUNDING)
            inside = likely[np.einsum("nd,nd->n", queries[query[likely] + start], vectors[node[likely]]) >= least]
            found_query.append(query[inside] + start)
            found_node.append(node[inside])
            fan = counts[node]
            at = np.arange(int(fan.sum())) - np.repeat(np.cumsum(fan) - fan - first[node], fan)
            query, node = np.repeat(query, fan), beside[at]
            new = ~met[query, node]
            pairs = np.unique(query[new] * len(vectors) + node[new])
            query, node = pairs // len(vectors), pairs % len(vectors)
            met[query, node] = True
            near = np.einsum("nd,nd->n", part[query], rough[node])
            close = near >= least - slack
            query, node, near = query[close], node[close], near[close]
    return np.concatenate([*found_query, np.empty(0, np.int64)]), np.concatenate([*found_node, np.empty(0, np.int64)])
