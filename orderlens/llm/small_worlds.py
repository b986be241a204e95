"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once.

Layer 0 links every vector to some near ones; each layer above holds a fraction of
the vectors of the one below, with longer links.  A search goes down the layers
towards the query and keeps the best vectors seen so far, its beam, on the last.
Vectors are inserted and sought in groups, so that each step is one NumPy operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links of a new vector; twice as many may lead to it.
LINKS = 12
#: Beam of a search during construction.
BUILD_BEAM = 48
#: Vectors inserted at a time.
WAVE = 1024
#: Candidates whose links are followed in one step of a search.
STEP = 4
#: Vectors whose links are chosen anew at a time.
RELINKED = 1024
#: Bytes that remember what the searches of one group have seen.
SEEN_BYTES = 32 << 20


@dataclass
class Graph:
    """Unit vectors, and for each layer the links of its vectors (-1: none); each layer holds the first vectors of the one below."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def best(places: np.ndarray, scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` columns with the highest scores of each row, in falling order."""
    if scores.shape[1] > size:
        chosen = np.argpartition(-scores, size - 1, axis=1)[:, :size]
        places, scores = np.take_along_axis(places, chosen, 1), np.take_along_axis(scores, chosen, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(places, order, 1), np.take_along_axis(scores, order, 1)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best vectors that a search of one layer meets for each query, with their scores; -1 and -inf fill short rows."""
    n = len(queries)
    places, scores = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    places[:, 0], scores[:, 0] = starts, np.einsum("ij,ij->i", vectors[starts], queries)
    followed = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(links)), bool)
    seen[np.arange(n), starts] = True
    active = np.arange(n)
    while len(active):
        # Of those not followed yet, the best few; scores stand in falling order.
        waiting = ~followed[active] & (places[active] >= 0)
        waiting &= np.cumsum(waiting, axis=1) <= STEP
        active, waiting = active[waiting.any(1)], waiting[waiting.any(1)]
        if not len(active):
            break
        row, column = np.nonzero(waiting)
        followed[active[row], column] = True
        near = links[places[active[row], column]]
        row, near = np.repeat(row, near.shape[1]), near.ravel()
        row, near = row[near >= 0], near[near >= 0]
        # Several of the followed may lead to the same vector.
        new = np.unique(row * len(links) + near)
        row, near = new // len(links), new % len(links)
        fresh = ~seen[active[row], near]
        row, near = row[fresh], near[fresh]
        seen[active[row], near] = True
        found = np.einsum("ij,ij->i", vectors[near], queries[active[row]])
        better = found > scores[active[row], -1]
        row, near, found = row[better], near[better], found[better]
        counts = np.bincount(row, minlength=len(active))
        at = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
        width = beam + (counts.max() if len(counts) else 0)
        wide = np.full((len(active), width), -1), np.full((len(active), width), -np.inf, np.float32), np.zeros((len(active), width), bool)
        for whole, part in zip(wide, (places, scores, followed), strict=True):
            whole[:, :beam] = part[active]
        wide[0][row, beam + at], wide[1][row, beam + at] = near, found
        order = np.argsort(-wide[1], axis=1, kind="stable")[:, :beam]
        places[active], scores[active], followed[active] = (np.take_along_axis(x, order, 1) for x in wide)
    return places, scores


def descend(graph: Graph, queries: np.ndarray, lowest: int) -> np.ndarray:
    """For each query a near vector of the layer above `lowest`, from which to start there."""
    starts = np.zeros(len(queries), np.int64)
    for links in reversed(graph.layers[lowest + 1:]):
        starts = walk(graph.vectors, links, queries, starts, 4)[0][:, 0]
    return starts


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best `beam` vectors found for each query."""
    beam = min(beam, len(graph.vectors))
    group = max(16, SEEN_BYTES // len(graph.vectors))
    parts = [walk(graph.vectors, graph.layers[0], q, descend(graph, q, 0), beam)
             for q in (queries[at: at + group] for at in range(0, len(queries), group))]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def diverse(vectors: np.ndarray, places: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Choose `size` links of each row: those nearer to the row's vector than to a link chosen before, then the nearest others.

    So vectors in a dense cluster keep links that lead out of it.
    """
    among = vectors[places]
    among = among @ among.transpose(0, 2, 1)
    valid = places >= 0
    chosen = np.zeros(places.shape, bool)
    for k in range(places.shape[1]):
        near = np.where(chosen, among[:, k], -np.inf).max(1)
        chosen[:, k] = valid[:, k] & (near < scores[:, k]) & (chosen.sum(1) < size)
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :size]
    return np.take_along_axis(places, order, 1)


def insert(graph: Graph, links: np.ndarray, first: int, last: int, layer: int) -> None:
    """Link the vectors from `first` to `last` with each other and with those before them."""
    new = graph.vectors[first:last]
    own = new @ new.T
    np.fill_diagonal(own, -np.inf)
    places, scores = best(np.broadcast_to(np.arange(first, last), own.shape), own, min(BUILD_BEAM, last - first))
    places = np.where(np.isfinite(scores), places, -1)
    if first:
        starts = descend(graph, new, layer)
        starts[starts >= first] = 0  # not in this layer yet
        met = walk(graph.vectors, links[:first], new, starts, min(BUILD_BEAM, first))
        places, scores = best(np.c_[places, met[0]], np.c_[scores, met[1]], BUILD_BEAM)
    kept = diverse(graph.vectors, places, scores, LINKS)
    links[first:last, : kept.shape[1]] = kept
    # Links lead both ways; a vector with too many keeps a diverse choice of them.
    source, target = np.repeat(np.arange(first, last), kept.shape[1]), kept.ravel()
    source, target = source[target >= 0], target[target >= 0]
    score = np.einsum("ij,ij->i", graph.vectors[source], graph.vectors[target])
    order = np.lexsort((-score, target))
    source, target = source[order], target[order]
    every, at, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(at, counts)
    few = place < 2 * LINKS
    backward = np.full((len(every), 2 * LINKS), -1)
    backward[np.repeat(np.arange(len(every)), counts)[few], place[few]] = source[few]
    for part in range(0, len(every), RELINKED):
        hit, back = every[part: part + RELINKED], backward[part: part + RELINKED]
        old = links[hit]
        back[(back[:, :, None] == old[:, None, :]).any(2)] = -1
        places = np.c_[old, back]
        scores = np.where(places >= 0, np.einsum("ikj,ij->ik", graph.vectors[places], graph.vectors[hit]), -np.inf)
        links[hit] = diverse(graph.vectors, *best(places, scores, 4 * LINKS), 2 * LINKS)


def build(vectors: np.ndarray) -> Graph:
    """The graph of unit vectors; each layer has one in `LINKS` of the vectors below it."""
    sizes = [len(vectors)]
    while sizes[-1] > WAVE // 4:
        sizes.append(-(-sizes[-1] // LINKS))
    graph = Graph(vectors, [np.full((size, 2 * LINKS), -1) for size in sizes])
    for layer in reversed(range(len(sizes))):
        first = 0
        while first < sizes[layer]:
            # No more at a time than there are already, so that most links are found by search.
            last = min(sizes[layer], first + min(WAVE, max(first, WAVE // 4)))
            insert(graph, graph.layers[layer], first, last, layer)
            first = last
    return graph


def links_of_each(graph: Graph) -> list[bytes]:
    """For each vector its links in all layers that hold it, lowest first, as 32-bit integers."""
    layers = [links.astype(np.int32) for links in graph.layers]
    return [b"".join(links[i].tobytes() for links in layers if i < len(links)) for i in range(len(graph.vectors))]


def from_links(vectors: np.ndarray, links: list[bytes]) -> Graph:
    """The graph whose vectors have these links, as `links_of_each` gave them."""
    width = 4 * 2 * LINKS
    layers = []
    while held := [own[len(layers) * width: (len(layers) + 1) * width] for own in links if len(own) > len(layers) * width]:
        layers.append(np.frombuffer(b"".join(held), np.int32).reshape(len(held), -1))
    return Graph(vectors, layers)
