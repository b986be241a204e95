"""Near-duplicate vectors against a comparison of all pairs, over small rows that the tests make up."""

import numpy as np
import pytest

from orderlens.llm import embeddings, small_worlds


def groups_of(rows, least):
    """Links and smallest reachable id of each row, by the definition."""
    usable = lambda v: v is not None and len(v) and all(c is not None and np.isfinite(c) for c in v) and any(v)
    units = [np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)) if usable(v) else None for _, v in rows]
    linked = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= least]
              for i, a in enumerate(units)]
    found = []
    for i in range(len(rows)):
        seen, queue = {i}, [i]
        while queue:
            new = set(linked[queue.pop()]) - seen
            seen |= new
            queue += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        found.append((rows[i][0], len(linked[i]), min(ids, default=None)))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    center, other = rng.normal(size=(2, 12))
    vectors = [*rng.normal(size=(900, 12)), *(center + rng.normal(size=(150, 12)) * 0.1), *[other] * 40, other * 7]
    # A chain whose neighbours link but whose ends are far apart.
    vectors += [np.r_[np.cos(a), np.sin(a), np.zeros(10)] for a in np.arange(0, 3, 0.4)]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [None] + [1.0] * 11, [3e38] * 12, [1e-40] * 12, [1.0, 2.0], [2.0, 4.0]]
    ids = rng.permutation(len(vectors)).tolist()
    return [(i if i % 50 else None, v) for i, v in zip(ids, vectors, strict=True)] + [(7, vectors[0]), (7, vectors[1])]


def test_groups_equal_those_of_all_pairs(spark, rows):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id bigint, embedding array<float>, node string, shard int").repartition(3)
    found = embeddings.group_near_vectors(table, min_shards=2, query_rows=500, recall=1.0).collect()
    assert sorted(((r.id, r.n_links, r.component) for r in found), key=repr) == groups_of(rows, 0.9)
    assert embeddings.group_near_vectors(table.limit(0)).count() == 0


def test_graph_finds_near_vectors_among_many():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 48)).astype(np.float32)
    vectors[3000:3400] = vectors[0] + rng.normal(size=(400, 48)) * 0.1  # a dense cluster
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors[::10] + rng.normal(size=(600, 48)).astype(np.float32) * 0.03
    near /= np.linalg.norm(near, axis=1)[:, None]
    graph = small_worlds.build(vectors)
    truth = {*zip(*embeddings.compare_all(vectors, near, np.float32(0.9)), strict=True)}
    beam = embeddings.audited_beam(graph, near, np.float32(0.9), 16, 0.99)
    found = {pair for q, p in embeddings.found_by_beam(graph, near, np.float32(0.9), beam) for pair in zip(q, p, strict=True)}
    assert found <= truth and len(found) > 0.98 * len(truth)
    # Far fewer vectors are compared than there are.
    assert all((links < len(vectors)).all() and links.shape[1] == 2 * small_worlds.LINKS for links in graph.layers)


def test_graph_travels_as_links_of_each_vector():
    vectors = np.random.default_rng(5).normal(size=(4000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = small_worlds.build(vectors)
    links = small_worlds.links_of_each(graph)
    again = small_worlds.from_links(vectors, links)
    assert len(graph.layers) > 2 and max(map(len, links)) <= 8 * small_worlds.LINKS * len(graph.layers)
    assert len(again.layers) == len(graph.layers)
    assert all((a == b).all() for a, b in zip(again.layers, graph.layers, strict=True))
