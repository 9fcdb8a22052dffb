"""Nearest vectors against brute force, on small made-up tables."""

import numpy as np
import pytest

from somnus.llm import neighbours

VECTORS = "id long, vector array<double>, part int"


def brute_force(x, ids, nearest):
    """The nearest ids of every vector, ties by the smaller id; rows of ``x`` are whole numbers, so equal scores are equal."""
    scores = x @ x.T
    return {i: [int(ids[j]) for j in np.lexsort([ids, -scores[at]]) if j != at][:nearest] for at, i in enumerate(ids.tolist())}


def found(rows):
    lists = {}
    for r in sorted(rows.collect(), key=lambda r: (r.id, r["rank"])):
        lists.setdefault(r.id, []).append(r.other)
        assert r["rank"] == len(lists[r.id])
    return lists


@pytest.mark.parametrize("n", [2, 10, 150])
def test_small_tables_give_all_they_have(spark, n):
    x = np.random.default_rng(n).integers(-9999, 9999, size=(n, 8)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], VECTORS)
    assert found(neighbours.nearest_vectors(vectors, vectors, 20)) == brute_force(x, np.arange(n), 20)


def test_copies_come_back_by_smallest_id(spark):
    x = np.random.default_rng(0).integers(-99, 99, size=(90, 8)).astype(float)
    x[30:] = x[30]  # sixty copies, more than any list holds
    ids = np.random.default_rng(1).permutation(90) * 7
    vectors = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, x, strict=True)], VECTORS)
    assert found(neighbours.nearest_vectors(vectors, vectors, 20)) == brute_force(x, ids, 20)


def test_search_leaves_groups_that_the_graph_does_not_join(spark):
    draw = np.random.default_rng(2)
    x = np.repeat(draw.normal(size=(40, 8)), 5, axis=0) + 1e-3 * draw.normal(size=(200, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], VECTORS)
    graph = neighbours.neighbour_graph(vectors, keep=3)
    lists = {r.id: {hit.id for hit in r.found} for r in neighbours.search(vectors, graph, vectors, nearest=20).collect()}
    true = brute_force(x, np.arange(200), 20)
    assert np.mean([len(lists[i] & set(true[i])) / 20 for i in true]) >= 0.95


def test_vectors_without_structure_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 150)  # several blocks of queries and of vectors
    x = np.random.default_rng(4).integers(-99, 99, size=(400, 32)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], VECTORS)
    graph = neighbours.neighbour_graph(vectors, keep=20, trees=1, leaf=25, settled=1.0)
    lists = neighbours.search(vectors, graph, vectors, nearest=20, recall=0.99).collect()
    assert {r.id: [hit.id for hit in r.found] for r in lists} == brute_force(x, np.arange(400), 20)


def test_empty_and_unusable_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    odd = spark.createDataFrame([(1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, None], 0), (4, [1.0, 2.0], 0)], VECTORS)
    assert neighbours.nearest_vectors(empty, empty, 20).count() == 0
    assert neighbours.nearest_vectors(odd, odd, 20).count() == 0
