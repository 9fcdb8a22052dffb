"""Hard negatives against comparing every anchor with every row."""

import numpy as np
import pytest

from somnus.llm.hard_negatives import hard_negatives


def vectors(n=600, width=6):
    """Clustered vectors with many ties, and rows that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(8, width))
    rows = [(i, (centres[i % 8] + 0.2 * draw.normal(size=width)).round(1).tolist(), i % 5) for i in range(n)]
    rows += [(n + i, centres[0].tolist(), i % 2) for i in range(80)]  # equal vectors
    odd = [(1001, None, 1), (1002, [1.0] * width, None), (1003, [float("nan")] + [1.0] * (width - 1), 1)]
    odd += [(1004, [None] + [9.0] * (width - 1), 1), (1005, [9.0] * 3, 1), (1006, [float("inf")] * width, 1), (None, [9.0] * width, 2)]
    return rows, odd + [(1007, [1e300] * width, 1)], [(1008, [0.0] * width, 3)]


def expected(rows, anchors):
    rows = sorted(rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = []
    for anchor in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[anchor]
        order = np.argsort(-score, kind="stable")
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            top = score[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 80 * top <= 100 * score[i] <= 100 * top][:5]
            found += [(ids[anchor], ids[positive], rank, ids[i], top, score[i]) for rank, i in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [dict(first_rows=10, block_rows=25), dict()])
def test_negatives_equal_comparing_everything(spark, sizes):
    rows, left_out, zero = vectors()
    table = spark.createDataFrame(rows + left_out + zero, "id long, vector array<double>, label int")
    anchors = [*range(0, 680, 23), 1001, 1008]
    got = hard_negatives(table, spark.createDataFrame([(a,) for a in anchors + anchors], "id long"), **sizes)
    want = expected(rows + zero, anchors)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [1.0, 1.9], 2)], "id long, vector array<double>, label int")
    ids = table.select("id")
    found = [tuple(r)[:4] for r in hard_negatives(table, ids).collect()]
    assert sorted(found) == [(1, 2, 1, 3), (2, 1, 1, 3)]
    assert hard_negatives(table.where("id = 1"), ids).count() == 0
    assert hard_negatives(table.limit(0), ids).count() == 0
