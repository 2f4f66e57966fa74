"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows):
    """Every anchor's first positives and negatives, from a full sort."""
    ids, labels = np.asarray([r[0] for r in rows]), np.asarray([r[2] for r in rows])
    x = np.floor(256 * np.asarray([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * s[p] <= 100 * s[j] <= 100 * s[p]][:5]
            out += [(int(ids[a]), int(ids[p]), r + 1, int(ids[j]), int(s[p]), int(s[j])) for r, j in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [True, False])
def test_against_every_pair(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "TREE_ANCHORS", 16)  # several trees and parts
    monkeypatch.setattr(negatives, "CANDIDATES", 200)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 8)) * 0.3
    if clustered:  # near copies and exact ones, so that bounds cut and scores tie
        x = x[rng.integers(0, 20, 600)] + rng.normal(size=(600, 8)) * 0.01 * rng.integers(0, 2, (600, 1))
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(x)]
    odd = [(700, None, 1), (710, [float("nan")] * 8, 1), (720, [None] * 8, 1), (730, rows[0][1], None), (None, rows[0][1], 1), rows[0], rows[11]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "'x' AS v", "'x' AS part", "'x' AS tree").repartition(4)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_small_tables(spark):
    make = lambda rows: negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert make([]) == []
    assert make([(0, [1.0], 1), (1, [1.0], 1)]) == []  # one label only
    assert make([(0, [1.0], 1), (1, [-1.0], 1), (2, [-1.0], 2)]) == []  # no window below zero
    assert [tuple(r) for r in make([(0, [1.0], 1), (1, [1.0, 5.0], 1), (2, [1.0], 2)])] == [(0, 1, 1, 2, 65536, 65536)]


def test_spanning_tree_puts_parents_first_and_is_short():
    x = np.random.default_rng(1).normal(size=(60, 4))
    order, parent, edges = negatives.spanning_tree(x)
    assert sorted(order) == list(range(60)) and parent[0] == -1 and all(parent[i] < i for i in range(60))
    assert np.allclose(edges[1:], np.linalg.norm(x[order[1:]] - x[order[parent[1:]]], axis=1))
    far = np.linalg.norm(x[:, None] - x[None], axis=2)
    joined, total = {0}, 0.0  # the same tree length, grown from every pair
    while len(joined) < 60:
        least, new = min((far[a, b], b) for a in joined for b in set(range(60)) - joined)
        joined.add(new)
        total += least
    assert np.isclose(edges.sum(), total)
