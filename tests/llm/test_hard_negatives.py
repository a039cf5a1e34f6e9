"""Hard negatives against comparing every pair, on small invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearlytics.llm import hard_negatives as hn
from wearlytics.llm import range_tree
from wearlytics.llm.range_tree import RangeTree

RNG = np.random.default_rng(5)


def expected(rows, n_positives=5, n_negatives=10):
    out = []
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}

    def ranked(anchor, ids):
        scores = [(-sum(a * b for a, b in zip(whole[anchor][1], whole[i][1])), i) for i in ids]
        return [(i, -s) for s, i in sorted(scores)]

    for anchor in (i for i in whole if i % 10 == 0):
        label = whole[anchor][0]
        for positive, high in ranked(anchor, [i for i in whole if i != anchor and whole[i][0] == label])[:n_positives]:
            others = ranked(anchor, [i for i in whole if whole[i][0] != label])
            fitting = [(i, s) for i, s in others if 30 * high <= 100 * s <= 90 * high][:n_negatives]
            out += [(anchor, positive, place, i, high, s) for place, (i, s) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_equals_comparing_every_pair(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "SHARD_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 20)
    centres = RNG.normal(size=(6, 8)) * spread
    rows = [(i, int(RNG.integers(0, 4)), [float(x) for x in centres[i % 6] + RNG.normal(size=8) * 0.2]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(60)] + [(500, 9, [0.0] * 8), (510, 9, [1.0] * 3)]
    # Rows that take no part.
    odd = [(601, None, [1.0] * 8), (602, 1, None), (603, 1, [1.0, None]), (604, 1, [float("nan")] * 8), (605, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, block int")
    got = hn.hard_negatives(hn.whole_vectors(frame), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(hn.whole_vectors(frame), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("size", [50, 2 ** 27])
def test_tree_is_exact(monkeypatch, size):
    monkeypatch.setattr(range_tree, "LEAF", 20)
    centres = RNG.integers(-size, size, (9, 6)) * 8
    vectors = centres[RNG.integers(0, 9, 900)] + RNG.integers(-size, size, (900, 6))
    vectors[100:300] = vectors[0]
    ids, labels, q = np.arange(900), RNG.integers(0, 3, 900), np.arange(0, 900, 30)
    scores = vectors.astype(object) @ vectors.T.astype(object)
    low, high = np.full(30, -size * size), np.full(30, size * size * 20)
    tree = RangeTree(ids, labels, vectors)
    compared = []
    monkeypatch.setattr(range_tree._Search, "_compare", lambda s, rows, queries, f=range_tree._Search._compare: (compared.append(len(rows) * len(queries)), f(s, rows, queries)))
    query, found, score = tree.best(vectors[q], labels[q], ids[q], low, high, 4, same_label=False)
    for i, row in enumerate(q):
        want = sorted((-scores[row, j], j) for j in ids if labels[j] != labels[row] and low[i] <= scores[row, j] <= high[i])[:4]
        assert [(-s, j) for s, j in zip(score[query == i].tolist(), found[query == i].tolist())] == want
    if tree.exact:
        assert sum(compared) < 900 * 30 / 2  # the ranges spare most comparisons


def test_huge_components(spark):
    # Scores past a long are held at its largest value.
    frame = spark.createDataFrame([(i, i % 2, [1e300, 1.0]) for i in range(12)], "vec_id long, label int, embedding array<double>")
    assert hn.hard_negatives(hn.whole_vectors(frame), F.col("vec_id") % 10 == 0).collect() == []


def test_huge_query_over_small_vectors(monkeypatch):
    monkeypatch.setattr(range_tree, "LEAF", 5)
    vectors = RNG.integers(-9, 9, (60, 3))
    query = np.array([[1 << 40, 3, -(1 << 33)]])
    want = sorted((-int(a) * (1 << 40) - 3 * int(b) + (int(c) << 33), i) for i, (a, b, c) in enumerate(vectors))[:4]
    tree = RangeTree(np.arange(60), np.ones(60), vectors)
    _, found, score = tree.best(query, np.ones(1), np.array([99]), np.array([-2 ** 62]), np.array([2 ** 62]), 4, same_label=True)
    assert [(-s, i) for s, i in zip(score.tolist(), found.tolist())] == want
