"""Searches of vectors against a comparison with every row, on small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightdesk.llm import negatives, neighbours
from flightdesk.llm.graphs import Graph

SCHEMA = "vec_id bigint, embedding array<float>, label int, shard string, size string"


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with a third of all rows equal, repeated rows, and odd ones."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 8))
    points = np.round(centres[rng.integers(0, 6, 600)] + 0.4 * rng.normal(size=(600, 8)), 3).astype(np.float32)
    points[::3] = points[0]
    out = [(i, p.tolist(), int(rng.integers(0, 4)), "clash", "clash") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [1.0] * 7 + [math.inf], [1.0, 2.0], [2.0, 1.0]]
    out += [(600 + i, v, 1 + i % 2, None, None) for i, v in enumerate(odd)] + [(620, points[5].tolist(), None, None, None)]
    return out + out[:30]


def usable(rows, labelled):
    kept = {r[0]: r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    return [r for r in kept.values() if (r[2] is not None if labelled else any(r[1]))]


def test_nearest_neighbours(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0 OR vec_id > 599"), shard_rows=150).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, round(r.score, 9)))
    expected, all_rows = {}, usable(rows, labelled=False)
    for i, v, *_ in all_rows:
        if i % 10 == 0 or i > 599:
            near = sorted((round(math.dist(v, w), 9), j) for j, w, *_ in all_rows if j != i and len(v) == len(w))[:10]
            expected[i] = [(k + 1, j, d) for k, (d, j) in enumerate(near)]
    assert got.keys() == expected.keys()
    hits = sum(len(set(own) & set(got[i])) for i, own in expected.items())
    assert hits >= 0.98 * sum(map(len, expected.values()))
    assert sorted(got[0]) == expected[0]  # the ten lowest ids of the rows equal to it


def test_recall_of_the_graph_in_many_dimensions():
    vectors = np.random.default_rng(1).normal(size=(4000, 64)).astype(np.float32)
    far = (vectors**2).sum(1) - 2 * vectors[:100] @ vectors.T
    true = np.argsort(far, axis=1)[:, :10]
    found = Graph(vectors).nearest(vectors[:100], neighbours.BREADTH)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(true.tolist(), found.tolist())]) > 0.95


@pytest.mark.parametrize("size", [1, 2, 40])
def test_small_graphs_hold_every_node(size):
    vectors = np.random.default_rng(size).normal(size=(size, 3))
    assert {*Graph(vectors).nearest(vectors[:1], 50)[0].tolist()} == {*range(size), -1}


@pytest.mark.parametrize("scale", [256, 2**27])
def test_hard_negatives(spark, rows, scale):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, negatives.hard_negatives(table, table.where("vec_id % 10 = 0"), scale=scale, shard_rows=150).collect()))
    expected, own = [], [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in usable(rows, labelled=True)]
    for i, v, label in own:
        if i % 10 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in own if j != i and len(v) == len(w))
            for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fit = [(j, -s) for s, j, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
                expected += [(i, positive, k + 1, j, -p, s) for k, (j, s) in enumerate(fit)]
    assert got == sorted(expected) and len(got) > 500


def test_no_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    none = table.limit(0)
    for held, asked in ((none, table), (table, none)):
        assert neighbours.nearest_neighbours(held, asked).collect() == []
        assert negatives.hard_negatives(held, asked).collect() == []
