"""The trees find what a scan of all vectors finds."""

import os

import numpy as np

from petrostar.llm import nearest
from petrostar.llm.nearest import VantagePointTree, embedding_neighbours, nearest_neighbours
from petrostar.llm.tables import read_table

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def scan(rows, queries, k):
    good = [(i, np.array(v, np.float64)) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, points = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    length = np.sqrt((points * points).sum(axis=1))
    out = []
    for q in queries:
        for at in np.flatnonzero(ids == q):
            score = (points * points[at]).sum(axis=1) / (length * length[at])
            order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
            out += [(q, r, int(ids[i]), float(score[i])) for r, i in enumerate(order, 1)]
    return sorted(out)


def test_relaxed_search_looks_at_less_and_exact_search_misses_nothing():
    points = np.random.default_rng(1).normal(size=(3_000, 4))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = VantagePointTree(points)
    want = [set(np.argsort(-points @ q)[:5].tolist()) for q in points[:100]]
    exact, relaxed = (tree.search(points[:100], 5, f) for f in (1.0, 1.5))
    assert all(w <= set(f.tolist()) for w, f in zip(want, exact))
    assert 450 < sum(len(w & set(f.tolist())) for w, f in zip(want, relaxed)) <= 500


def test_whole_table_equals_a_scan(spark, data_root, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_SHARD", 300)
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r)[:2] for r in read_table(spark, folder, "embeddings").collect()]
    got = sorted(map(tuple, embedding_neighbours(spark, folder).collect()))
    assert got == scan(rows, [i for i, _ in rows if i % 50 == 0], 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [1.0, inf]),
            (8, [None, 1.0]), (9, []), (None, [1.0, 0.0]), (10, [0.0, 1.0]), (11, [-1.0, 0.0])] + [(20 + i, [1.0, 1.0]) for i in range(400)]
    df = spark.createDataFrame([(*r, "x") for r in rows], VECTORS + ", score STRING")
    got = sorted(map(tuple, nearest_neighbours(df, df.where("vec_id in (1, 4, 10, 25)"), 3).collect()))
    assert got == scan(rows, [1, 10, 25], 3)
    assert nearest_neighbours(df, df.limit(0), 3).count() == 0
    assert nearest_neighbours(df.where("vec_id = 1"), df.where("vec_id = 1"), 3).count() == 0


def test_repeated_rows_and_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_SHARD", 10)
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)] + [(100 + i, [float(i), 1.0, 2.0]) for i in range(4)]
    want = scan(rows[:39], [5, 7], 4) + scan(rows[39:], [101], 4)
    # Some rows are stored several times, those of two queries among them.
    df = spark.createDataFrame(rows + rows[4:5] * 7 + rows[5:9] * 2 + rows[40:41], VECTORS)
    assert sorted(map(tuple, nearest_neighbours(df, df.where("vec_id IN (5, 7, 101)"), 4).collect())) == sorted(want)
