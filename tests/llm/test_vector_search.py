"""Nearest neighbours against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from epispark.llm import vector_search


def by_hand(rows, neighbours=10):
    """All pairs of usable rows: query id -> [(score, vec_id)]."""
    good = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, x in good:
        if q % 20 == 0:
            near = sorted((float(np.sqrt(((np.array(x) - np.array(y)) ** 2).sum())), i) for i, y in good if i != q)
            out[q] = near[:neighbours]
    return out


def search(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    found = vector_search.nearest_neighbours(table, "id % 20 = 0", **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_small_and_odd_tables_are_exact(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(90)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(100, 160)] + rows[:5]
    rows += [(200, None), (220, []), (240, [0.0] * 4), (260, [None, 1.0, 1.0, 1.0]), (280, [float("nan")] + [1.0] * 3), (None, [1.0] * 4),
             (300, [float("inf")] * 4)]
    assert search(spark, rows) == by_hand(rows)
    assert search(spark, rows[:4]) == by_hand(rows[:4]) and len(by_hand(rows[:4])[0]) == 3
    assert search(spark, rows[:1]) == {} and search(spark, []) == {}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_recall_and_exact_scores_with_many_lists_and_tiles(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 30)
    monkeypatch.setattr(vector_search, "TILE_BYTES", 8 * 16 * 50)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 5)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + spread * rng.normal(size=16)).tolist()) for i in range(2400)]
    # A third of all rows hold one vector.
    rows += [(i, [0.5] * 16) for i in range(2400, 3600)]
    found, expected = search(spark, rows), by_hand(rows)
    assert found.keys() == expected.keys()
    vectors = dict(rows)
    assert all(s == np.sqrt(((np.array(vectors[q]) - np.array(vectors[i])) ** 2).sum()) for q, near in found.items() for s, i in near)
    hits = sum(len(set(near) & set(expected[q])) for q, near in found.items())
    assert hits >= 0.93 * sum(map(len, expected.values()))


def test_recall_of_queries_unlike_the_other_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    # Tight clusters far from each other, and queries between them.
    rows = [(i, (rng.normal(size=16) if i % 20 == 0 else centres[i % 59] + 0.02 * rng.normal(size=16)).tolist()) for i in range(3000)]
    found, expected = search(spark, rows), by_hand(rows)
    hits = sum(len(set(found[q]) & set(near)) for q, near in expected.items())
    assert hits >= 0.93 * sum(map(len, expected.values()))


def test_graph_search_finds_the_lists_in_reach():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(300, 8))
    index = vector_search.ListIndex(centroids, vector_search.centroid_graph(centroids), 1.3)
    vectors = rng.normal(size=(100, 8))
    far = np.sqrt(vector_search.squared_distances(vectors, centroids))
    wanted = far <= 1.3 * far.min(axis=1, keepdims=True)
    assert (np.isfinite(vector_search.close_lists(index, vectors, 1.3)) & wanted).sum() > 0.98 * wanted.sum()
