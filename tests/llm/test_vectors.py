"""Vector operators against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import nearest, vectors
from kestrel.llm.hilbert import hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 8))
    points[200:260] = points[200] + rng.normal(scale=0.05, size=(60, 8))
    points[260:] = points[3]
    return points.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def table(spark, rows):
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("inf")] * 8)]
    data = [(i, r.tolist(), None) for i, r in enumerate(rows)] + [(i, v, "x") for i, v in odd]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def test_curve_visits_neighbouring_cells():
    grid = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_are_found(table, rows, spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    hits = 0
    for q in range(0, 300, 10):
        away = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(300), away))[:5]
        hits += len({got[q, r][0] for r in range(1, 6)} & set(best.tolist()))
        assert all(got[q, r][1] == pytest.approx(away[got[q, r][0]], abs=1e-12) for r in range(1, 6))
    assert hits >= 0.9 * 150 and len(got) == 150
    assert nearest.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_one_far_vector_hides_no_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 16)
    points = np.random.default_rng(6).normal(size=(1000, 4))
    points[-1] *= 10_000
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, curves=4, window_share=0.02).collect()
    hits = 0
    for q in range(0, 1000, 20):
        best = np.argsort(((points - points[q]) ** 2).sum(1))[1:6]
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(best.tolist()))
    assert hits >= 0.8 * 250


@pytest.mark.parametrize("block", [4096, 32])
def test_near_duplicates_equal_brute_force(table, rows, spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    component = np.arange(300)
    for _ in range(300):
        component = np.array([component[row].min() for row in linked])
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == 305
    for i in range(300):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum() - 1, component[i])
        assert found[i]["kept"] == (component[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 905))
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_are_merged_before_anything_is_compared():
    places = np.random.default_rng(8).integers(0, 1 << 40, size=(500, 6))
    cuts = np.quantile(places, np.linspace(0, 1, 51), axis=0).T.astype(np.int64)
    for query, rows in zip(places[::50], nearest.windows(places, places[::50], cuts, reach=5)):
        assert len(rows) == len(set(rows.tolist())) <= len(places)
        ranks = [np.abs(np.argsort(np.argsort(p)) - (p < q).sum()) for p, q in zip(places.T, query)]
        assert {i for r in ranks for i in np.flatnonzero(r < 49)} <= set(rows.tolist())


def test_vectors_of_different_lengths_never_meet(spark):
    rng = np.random.default_rng(9)
    rows = [rng.normal(size=3 if i % 3 else 5) for i in range(120)]
    rows[60:90] = [r + rng.normal(scale=0.05, size=len(r)) for r in rows[:30]]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>").repartition(3)

    def peers(i):
        return [j for j in range(120) if j != i and len(rows[j]) == len(rows[i])]

    linked = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(table).collect()}
    units = [r / np.linalg.norm(r) for r in rows]
    assert linked == {i: sum(units[i] @ units[j] >= 0.95 for j in peers(i)) for i in range(120)}
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=4, window_share=1.0).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    want = {i: sorted(peers(i), key=lambda j: np.linalg.norm(rows[i] - rows[j]))[:4] for i in range(0, 120, 10)}
    assert got == {(i, rank): j for i, near in want.items() for rank, j in enumerate(near, 1)}
