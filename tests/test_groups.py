"""Spread start centers, zones, refined clusters and load groups, against brute force."""

import hashlib

import numpy as np
import pytest

from kestrel.functions import vectors
from kestrel.operators import clusters, kmeans, zones
from kestrel.plans import groups
from kestrel.sinks import read_published
from tests.test_kmeans import lloyd_numpy

POINTS = "point_id bigint, coords array<double>"


def draw(r, i):
    return int(hashlib.md5(f"42:{r}:{i}".encode()).hexdigest()[:8], 16) / 2**32


def spread_numpy(ids, x, k):
    """The ids of the start centers for ``k``, comparing every point with every candidate. ``ids`` ascend."""
    def away(chosen):
        return np.min([((x - x[j]) ** 2).sum(1) for j in chosen], axis=0)

    found = [min(range(len(ids)), key=lambda j: (draw(0, ids[j]), ids[j]))]
    for r in (1, 2):
        c = away(found)
        if c.sum():
            found += [j for j in range(len(ids)) if draw(r, ids[j]) < 2 * k * c[j] / c.sum()]
    places = {}
    for j in sorted(found):
        places.setdefault(tuple(x[j]), j)
    found = sorted(places.values())
    weights = np.bincount(np.stack([((x - x[j]) ** 2).sum(1) for j in found]).argmin(0), minlength=len(found))
    chosen = [found[weights.argmax()]]
    while len(chosen) < min(k, len(found)):
        pull = weights * away(chosen)[found]
        pull[[found.index(j) for j in chosen]] = -1
        chosen.append(found[pull.argmax()])
    return [int(ids[j]) for j in chosen]


def cloud(spark, n, d=2, seed=3, digits=1):
    x = np.random.default_rng(seed).normal(0, 1, (n, d)).round(digits) + np.arange(n)[:, None] % 5 * 4
    return spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], POINTS), x


def test_spread_centers_repeat_for_any_partitioning(spark):
    points, x = cloud(spark, 600)
    want = {k: spread_numpy(np.arange(600), x, k) for k in (2, 5, 11)}
    for parts in (1, 7):
        found = kmeans.spread_centers(points.repartition(parts), [2, 5, 11])
        assert {k: [c.key for c in centers] for k, centers in found.items()} == want
    same = spark.createDataFrame([(i, [1.0, float(i > 3)]) for i in range(6)], POINTS)
    assert len(kmeans.spread_centers(same, [5])[5]) <= 2


@pytest.mark.parametrize("d", [2, 16])
def test_many_centers_give_the_same_labels_with_fewer_distances(monkeypatch, d):
    rng, compared, plain = np.random.default_rng(1), [], vectors.squared_distances
    x, centers = rng.normal(0, 1, (3000, d)).round(2), rng.normal(0, 1, (1000, d)).round(2)
    centers[500:600] = centers[:100]  # ties
    monkeypatch.setattr(vectors, "squared_distances", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    labels, away = vectors.nearest_with_distance(x, centers)
    distances = plain(x, centers)
    assert (labels == distances.argmin(1)).all() and (away == distances.min(1)).all()
    assert d > 2 or sum(compared) < 0.25 * distances.size


def test_moments_are_one_row_per_task_and_cluster(spark):
    points, x = cloud(spark, 400, digits=9)
    labelled = points.selectExpr("cast(point_id % 3 as int) cluster", "array(coords[0] + 1e6, 7.1) coords").repartition(5)
    partial = clusters.partial_moments(labelled, ["cluster"])
    assert partial.count() <= 15
    for r in clusters.cluster_moments(labelled).collect():
        own = x[r["cluster"]::3, 0] + 1e6
        assert r["n"] == len(own) and r["mean"][1] == 7.1
        assert r["variance"] == pytest.approx(own.var(), rel=1e-9)


def test_zones(spark, sf001):
    few, _ = cloud(spark, 40)
    summary, zoned = zones.divide_into_zones(few.union(few), 1000)
    assert all(r["spread"] == 0 for r in summary.collect()) and summary.count() == few.select("coords").distinct().count()
    assert zoned.count() == 80
    points, x = cloud(spark, 3000, digits=3)
    rows = zones.divide_into_zones(points, 100)[0].collect()
    assert sum(r["n_points"] for r in rows) == 3000 and len(rows) <= 100
    centers = lloyd_numpy(x, x[:100], 20)
    usual = ((x[:, None] - centers) ** 2).sum(2).min(1).mean()
    assert sum(r["n_points"] * r["spread"] for r in rows) / 3000 <= 1.1 * usual


def test_refined_clusters(spark):
    points, x = cloud(spark, 500)
    given = np.arange(500) % 7 * 3 - 3
    labelled = points.selectExpr("*", "cast(point_id % 7 * 3 - 3 as int) cluster")
    summary, moved = zones.refine_clusters(labelled)
    ids = np.unique(given)
    centers = lloyd_numpy(x, [x[given == c].mean(0) for c in ids], 20)
    new = ids[((x[:, None] - centers) ** 2).sum(2).argmin(1)]
    assert [r["cluster"] for r in moved.orderBy("point_id").collect()] == new.tolist()
    for r, c, center in zip(summary.orderBy("cluster").collect(), ids, centers):
        assert (r["cluster"], r["old_size"], r["new_size"]) == (c, (given == c).sum(), (new == c).sum())
        assert np.allclose(r["center"], center) and (r["new_silhouette"] is None) == (r["new_size"] == 0)
    with pytest.raises(ValueError, match="two clusters"):
        zones.refine_clusters(points.selectExpr("*", "1 cluster"))


def test_load_groups(spark, scratch):
    points, x = cloud(spark, 500, d=3)
    rows = groups.load_groups(points.withColumnRenamed("point_id", "line_id"), scratch).collect()
    scores = read_published(spark, scratch, "scores", "k int, silhouette double, is_best boolean").collect()
    k = rows[0]["k"]
    assert [r["k"] for r in scores if r["is_best"]] == [k]
    centers = lloyd_numpy(x, x[spread_numpy(np.arange(500), x, k)], 20)
    labels = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
    found = read_published(spark, scratch, "profiles", "line_id bigint, cluster int").orderBy("line_id").collect()
    assert [r["cluster"] for r in found] == labels.tolist()
    for r in rows:
        own = np.flatnonzero(labels == r["cluster"])
        away = ((x[own] - x[own].mean(0)) ** 2).sum(1)
        assert r["n_profiles"] == len(own) and np.allclose(r["typical_day"], x[own].mean(0))
        assert away[own == r["example_line_id"]] == pytest.approx(away.min())
