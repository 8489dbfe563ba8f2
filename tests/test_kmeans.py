import numpy as np
import pytest

from kestrel.operators import kmeans
from kestrel.plans import clustering as jobs
from tests.helpers import same_rows

SCHEMA = "point_id bigint, coords array<double>"


def lloyd_numpy(x, centers, rounds):
    centers = np.array(centers, dtype=float)
    for _ in range(rounds):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        moved = centers.copy()
        for j in range(len(centers)):
            if (labels == j).any():
                moved[j] = x[labels == j].mean(axis=0)
        if np.array_equal(moved, centers):
            break
        centers = moved
    return centers


def blobs(spark, k, per, seed=5, spread=1.0, spacing=100.0):
    """k unit blobs on a 4-wide grid; point i of blob j gets id i * k + j, so the k lowest ids
    are one point of each blob."""
    rng = np.random.default_rng(seed)
    rows = []
    for j in range(k):
        center = np.array([spacing * (j % 4), spacing * (j // 4)])
        for i, v in enumerate(rng.normal(center, spread, (per, 2))):
            rows.append((i * k + j, [float(v[0]), float(v[1])]))
    return spark.createDataFrame(rows, SCHEMA), rows


def test_lloyd_matches_numpy(spark):
    df, rows = blobs(spark, 5, 40, spread=30.0)
    x = np.array([r[1] for r in sorted(rows)])
    start = [r[1] for r in sorted(rows)[:4]]
    expected = lloyd_numpy(x, start, 20)
    got = np.array(kmeans.lloyd(df, start, 20))
    assert np.allclose(got, expected, rtol=1e-12, atol=1e-9)


def test_many_fits_equal_single_fits(spark):
    df, rows = blobs(spark, 6, 30, spread=25.0)
    starts = kmeans.lowest_id_centers(df, 5)
    many = kmeans.lloyd_many(df, [starts[:k] for k in (2, 3, 5)], 20)
    for k, fitted in zip((2, 3, 5), many):
        assert np.allclose(fitted, kmeans.lloyd(df, starts[:k], 20))


def test_ties_go_to_smallest_index_and_empty_center_stays(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [0.0]), (3, [4.0])], "point_id bigint, coords array<double>")
    centers = [(0.0,), (0.0,), (4.0,)]
    labels = {r["point_id"]: r["cluster"] for r in kmeans.assign_clusters(df, centers).collect()}
    assert labels == {1: 0, 2: 0, 3: 2}
    assert kmeans.lloyd(df, centers, 5) == [(0.0,), (0.0,), (4.0,)]


def test_sweep_recovers_planted_k(spark):
    df, _ = blobs(spark, 8, 60)
    sweep = kmeans.silhouette_sweep(df, 2, 10, 20, 500, 42)
    rows = {r["k"]: r for r in sweep.collect()}
    assert sorted(rows) == list(range(2, 12))
    assert [k for k, r in rows.items() if r["is_best"]] == [8]
    assert rows[8]["silhouette"] > 0.95
    assert kmeans.best_cluster_count(sweep).collect()[0]["best_k"] == 8


def test_mllib_start_runs(spark):
    df, _ = blobs(spark, 3, 30)
    centers = kmeans.fit_kmeans(df, 3, 10, init="k-means||", seed=1).collect()
    assert 1 <= len(centers) <= 3


@pytest.mark.parametrize("name", ["assign_clusters", "fit_kmeans_lowest_id", "kmeans_clustering", "kmeans_cluster_sizes"])
def test_jobs_match_reference_sql(spark, sf001, duck, name):
    job = getattr(jobs, name)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall(), tol=1e-9)


def test_mllib_start_sweep_properties(spark):
    df, _ = blobs(spark, 4, 40)
    rows = kmeans.silhouette_sweep(df, 2, 4, 10, 200, 42, init="k-means||").collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 5]
    assert sum(r["is_best"] for r in rows) == 1
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in rows)


def test_clustering_into_one_cluster_scores_null(spark):
    # Every start point coincides, so all points join center 0 for k = 2 and 3.
    rows = [(i, [0.0, 0.0]) for i in range(5)] + [(100 + i, [float(i), 1.0]) for i in range(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    sweep = {r["k"]: r for r in kmeans.silhouette_sweep(df, 2, 2, 5, 10, 42).collect()}
    assert sweep[2]["silhouette"] is not None or sweep[3]["silhouette"] is None
    labels = {r["cluster"] for r in kmeans.assign_clusters(df, [(0.0, 0.0), (0.0, 0.0)]).collect()}
    assert labels == {0}
    assert kmeans.score_clustering(df, [(0.0, 0.0), (0.0, 0.0)], 10) is None


@pytest.mark.parametrize(
    "name",
    ["kmeans_cluster_moments", "kmeans_silhouette", "silhouette_sweep", "silhouette_sweep_textbook", "pickup_cluster_count_sweep"],
)
def test_moments_of_fitted_clusters_match_reference_sql(spark, sf001, duck, name):
    same_rows(getattr(jobs, name)(spark, sf001).collect(), duck.execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall(), tol=1e-9)


def test_textbook_sweep_marks_one_best(spark):
    df, _ = blobs(spark, 4, 30)
    rows = kmeans.silhouette_sweep(df, 2, 5, 10, 200, 42, convention="textbook").collect()
    assert sum(r["is_best"] for r in rows) == 1
    assert [r["k"] for r in rows if r["is_best"]] == [4]
