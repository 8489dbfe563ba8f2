"""Clustering of 64-dimensional embeddings and of raw point files, against brute force."""

import numpy as np
import pytest

from kestrel.plans import clustering, feeds
from kestrel.plans.loading import LABELLED_LINES_SCHEMA, POINT_LINES_SCHEMA, quarantined_lines
from tests.helpers import same_rows
from tests.test_kmeans import lloyd_numpy


@pytest.fixture(scope="module")
def embeddings(spark, sf001):
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect())
    return [r[0] for r in rows], np.array([r[1] for r in rows], dtype=float), np.array([r[2] for r in rows])


def test_embedding_clusters(spark, sf001, embeddings):
    ids, x, _ = embeddings
    found = {r["vec_id"]: (r["k"], r["cluster"]) for r in clustering.embedding_clusters(spark, sf001).collect()}
    (k,) = {k for k, _ in found.values()}
    centers = lloyd_numpy(x, x[:k], 20)
    want = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
    assert [found[i][1] for i in ids] == want.tolist()


def test_embedding_label_audit(spark, sf001, embeddings):
    ids, x, labels = embeddings
    away, names = ((x[:, None] - x) ** 2).sum(2), np.unique(labels)
    means = np.stack([away[:, labels == name].mean(1) for name in names], axis=1)
    want = {}
    for i, label, row in zip(ids, labels, means):
        a, others = row[names == label][0], np.where(names == label, np.inf, row)
        if others.min() < a:
            want[i] = (label, names[others.argmin()], (others.min() - a) / a)
    found = {r["vec_id"]: tuple(r)[1:] for r in clustering.embedding_label_audit(spark, sf001).collect()}
    assert found.keys() == want.keys()
    assert all(found[i][:2] == want[i][:2] and found[i][2] == pytest.approx(want[i][2], abs=1e-9) for i in want)


def test_sweep_report_of_point_files(spark, sf001):
    rows = {r["k"]: r for r in feeds.point_file_sweep_report(spark, sf001).collect()}
    points = feeds.read_scatter_lines(spark, sf001)
    assert sorted(rows) == list(range(2, 12)) and sum(r["is_best"] for r in rows.values()) == 1
    assert {r["n_points"] for r in rows.values()} == {points.count()}
    assert all(r["clustering_ms"] >= 0 and -1 <= r["silhouette"] <= 1 for r in rows.values())
    target = feeds._target(spark, "point_file_sweep_report", sf001)
    same_rows(quarantined_lines(spark, target, POINT_LINES_SCHEMA).collect(), feeds.quarantine_scatter_lines(spark, sf001).collect())


def test_silhouette_report_of_point_files(spark, sf001):
    report = feeds.clustering_silhouette_report(spark, sf001)
    assert report.columns == [
        "n_points", "n_clusters", "sample_size", "approx_silhouette", "sample_silhouette", "approx_ms", "sample_ms"
    ]
    row, points = report.first(), feeds.read_pickup_lines(spark, sf001)
    assert (row["n_points"], row["n_clusters"]) == (points.count(), points.select("cluster").distinct().count())
    assert row["approx_ms"] >= 0 and row["sample_ms"] >= 0
    target = feeds._target(spark, "clustering_silhouette_report", sf001)
    same_rows(quarantined_lines(spark, target, LABELLED_LINES_SCHEMA).collect(), feeds.quarantine_pickup_lines(spark, sf001).collect())
