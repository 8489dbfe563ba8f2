import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import clusters, silhouette
from kestrel.plans import clustering as jobs
from tests.helpers import same_rows

SCHEMA = "point_id bigint, coords array<double>, cluster int"

# Two clusters on a line: (0,0) and (2,0); (10,0) and (12,0).
F3 = [(1, [0.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [10.0, 0.0], 1), (4, [12.0, 0.0], 1)]


def points(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(rows, convention="inclusive", members=None):
    """Per point silhouettes by summing every pairwise squared distance."""
    members = members or {r[0] for r in rows}
    out = {}
    for pid, x, c in rows:
        sums = {}
        for qid, y, d in rows:
            if qid in members:
                total, n = sums.get(d, (0.0, 0))
                sums[d] = (total + sum((a - b) ** 2 for a, b in zip(x, y)), n + 1)
        total, n = sums[c]
        alone = False
        if convention == "textbook" and pid in members:
            alone = n == 1
            a = total / (n - 1) if n > 1 else None
        else:
            a = total / n
        b = min(t / m for d, (t, m) in sums.items() if d != c)
        if alone:
            s = 0.0
        else:
            top = max(a, b)
            s = (b - a) / top if top > 0 else 0.0
        out[pid] = s
    return out


def test_hand_made_inclusive_and_textbook(spark):
    df = points(spark, F3)
    inclusive = {r["point_id"]: r for r in silhouette.point_silhouettes(df).collect()}
    assert inclusive[1]["a"] == pytest.approx(2.0)
    assert (inclusive[1]["b"], inclusive[2]["b"]) == (pytest.approx(122.0), pytest.approx(82.0))
    assert silhouette.exact_silhouette(df).first()["silhouette"] == pytest.approx(0.979608, abs=1e-6)
    textbook = {r["point_id"]: r for r in silhouette.point_silhouettes(df, "textbook").collect()}
    assert textbook[1]["a"] == pytest.approx(4.0)
    assert silhouette.exact_silhouette(df, "textbook").first()["silhouette"] == pytest.approx(0.959216, abs=1e-6)


def test_singleton_cluster_textbook(spark):
    df = points(spark, F3[:3])
    assert silhouette.exact_silhouette(df, "textbook").first()["silhouette"] == pytest.approx(0.6325, abs=1e-4)
    single = {r["point_id"]: r for r in silhouette.point_silhouettes(df, "textbook").collect()}[3]
    assert single["silhouette"] == 0.0


def test_invariant_to_relabelling_and_shifting(spark):
    base = silhouette.exact_silhouette(points(spark, F3)).first()["silhouette"]
    relabelled = [(p, x, {0: 3, 1: 7}[c]) for p, x, c in F3]
    shifted = [(p, [v + 1e6 for v in x], c) for p, x, c in F3]
    for rows in (relabelled, shifted):
        assert silhouette.exact_silhouette(points(spark, rows)).first()["silhouette"] == pytest.approx(base, abs=1e-9)


@pytest.mark.parametrize("at", [1.0, 0.1])
@pytest.mark.parametrize("convention", ["inclusive", "textbook"])
def test_two_clusters_at_one_location_score_zero(spark, at, convention):
    rows = [(1, [at, at], 0), (2, [at, at], 0), (3, [at, at], 0), (4, [at, at], 1)]
    scores = [r["silhouette"] for r in silhouette.point_silhouettes(points(spark, rows), convention).collect()]
    assert scores == [0.0] * 4


def test_one_cluster_is_an_error(spark):
    with pytest.raises(ValueError):
        silhouette.exact_silhouette(points(spark, F3[:2]))


def test_random_points_against_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(v) for v in rng.normal(c * 3, 1.0, 3)], int(c)) for i, c in enumerate(rng.integers(0, 4, 120))]
    df = points(spark, rows)
    for convention in ("inclusive", "textbook"):
        expected = brute_force(rows, convention)
        got = {r["point_id"]: r["silhouette"] for r in silhouette.point_silhouettes(df, convention).collect()}
        assert all(math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12) for k, v in expected.items())


def test_sample_against_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(i, [float(v) for v in rng.normal(c * 2, 1.0, 2)], int(c)) for i, c in enumerate(rng.integers(0, 3, 300))]
    df = points(spark, rows)
    kept = {r["point_id"] for r in clusters.sample_clusters(df, 20, 42).collect()}
    sizes = {}
    for _, _, c in rows:
        sizes[c] = sizes.get(c, 0) + 1
    assert 0 < len(kept) < len(rows)
    expected = brute_force(rows, "inclusive", kept)
    got = silhouette.approx_silhouette(df, 20, 42).first()["silhouette"]
    assert got == pytest.approx(sum(expected.values()) / len(expected), rel=1e-9)
    sample_rows = [r for r in rows if r[0] in kept]
    expected_sample = brute_force(sample_rows, "inclusive")
    row = silhouette.sample_silhouette(df, 20, 42).first()
    assert row["sample_size"] == len(kept)
    assert row["silhouette"] == pytest.approx(sum(expected_sample.values()) / len(kept), rel=1e-9)


def test_full_sample_equals_exact(spark):
    df = points(spark, F3)
    exact = silhouette.exact_silhouette(df).first()["silhouette"]
    assert silhouette.approx_silhouette(df, 10, 42).first()["silhouette"] == pytest.approx(exact)
    assert silhouette.sample_silhouette(df, 10, 42).first()["silhouette"] == pytest.approx(exact)


def test_empty_sample_uses_whole_cluster(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(rng.normal()), 0.0], 0) for i in range(200)] + [(1000, [50.0, 0.0], 1), (1001, [52.0, 0.0], 1)]
    df = points(spark, rows)
    flagged = clusters.flag_sample(df, 1e-9, 42).groupBy("cluster").agg(F.count(F.when(F.col("in_sample"), 1)).alias("k"))
    assert {r["cluster"]: r["k"] for r in flagged.collect()}[0] == 0
    exact = silhouette.exact_silhouette(df).first()["silhouette"]
    assert silhouette.approx_silhouette(df, 1e-9, 42).first()["silhouette"] == pytest.approx(exact)


def test_draw_depends_on_key_only(spark, duck):
    df = spark.range(1, 6).select(F.col("id").alias("point_id"))
    from kestrel.functions.draws import uniform_draw

    got = [r["u"] for r in df.select(uniform_draw(42, F.col("point_id")).alias("u")).orderBy("point_id").collect()]
    expected = [
        duck.execute(f"SELECT ('0x' || substr(md5('42:{i}'), 1, 8))::BIGINT::DOUBLE / 4294967296.0").fetchall()[0][0]
        for i in range(1, 6)
    ]
    assert got == expected


@pytest.mark.parametrize(
    "name",
    [
        "cluster_sizes", "cluster_sizes_with_empty", "sample_clusters", "sample_cluster_sizes",
        "cluster_moments", "sample_cluster_moments", "cluster_distances", "sample_cluster_distances",
        "point_silhouettes", "point_silhouettes_textbook", "exact_silhouette", "exact_silhouette_textbook",
        "point_approx_silhouettes", "approx_silhouette", "approx_silhouette_textbook",
        "sample_silhouette", "sample_silhouette_textbook", "silhouette_by_cluster", "silhouette_by_sample_size",
    ],
)
def test_jobs_match_reference_sql(spark, sf001, duck, name):
    job = getattr(jobs, name)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall(), tol=1e-8)


def test_by_sample_size_rows(spark, sf001, duck):
    rows = {r["t"]: r for r in jobs.silhouette_by_sample_size(spark, sf001).collect()}
    assert sorted(rows) == [10.0, 50.0, 200.0, 1000.0]
    exact = duck.execute(jobs.EXACT_SILHOUETTE_SQL).fetchall()[0][0]
    assert all(r["exact_silhouette"] == pytest.approx(exact, rel=1e-9) for r in rows.values())
    approx50 = duck.execute(jobs.APPROX_SILHOUETTE_SQL).fetchall()[0][0]
    assert rows[50.0]["approx_silhouette"] == pytest.approx(approx50, rel=1e-9)


def test_scoring_plan_does_not_shuffle_points(spark, sf001):
    plan = jobs.point_approx_silhouettes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "BatchEvalPython" not in plan
    points = spark.read.parquet(f"{sf001}/pickup_points.parquet")
    textbook = silhouette.point_approx_silhouettes(points, 50, 42, convention="textbook")
    plan = textbook._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_by_sample_size_equals_single_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(c * 3, 1.0, 2)], int(c)) for i, c in enumerate(rng.integers(0, 4, 400))]
    df = points(spark, rows)
    for convention in ("inclusive", "textbook"):
        table = {r["t"]: r for r in silhouette.silhouette_by_sample_size(df, (5, 20, 500), 42, convention).collect()}
        for t in (5, 20, 500):
            single = silhouette.sample_silhouette(df, t, 42, convention).first()
            assert table[t]["sample_size"] == single["sample_size"]
            assert table[t]["sample_silhouette"] == pytest.approx(single["silhouette"], rel=1e-9)
            assert table[t]["approx_silhouette"] == pytest.approx(
                silhouette.approx_silhouette(df, t, 42, convention).first()["silhouette"], rel=1e-9
            )
        assert table[500]["approx_silhouette"] == pytest.approx(table[500]["exact_silhouette"], rel=1e-9)


def test_textbook_convention_equals_spark_ml_evaluator(spark):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    rng = np.random.default_rng(21)
    rows = [(i, [float(v) for v in rng.normal(c * 2.5, 1.0, 3)], int(c)) for i, c in enumerate(rng.integers(0, 5, 300))]
    df = points(spark, rows)
    ours = silhouette.exact_silhouette(df, convention="textbook").first()["silhouette"]
    features = df.select(array_to_vector("coords").alias("features"), F.col("cluster").cast("double").alias("prediction"))
    evaluator = ClusteringEvaluator(metricName="silhouette", distanceMeasure="squaredEuclidean")
    assert ours == pytest.approx(evaluator.evaluate(features), rel=1e-9, abs=1e-12)


def test_repartitioning_changes_nothing(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(v) for v in rng.normal(c * 2, 1.0, 2)], int(c)) for i, c in enumerate(rng.integers(0, 3, 500))]
    df = points(spark, rows)
    base = (
        silhouette.approx_silhouette(df, 30, 42).first()["silhouette"],
        silhouette.sample_silhouette(df, 30, 42).first(),
        sorted(r["point_id"] for r in clusters.sample_clusters(df, 30, 42).collect()),
    )
    for parts in (1, 7):
        again = df.repartition(parts)
        assert silhouette.approx_silhouette(again, 30, 42).first()["silhouette"] == pytest.approx(base[0], rel=1e-12)
        row = silhouette.sample_silhouette(again, 30, 42).first()
        assert row["sample_size"] == base[1]["sample_size"]
        assert row["silhouette"] == pytest.approx(base[1]["silhouette"], rel=1e-12)
        assert sorted(r["point_id"] for r in clusters.sample_clusters(again, 30, 42).collect()) == base[2]
