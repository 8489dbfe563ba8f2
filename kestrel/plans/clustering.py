"""Cluster evaluation jobs over ``pickup_points`` (labelled) and ``scatter_points`` (unlabelled).

Sample parameters are those of the standard evaluation: t = 50 and seed 42 for the labelled
points; k-means with k = 8 (or k = 2 to 11 in a sweep), 20 rounds from the lowest ids, and a
sampled silhouette with t = 500 / k for the unlabelled ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clusters, kmeans, silhouette
from kestrel.tables import read_table

log = logging.getLogger(__name__)

T = 50.0
SEED = 42
K = 8
ROUNDS = 20
M = 500
SWEEP_START, SWEEP_COUNT = 2, 10


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pickup_points").select("point_id", "coords", "cluster")


def _unlabelled(spark: SparkSession, base: str, name: str = "scatter_points") -> DataFrame:
    return read_table(spark, base, name).select("point_id", "coords")


def _embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings as points: those of the usual length (ties: the smaller) with finite values only."""
    vectors = read_table(spark, base, "embeddings").where("embedding is not null")
    lengths = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size("embedding") == (lengths["d"] if lengths else 0)) & finite)
    return usable.select("vec_id", F.col("embedding").cast("array<double>").alias("coords"), "label")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding's cluster, for the k from 2 to 11 that scores best; every k's score is logged."""
    labelled, sweep = kmeans.best_clustering(
        _embeddings(spark, base), "vec_id", kstart=SWEEP_START, h=SWEEP_COUNT, max_iter=ROUNDS, sample_size=M, seed=SEED
    )
    for row in sweep.collect():
        log.info("k = %d: silhouette %s", row["k"], row["silhouette"])
    return labelled


def embedding_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings that lie closer to another label than to their own, with the label that fits better."""
    points = _embeddings(spark, base).where("label is not null").withColumnRenamed("label", "cluster")
    found = silhouette.misplaced_points(points, keep=("vec_id",))
    return found.withColumnsRenamed({"cluster": "label", "better_cluster": "better_label"})


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Points per cluster id."""
    return clusters.cluster_sizes(_labelled(spark, base))


def cluster_sizes_with_empty(spark: SparkSession, base: str) -> DataFrame:
    """Points per cluster id 0 to 10, empty ids listed with size 0."""
    return clusters.cluster_sizes(_labelled(spark, base), k=11)


def sample_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The kept points of the stratified Poisson sample."""
    return clusters.sample_clusters(_labelled(spark, base), T, SEED)


def sample_cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster: its size and its sample size."""
    return clusters.sample_cluster_sizes(_labelled(spark, base), T, SEED)


def cluster_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster: count, mean point and total variance."""
    return clusters.cluster_moments(_labelled(spark, base))


def sample_cluster_moments(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean point and total variance of each cluster's sample."""
    points = _labelled(spark, base)
    sample = clusters.flag_sample(points, T, SEED).where("in_sample")
    return clusters.cluster_moments(sample)


def cluster_distances(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared distance from every point to every cluster."""
    return clusters.cluster_distances(_labelled(spark, base))


def sample_cluster_distances(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared distance from every point to every cluster's sample."""
    return clusters.sample_cluster_distances(_labelled(spark, base), T, SEED)


def point_approx_silhouettes(spark: SparkSession, base: str) -> DataFrame:
    """Per point: its silhouette against the per-cluster sample."""
    return silhouette.point_approx_silhouettes(_labelled(spark, base), T, SEED)


def point_silhouettes(spark: SparkSession, base: str) -> DataFrame:
    """Per point: its exact silhouette, the point counted in its own cluster."""
    return silhouette.point_silhouettes(_labelled(spark, base))


def point_silhouettes_textbook(spark: SparkSession, base: str) -> DataFrame:
    """Per point: its exact textbook silhouette."""
    return silhouette.point_silhouettes(_labelled(spark, base), convention="textbook")


def exact_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean exact silhouette."""
    return silhouette.exact_silhouette(_labelled(spark, base))


def exact_silhouette_textbook(spark: SparkSession, base: str) -> DataFrame:
    """Mean exact textbook silhouette."""
    return silhouette.exact_silhouette(_labelled(spark, base), convention="textbook")


def approx_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette of all points against the per-cluster sample."""
    return silhouette.approx_silhouette(_labelled(spark, base), T, SEED)


def approx_silhouette_textbook(spark: SparkSession, base: str) -> DataFrame:
    """Mean textbook silhouette of all points against the per-cluster sample."""
    return silhouette.approx_silhouette(_labelled(spark, base), T, SEED, convention="textbook")


def sample_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette of the sampled points within the sample."""
    return silhouette.sample_silhouette(_labelled(spark, base), T, SEED)


def sample_silhouette_textbook(spark: SparkSession, base: str) -> DataFrame:
    """Mean textbook silhouette of the sampled points within the sample."""
    return silhouette.sample_silhouette(_labelled(spark, base), T, SEED, convention="textbook")


def silhouette_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster: its size and mean exact silhouette."""
    return silhouette.silhouette_by_cluster(_labelled(spark, base))


def silhouette_by_sample_size(spark: SparkSession, base: str) -> DataFrame:
    """Approximate and sample silhouettes next to the exact one, for t = 10, 50, 200, 1000."""
    return silhouette.silhouette_by_sample_size(_labelled(spark, base), (10, 50, 200, 1000), SEED)


def assign_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each point labelled with the nearest of the 8 lowest-id points."""
    points = _unlabelled(spark, base)
    return kmeans.assign_clusters(points, kmeans.lowest_id_centers(points, K))


def fit_kmeans_lowest_id(spark: SparkSession, base: str) -> DataFrame:
    """The 8 Lloyd centers after 20 rounds from the lowest ids."""
    return kmeans.fit_kmeans(_unlabelled(spark, base), K, ROUNDS)


def kmeans_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Each point labelled with its nearest fitted center."""
    return kmeans.kmeans_clustering(_unlabelled(spark, base), K, ROUNDS)


def kmeans_cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Points per fitted center, empty centers with size 0."""
    return kmeans.kmeans_cluster_sizes(_unlabelled(spark, base), K, ROUNDS)


def kmeans_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """The sampled silhouette (t = M / k) of the fitted 8-means clustering."""
    return kmeans.silhouette_sweep(_unlabelled(spark, base), K, 1, ROUNDS, M, SEED).select("k", "silhouette")


def silhouette_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Fit, label and score k = 2 to 11, marking the best k."""
    return kmeans.silhouette_sweep(_unlabelled(spark, base), SWEEP_START, SWEEP_COUNT, ROUNDS, M, SEED)


def best_cluster_count(spark: SparkSession, base: str) -> DataFrame:
    """The k from 2 to 11 whose clustering scores best, and its score."""
    return kmeans.best_cluster_count(silhouette_sweep(spark, base))


def silhouette_sweep_textbook(spark: SparkSession, base: str) -> DataFrame:
    """The k sweep scored with the textbook silhouette (the point left out of its own cluster)."""
    return kmeans.silhouette_sweep(
        _unlabelled(spark, base), SWEEP_START, SWEEP_COUNT, ROUNDS, M, SEED, convention="textbook"
    )


def kmeans_cluster_moments(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean point and total variance of each cluster of the fitted 8-means clustering."""
    return kmeans.kmeans_cluster_moments(_unlabelled(spark, base), K, ROUNDS)


def mllib_silhouette_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The k sweep with Spark ML's k-means|| start (seed 42), scored as the other sweeps."""
    return kmeans.silhouette_sweep(
        _unlabelled(spark, base), SWEEP_START, SWEEP_COUNT, ROUNDS, M, SEED, init="k-means||"
    )


def pickup_cluster_count_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The k sweep on the pickup locations, their given labels ignored."""
    points = _unlabelled(spark, base, "pickup_points")
    return kmeans.silhouette_sweep(points, SWEEP_START, SWEEP_COUNT, ROUNDS, M, SEED)


# Reference SQL for the queries above, written for DuckDB over views named pickup_points and
# scatter_points. Mean distances are computed pairwise, point by point, so they check the moment
# algebra of the Spark jobs independently. Pickup points have two coordinates, scatter points
# three.

_PICKUP = "SELECT point_id, cluster, coords[1]::DOUBLE AS x1, coords[2]::DOUBLE AS x2 FROM pickup_points"


def _draw_sql(key: str, seed: int = SEED) -> str:
    """The seeded draw u of a row, as DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || {key}::VARCHAR), 1, 8))::BIGINT::DOUBLE / 4294967296.0)"


CLUSTER_SIZES_SQL = "SELECT cluster, count(*)::BIGINT AS size FROM pickup_points GROUP BY cluster"

CLUSTER_SIZES_WITH_EMPTY_SQL = f"""
SELECT cluster, coalesce(size, 0)::BIGINT AS size
FROM (SELECT range::INTEGER AS cluster FROM range(11)) ids
FULL JOIN ({CLUSTER_SIZES_SQL}) s USING (cluster)
"""

_FLAGGED = f"""
p AS ({_PICKUP}),
sizes AS (SELECT cluster, count(*) AS size FROM p GROUP BY cluster),
flagged AS (
  SELECT p.*, sizes.size, {_draw_sql('p.point_id')} < least({T}::DOUBLE / sizes.size, 1.0) AS kept
  FROM p JOIN sizes USING (cluster)),
kept_counts AS (SELECT cluster, count(*) FILTER (WHERE kept) AS n_kept FROM flagged GROUP BY cluster),
s_sets AS (SELECT f.* FROM flagged f JOIN kept_counts USING (cluster) WHERE f.kept OR n_kept = 0)
"""

SAMPLE_CLUSTERS_SQL = f"WITH {_FLAGGED} SELECT point_id, cluster FROM flagged WHERE kept"

SAMPLE_CLUSTER_SIZES_SQL = f"""
WITH {_FLAGGED}
SELECT cluster, count(*)::BIGINT AS size, count(*) FILTER (WHERE kept)::BIGINT AS sample_size
FROM flagged GROUP BY cluster
"""

_MOMENTS = """
SELECT cluster, count(*)::BIGINT AS n, [avg(x1), avg(x2)] AS mean,
       (var_pop(x1) + var_pop(x2))::DOUBLE AS variance
FROM {source} GROUP BY cluster
"""

CLUSTER_MOMENTS_SQL = f"WITH p AS ({_PICKUP}) {_MOMENTS.format(source='p')}"

SAMPLE_CLUSTER_MOMENTS_SQL = f"WITH {_FLAGGED} {_MOMENTS.format(source='(SELECT * FROM flagged WHERE kept)')}"


def _pairwise(points: str, targets: str) -> str:
    """Sum and count of squared distances from every point to each target cluster's points."""
    return f"""
    SELECT x.point_id, x.cluster AS own, y.cluster,
           sum((x.x1 - y.x1) * (x.x1 - y.x1) + (x.x2 - y.x2) * (x.x2 - y.x2)) AS total,
           count(*) AS n
    FROM {points} x CROSS JOIN {targets} y GROUP BY x.point_id, x.cluster, y.cluster
    """


def _scores(pairs: str, textbook: bool, member: str = "TRUE") -> str:
    """Per point a, b and silhouette from pairwise sums; ``member`` tells x is in S_c."""
    own = "total / n"
    if textbook:
        own = f"CASE WHEN {member} THEN (CASE WHEN n > 1 THEN total / (n - 1) END) ELSE total / n END"
    alone = f"bool_or(cluster = own AND ({member}) AND n = 1)" if textbook else "FALSE"
    return f"""
    SELECT point_id, cluster, a, b,
           CASE WHEN alone THEN 0.0 WHEN greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0.0 END AS silhouette
    FROM (SELECT point_id, own AS cluster,
                 max(CASE WHEN cluster = own THEN {own} END) AS a,
                 min(CASE WHEN cluster <> own THEN total / n END) AS b,
                 {alone} AS alone
          FROM ({pairs}) GROUP BY point_id, own)
    """


CLUSTER_DISTANCES_SQL = f"WITH p AS ({_PICKUP}) SELECT point_id, cluster, total / n AS distance FROM ({_pairwise('p', 'p')})"

SAMPLE_CLUSTER_DISTANCES_SQL = (
    f"WITH {_FLAGGED} SELECT point_id, cluster, total / n AS distance FROM ({_pairwise('p', 's_sets')})"
)

POINT_SILHOUETTES_SQL = f"WITH p AS ({_PICKUP}) {_scores(_pairwise('p', 'p'), False)}"

POINT_SILHOUETTES_TEXTBOOK_SQL = f"WITH p AS ({_PICKUP}) {_scores(_pairwise('p', 'p'), True)}"

EXACT_SILHOUETTE_SQL = f"SELECT avg(silhouette) AS silhouette FROM ({POINT_SILHOUETTES_SQL})"

EXACT_SILHOUETTE_TEXTBOOK_SQL = f"SELECT avg(silhouette) AS silhouette FROM ({POINT_SILHOUETTES_TEXTBOOK_SQL})"

_MEMBER = "point_id IN (SELECT point_id FROM s_sets)"

POINT_APPROX_SILHOUETTES_SQL = f"WITH {_FLAGGED} {_scores(_pairwise('p', 's_sets'), False)}"

APPROX_SILHOUETTE_SQL = f"SELECT avg(silhouette) AS silhouette FROM ({POINT_APPROX_SILHOUETTES_SQL})"

APPROX_SILHOUETTE_TEXTBOOK_SQL = (
    f"WITH {_FLAGGED} SELECT avg(silhouette) AS silhouette FROM ({_scores(_pairwise('p', 's_sets'), True, _MEMBER)})"
)

_SAMPLED = "(SELECT * FROM flagged WHERE kept)"

SAMPLE_SILHOUETTE_SQL = f"""
WITH {_FLAGGED}
SELECT avg(silhouette) AS silhouette, count(*)::BIGINT AS sample_size
FROM ({_scores(_pairwise(_SAMPLED, _SAMPLED), False)})
"""

SAMPLE_SILHOUETTE_TEXTBOOK_SQL = f"""
WITH {_FLAGGED}
SELECT avg(silhouette) AS silhouette, count(*)::BIGINT AS sample_size
FROM ({_scores(_pairwise(_SAMPLED, _SAMPLED), True)})
"""

SILHOUETTE_BY_CLUSTER_SQL = f"""
SELECT cluster, count(*)::BIGINT AS size, avg(silhouette) AS silhouette
FROM ({POINT_SILHOUETTES_SQL}) GROUP BY cluster
"""

_SCATTER = "SELECT point_id, coords[1]::DOUBLE AS x1, coords[2]::DOUBLE AS x2, coords[3]::DOUBLE AS x3 FROM scatter_points"


def _nearest_sql(centers: str) -> str:
    """Each scatter point's nearest center in ``centers`` (ties: smallest index)."""
    dist = "(p.x1 - c.x1) * (p.x1 - c.x1) + (p.x2 - c.x2) * (p.x2 - c.x2) + (p.x3 - c.x3) * (p.x3 - c.x3)"
    return f"""
    SELECT point_id, j FROM (
      SELECT p.point_id, c.j, row_number() OVER (PARTITION BY p.point_id ORDER BY {dist}, c.j) AS rn
      FROM p CROSS JOIN {centers} c) WHERE rn = 1
    """


def _lloyd_sql(k: int, rounds: int) -> str:
    """CTEs ``p``, ``c0`` .. ``c<rounds>``: Lloyd's rounds from the k lowest ids, unrolled."""
    ctes = [
        f"p AS ({_SCATTER})",
        f"c0 AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS j, x1, x2, x3 "
        f"FROM p ORDER BY point_id LIMIT {k})",
    ]
    for r in range(1, rounds + 1):
        ctes.append(f"a{r} AS ({_nearest_sql(f'c{r - 1}')})")
        ctes.append(
            f"c{r} AS (SELECT c.j, coalesce(m.x1, c.x1) AS x1, coalesce(m.x2, c.x2) AS x2, "
            f"coalesce(m.x3, c.x3) AS x3 FROM c{r - 1} c LEFT JOIN ("
            f"SELECT a.j, avg(p.x1) AS x1, avg(p.x2) AS x2, avg(p.x3) AS x3 "
            f"FROM a{r} a JOIN p USING (point_id) GROUP BY a.j) m USING (j))"
        )
    return "WITH " + ",\n".join(ctes)


ASSIGN_CLUSTERS_SQL = f"""
WITH p AS ({_SCATTER}),
c AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS j, x1, x2, x3 FROM p ORDER BY point_id LIMIT {K})
SELECT point_id, j AS cluster FROM ({_nearest_sql('c')})
"""

FIT_KMEANS_LOWEST_ID_SQL = f"{_lloyd_sql(K, ROUNDS)} SELECT j AS cluster, [x1, x2, x3] AS center FROM c{ROUNDS}"

KMEANS_CLUSTERING_SQL = f"{_lloyd_sql(K, ROUNDS)} SELECT point_id, j AS cluster FROM ({_nearest_sql(f'c{ROUNDS}')})"

KMEANS_CLUSTER_MOMENTS_SQL = f"""
{_lloyd_sql(K, ROUNDS)}
SELECT a.j AS cluster, count(*)::BIGINT AS n, [avg(p.x1), avg(p.x2), avg(p.x3)] AS mean,
       (var_pop(p.x1) + var_pop(p.x2) + var_pop(p.x3))::DOUBLE AS variance
FROM ({_nearest_sql(f'c{ROUNDS}')}) a JOIN p USING (point_id) GROUP BY a.j
"""

KMEANS_CLUSTER_SIZES_SQL = f"""
{_lloyd_sql(K, ROUNDS)}
SELECT c.j AS cluster, count(a.point_id)::BIGINT AS size
FROM c{ROUNDS} c LEFT JOIN ({_nearest_sql(f'c{ROUNDS}')}) a USING (j) GROUP BY c.j
"""


def _pairwise_3d(points: str, targets: str) -> str:
    """Sum and count of squared 3-D distances from every point to each target cluster's points."""
    dist = " + ".join(f"(x.x{i} - y.x{i}) * (x.x{i} - y.x{i})" for i in (1, 2, 3))
    return f"""
    SELECT x.point_id, x.cluster AS own, y.cluster, sum({dist}) AS total, count(*) AS n
    FROM {points} x CROSS JOIN {targets} y GROUP BY x.point_id, x.cluster, y.cluster
    """


KMEANS_SILHOUETTE_SQL = f"""
{_lloyd_sql(K, ROUNDS)},
labels AS ({_nearest_sql(f'c{ROUNDS}')}),
pts AS (SELECT p.point_id, labels.j AS cluster, p.x1, p.x2, p.x3 FROM p JOIN labels USING (point_id)),
sizes AS (SELECT cluster, count(*) AS size FROM pts GROUP BY cluster),
flagged AS (
  SELECT pts.*, {_draw_sql('pts.point_id')} < least({M / K}::DOUBLE / sizes.size, 1.0) AS kept
  FROM pts JOIN sizes USING (cluster)),
kept_counts AS (SELECT cluster, count(*) FILTER (WHERE kept) AS n_kept FROM flagged GROUP BY cluster),
s_sets AS (SELECT f.* FROM flagged f JOIN kept_counts USING (cluster) WHERE f.kept OR n_kept = 0)
SELECT {K} AS k, avg(silhouette) AS silhouette
FROM ({_scores(_pairwise_3d('pts', 's_sets'), False)})
"""


def _sweep_sql(
    source: str, dims: int, kstart: int = SWEEP_START, count: int = SWEEP_COUNT, textbook: bool = False
) -> str:
    """The k sweep as SQL: per k, Lloyd's rounds from the k lowest ids, labels, sample, score."""
    xs = [f"x{i}" for i in range(1, dims + 1)]
    cols = ", ".join(xs)
    dist = " + ".join(f"(p.{x} - c.{x}) * (p.{x} - c.{x})" for x in xs)
    pair = " + ".join(f"(x.{x} - y.{x}) * (x.{x} - y.{x})" for x in xs)
    ctes = [f"p AS ({source})"]
    selects = []
    for k in range(kstart, kstart + count):
        def nearest(centers: str) -> str:
            return (
                f"SELECT point_id, j FROM (SELECT p.point_id, c.j, row_number() OVER "
                f"(PARTITION BY p.point_id ORDER BY {dist}, c.j) AS rn FROM p CROSS JOIN {centers} c) WHERE rn = 1"
            )

        ctes.append(
            f"k{k}_c0 AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::INTEGER AS j, {cols} "
            f"FROM p ORDER BY point_id LIMIT {k})"
        )
        for r in range(1, ROUNDS + 1):
            ctes.append(f"k{k}_a{r} AS ({nearest(f'k{k}_c{r - 1}')})")
            moved = ", ".join(f"coalesce(m.{x}, c.{x}) AS {x}" for x in xs)
            means = ", ".join(f"avg(p.{x}) AS {x}" for x in xs)
            ctes.append(
                f"k{k}_c{r} AS (SELECT c.j, {moved} FROM k{k}_c{r - 1} c LEFT JOIN "
                f"(SELECT a.j, {means} FROM k{k}_a{r} a JOIN p USING (point_id) GROUP BY a.j) m USING (j))"
            )
        ctes.append(
            f"k{k}_pts AS (SELECT p.point_id, l.j AS cluster, {', '.join('p.' + x for x in xs)} "
            f"FROM p JOIN ({nearest(f'k{k}_c{ROUNDS}')}) l USING (point_id))"
        )
        ctes.append(f"k{k}_sizes AS (SELECT cluster, count(*) AS size FROM k{k}_pts GROUP BY cluster)")
        ctes.append(
            f"k{k}_flagged AS (SELECT t.*, {_draw_sql('t.point_id')} < least({M / k}::DOUBLE / s.size, 1.0) AS kept "
            f"FROM k{k}_pts t JOIN k{k}_sizes s USING (cluster))"
        )
        ctes.append(
            f"k{k}_kept AS (SELECT cluster, count(*) FILTER (WHERE kept) AS n_kept FROM k{k}_flagged GROUP BY cluster)"
        )
        ctes.append(
            f"k{k}_s AS (SELECT f.* FROM k{k}_flagged f JOIN k{k}_kept USING (cluster) WHERE f.kept OR n_kept = 0)"
        )
        pairs = (
            f"SELECT x.point_id, x.cluster AS own, y.cluster, sum({pair}) AS total, count(*) AS n "
            f"FROM k{k}_pts x CROSS JOIN k{k}_s y GROUP BY x.point_id, x.cluster, y.cluster"
        )
        member = f"point_id IN (SELECT point_id FROM k{k}_s)"
        selects.append(f"SELECT {k} AS k, avg(silhouette) AS silhouette FROM ({_scores(pairs, textbook, member)})")
    body = " UNION ALL ".join(selects)
    return (
        "WITH " + ",\n".join(ctes) + f",\nsweep AS ({body})\n"
        "SELECT k::INTEGER AS k, silhouette, "
        "row_number() OVER (ORDER BY silhouette DESC, k) = 1 AS is_best FROM sweep"
    )


SILHOUETTE_SWEEP_SQL = _sweep_sql(_SCATTER, 3)

SILHOUETTE_SWEEP_TEXTBOOK_SQL = _sweep_sql(_SCATTER, 3, textbook=True)

BEST_CLUSTER_COUNT_SQL = f"SELECT k AS best_k, silhouette FROM ({SILHOUETTE_SWEEP_SQL}) WHERE is_best"

PICKUP_CLUSTER_COUNT_SWEEP_SQL = _sweep_sql(
    "SELECT point_id, coords[1]::DOUBLE AS x1, coords[2]::DOUBLE AS x2 FROM pickup_points", 2
)


def _by_sample_size_sql(ts: tuple[float, ...] = (10, 50, 200, 1000)) -> str:
    """Per t: sample size, approximate, sample-only and exact silhouettes, pairwise in SQL."""
    ctes = [f"p AS ({_PICKUP})", "sizes AS (SELECT cluster, count(*) AS size FROM p GROUP BY cluster)"]
    selects = []
    for i, t in enumerate(ts):
        ctes += [
            f"f{i} AS (SELECT p.*, {_draw_sql('p.point_id')} < least({float(t)}::DOUBLE / sizes.size, 1.0) AS kept "
            f"FROM p JOIN sizes USING (cluster))",
            f"k{i} AS (SELECT cluster, count(*) FILTER (WHERE kept) AS n_kept FROM f{i} GROUP BY cluster)",
            f"s{i} AS (SELECT f.* FROM f{i} f JOIN k{i} USING (cluster) WHERE f.kept OR n_kept = 0)",
            f"only{i} AS (SELECT * FROM f{i} WHERE kept)",
        ]
        approx = f"(SELECT avg(silhouette) FROM ({_scores(_pairwise('p', f's{i}'), False)}))"
        within = f"(SELECT avg(silhouette) FROM ({_scores(_pairwise(f'only{i}', f'only{i}'), False)}))"
        selects.append(
            f"SELECT {float(t)}::DOUBLE AS t, (SELECT count(*) FROM only{i})::BIGINT AS sample_size, "
            f"{approx} AS approx_silhouette, {within} AS sample_silhouette, "
            f"(SELECT silhouette FROM exact) AS exact_silhouette"
        )
    ctes.append(f"exact AS (SELECT avg(silhouette) AS silhouette FROM ({_scores(_pairwise('p', 'p'), False)}))")
    return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(selects)


SILHOUETTE_BY_SAMPLE_SIZE_SQL = _by_sample_size_sql()
