"""k-means clustering and the choice of k by sampled silhouette.

Lloyd's algorithm runs as one pass per round over the (persisted) points: each task labels its
points with NumPy, one Arrow batch at a time, and adds them up per cluster, so k * d sums are all
that is shuffled or reaches the driver. The plan stays the same whatever k and d are. Starts are the k points with the smallest ids, or centers drawn far apart by
hashed draws; both repeat on every run. Spark ML's own k-means|| start is available as well.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.draws import uniform_draw
from kestrel.functions.vectors import as_matrix, nearest, nearest_distances, nearest_indexes
from kestrel.operators.clusters import cluster_moments, cluster_sizes, collect_sizes, collect_stats, flag_sample
from kestrel.operators.silhouette import membership, score_points
from kestrel.session import persist_for_reuse

Centers = list[tuple[float, ...]]


def lowest_id_centers(points: DataFrame, k: int, *key: str) -> Centers:
    """The coordinates of the ``k`` points with the smallest ``key`` (``point_id`` by default), in key order.

    The ordered limit runs as a distributed top-k, so only k rows per task are kept.
    """
    rows = points.orderBy(*(key or ["point_id"])).limit(k).select("coords").collect()
    if len(rows) < k:
        raise ValueError(f"{k} centers asked for, but only {len(rows)} points")
    return [tuple(float(v) for v in r["coords"]) for r in rows]


def lloyd(points: DataFrame, centers: Sequence[Sequence[float]], max_iter: int = 20) -> Centers:
    """Run up to ``max_iter`` rounds of Lloyd's algorithm from ``centers``.

    Each round labels every point with its nearest center (ties: smallest index) and moves each
    center to the mean of its points; a center without points stays where it is. It stops early
    once a round moves no center, since later rounds would repeat it. Persist ``points`` first
    when calling this on a costly input.
    """
    return lloyd_many(points, [centers], max_iter)[0]


def lloyd_many(points: DataFrame, starts: Sequence[Sequence[Sequence[float]]], max_iter: int = 20) -> list[Centers]:
    """Run independent Lloyd fits, one per start, sharing every pass over the points.

    Each round is one aggregate: every point is labelled under every unfinished fit and the
    (fit, cluster) means are taken together, so h fits cost as many scans as the slowest one
    rather than h times as many. A fit leaves the round once it stops moving.
    """
    current = [np.array(start, dtype=float) for start in starts]
    active = list(range(len(current)))
    for _ in range(max_iter):
        if not active:
            break
        rows = _center_offsets(points, {m: current[m] for m in active}).collect()
        moved = {m: current[m].copy() for m in active}
        for r in rows:
            moved[r["fit"]][r["cluster"], r["dim"]] += r["offset"] / r["n"]
        still = []
        for m in active:
            if not np.array_equal(moved[m], current[m]):
                current[m] = moved[m]
                still.append(m)
        active = still
    return [[tuple(float(v) for v in center) for center in fit] for fit in current]


def _center_offsets(points: DataFrame, fits: dict[int, np.ndarray]) -> DataFrame:
    """Per fit, cluster and dimension: the number of points and their summed offset from the center.

    Each task labels its points and adds them up, so it hands on k * d rows for each fit. Offsets
    from the center keep full precision far from the origin.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {m: np.zeros(len(centers), dtype=np.int64) for m, centers in fits.items()}
        sums = {m: np.zeros(centers.shape) for m, centers in fits.items()}
        for batch in batches:
            for m, centers in fits.items():
                x = as_matrix(batch.column(0), centers.shape[1])
                labels = nearest(x, centers)
                counts[m] += np.bincount(labels, minlength=len(centers))
                for i in range(centers.shape[1]):
                    sums[m][:, i] += np.bincount(labels, x[:, i] - centers[labels, i], minlength=len(centers))
        for m, centers in fits.items():
            cluster, dim = np.nonzero(np.repeat(counts[m][:, None] > 0, centers.shape[1], axis=1))
            columns = [np.full(len(cluster), m), cluster, dim, counts[m][cluster], sums[m][cluster, dim]]
            names = ["fit", "cluster", "dim", "n", "offset"]
            types = [pa.int32()] * 3 + [pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    partial = points.select("coords").mapInArrow(add_up, "fit int, cluster int, dim int, n bigint, offset double")
    return partial.groupBy("fit", "cluster", "dim").agg(F.sum("n").alias("n"), F.sum("offset").alias("offset"))


class Candidate(NamedTuple):
    """A point that may become a start center."""

    key: int | str
    coords: tuple[float, ...]


def spread_centers(
    points: DataFrame, ks: Sequence[int], seed: int | str = 42, key: str = "point_id", rounds: int = 2
) -> dict[int, list[Candidate]]:
    """Well spread start centers for each k, the same on every run and for every partitioning.

    This is the k-means|| start with draws that depend on ``seed``, the round and the point's key alone. The
    point with the smallest draw is the first candidate; in each round a point joins with a probability of
    2k times its share of the summed squared distance to the candidates before. Each candidate weighs as
    many points as are nearest to it. The heaviest is the first center, and each further one has the largest
    weight times distance to those chosen. Ties go to the smaller key. Points at the same place count as one
    candidate, so a k may get fewer centers.

    All k share three passes a round and one for the weights. About 2k points a round reach the driver. Persist
    ``points`` first.
    """

    def draw(r: int) -> Column:
        return uniform_draw(f"{seed}:{r}", F.col(key)).alias("_u")

    first = points.select(draw(0), key, "coords").orderBy("_u", key).first()
    if first is None:
        raise ValueError("no points")
    found = {k: {tuple(first["coords"]): first[key]} for k in ks}
    for r in range(1, rounds + 1):
        away = points.select(key, "coords", draw(r), nearest_distances("coords", [list(found[k]) for k in ks]).alias("_away"))
        totals = away.agg(*[F.sum(F.col("_away")[i]) for i in range(len(ks))]).first()
        joins = [
            F.when(F.col("_u") < F.lit(2.0 * k) * F.col("_away")[i] / F.lit(total), F.lit(k))
            for i, (k, total) in enumerate(zip(ks, totals)) if total > 0
        ]
        if not joins:
            break
        joined = away.select(key, "coords", F.array_compact(F.array(*joins)).alias("_ks")).where(F.size("_ks") > 0)
        for row in joined.collect():
            for k in row["_ks"]:
                place = tuple(row["coords"])
                found[k][place] = min(found[k].get(place, row[key]), row[key])
    candidates = {k: sorted(Candidate(own, place) for place, own in found[k].items()) for k in ks}
    weights = {k: np.zeros(len(candidates[k])) for k in ks}
    places = {k: np.array([c.coords for c in candidates[k]]) for k in ks}
    for row in _center_offsets(points, places).where("dim = 0").collect():
        weights[row["fit"]][row["cluster"]] = row["n"]
    return {k: [candidates[k][i] for i in _spread_out(places[k], weights[k], k)] for k in ks}


def _spread_out(places: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """The heaviest place, then again and again the one with the largest weight times distance to those chosen."""
    chosen = [int(weights.argmax())]
    away = np.full(len(places), np.inf)
    while len(chosen) < min(k, len(places)):
        away = np.minimum(away, ((places - places[chosen[-1]]) ** 2).sum(1))
        pull = np.where(np.isin(np.arange(len(places)), chosen), -1.0, weights * away)
        chosen.append(int(pull.argmax()))
    return chosen


def mllib_centers(points: DataFrame, k: int, max_iter: int = 20, seed: int | None = None) -> Centers:
    """Centers from Spark ML's k-means with its k-means|| start (2 steps, tolerance 1e-4).

    Spark ML may return fewer than k centers when the data has fewer distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = points.select(array_to_vector("coords").alias("features"))
    estimator = KMeans(k=k, maxIter=max_iter, initMode="k-means||", initSteps=2, tol=1e-4)
    if seed is not None:
        estimator = estimator.setSeed(seed)
    model = estimator.fit(features)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def fit_centers(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    init: str = "lowest_id",
    seed: int | None = None,
    initial_centers: Sequence[Sequence[float]] | None = None,
    key: str = "point_id",
) -> Centers:
    """Fit k centers: Lloyd's rounds from given centers, from the lowest ids, or Spark ML."""
    if initial_centers is not None:
        return lloyd(points, initial_centers, max_iter)
    if init == "lowest_id":
        return lloyd(points, lowest_id_centers(points, k, key), max_iter)
    if init == "k-means||":
        return mllib_centers(points, k, max_iter, seed)
    raise ValueError("init must be 'lowest_id' or 'k-means||'")


def centers_frame(points: DataFrame, centers: Centers) -> DataFrame:
    """Centers as rows ``cluster``, ``center``."""
    rows = [(j, list(c)) for j, c in enumerate(centers)]
    return points.sparkSession.createDataFrame(rows, "cluster int, center array<double>")


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    init: str = "lowest_id",
    seed: int | None = None,
    initial_centers: Sequence[Sequence[float]] | None = None,
    key: str = "point_id",
) -> DataFrame:
    """One row per center: ``cluster`` (0 to k-1) and ``center``."""
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        centers = fit_centers(cached, k, max_iter, init, seed, initial_centers, key)
    finally:
        cached.unpersist()
    return centers_frame(points, centers)


def label_points(points: DataFrame, centers: Centers) -> Column:
    """The index of each point's nearest center."""
    return nearest_indexes("coords", [centers])[0]


def assign_clusters(points: DataFrame, centers: Centers, keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """Label each point with its nearest center: ``keep`` columns and ``cluster``."""
    return points.select(*keep, label_points(points, centers).alias("cluster"))


def kmeans_clustering(points: DataFrame, k: int, max_iter: int = 20, key: str = "point_id") -> DataFrame:
    """Per point: ``key`` and ``cluster`` under the Lloyd centers fitted from the lowest ids."""
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        centers = fit_centers(cached, k, max_iter, key=key)
    finally:
        cached.unpersist()
    return assign_clusters(points, centers, keep=(key,))


def kmeans_cluster_moments(points: DataFrame, k: int, max_iter: int = 20, key: str = "point_id") -> DataFrame:
    """Count, mean point and total variance of each cluster of the fitted clustering.

    The points are labelled in the same projection that feeds the moments, so nothing is joined.
    """
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        centers = fit_centers(cached, k, max_iter, key=key)
    finally:
        cached.unpersist()
    labelled = points.select("coords", label_points(points, centers).alias("cluster"))
    return cluster_moments(labelled)


def kmeans_cluster_sizes(points: DataFrame, k: int, max_iter: int = 20, key: str = "point_id") -> DataFrame:
    """Points per center index 0 to k-1 of the fitted clustering, empty ones with size 0."""
    return cluster_sizes(kmeans_clustering(points, k, max_iter, key), k)


def label_clusterings(points: DataFrame, fits: Sequence[Centers], seed: int | str, key: str) -> DataFrame:
    """Label every point under each of ``fits``, with its draw; computed at once and persisted."""
    drawn = points.select(key, "coords", uniform_draw(seed, F.col(key)).alias("_u"))
    labelled = drawn.withColumn("_labels", nearest_indexes("coords", fits)).persist(StorageLevel.MEMORY_AND_DISK)
    labelled.count()
    return labelled


def score_clusterings(
    points: DataFrame,
    fits: dict[int, Centers],
    ts: dict[int, float],
    seed: int | str = 42,
    key: str = "point_id",
    convention: str = "inclusive",
) -> dict[int, float]:
    """Sampled silhouettes of several clusterings of the same points, in shared passes.

    ``fits`` maps a name (such as k) to its centers and ``ts`` to its sample parameter.
    """
    labelled = label_clusterings(points, list(fits.values()), seed, key)
    try:
        return score_labelled(labelled, fits, ts, seed, key, convention)
    finally:
        labelled.unpersist()


def score_labelled(
    labelled: DataFrame, fits: dict[int, Centers], ts: dict[int, float], seed: int | str, key: str, convention: str
) -> dict[int, float]:
    """The scores of :func:`score_clusterings` for points of :func:`label_clusterings`.

    Every point is expanded to one row per clustering; sizes, moments and scores are then grouped by
    (clustering, cluster). Clusters without points take no part. The draw u of a point is the
    same for every clustering. A clustering whose points all fall into one cluster has no silhouette
    and scores None.
    """
    d = len(next(iter(fits.values()))[0])
    names = F.array(*[F.lit(m) for m in fits])
    pairs = F.arrays_zip(names.alias("_fit"), F.col("_labels").alias("cluster"))
    long = labelled.select(key, "coords", "_u", F.inline(pairs).alias("_fit", "cluster"))
    sizes = collect_sizes(long, group="_fit")
    flagged = flag_sample(long, ts, seed, F.col(key), sizes, group="_fit")
    stats = collect_stats(flagged, d, sampled=True, group="_fit")
    counts = {m: sum(1 for s in stats if s.group == m) for m in fits}
    scorable = [m for m, n in counts.items() if n >= 2]
    scores: dict[int, float | None] = {m: None for m in fits}
    if scorable:
        kept = [s for s in stats if s.group in scorable]
        # The inclusive score does not ask who is in the sample.
        scored_on = flagged if convention == "textbook" else long
        rows_in = scored_on.where(F.col("_fit").isin(scorable))
        in_set = membership(kept, "_fit") if convention == "textbook" else None
        scored = score_points(rows_in, kept, convention, keep=(), in_set=in_set, group="_fit")
        for r in scored.groupBy("_fit").agg(F.avg("silhouette").alias("silhouette")).collect():
            scores[int(r["_fit"])] = r["silhouette"]
    return scores


def score_clustering(
    points: DataFrame,
    centers: Centers,
    t: float,
    seed: int | str = 42,
    key: str = "point_id",
    convention: str = "inclusive",
) -> float | None:
    """The sampled silhouette of the clustering by ``centers``, with sample parameter ``t``."""
    return score_clusterings(points, {0: centers}, {0: t}, seed, key, convention)[0]


def silhouette_sweep(
    points: DataFrame,
    kstart: int = 2,
    h: int = 10,
    max_iter: int = 20,
    sample_size: float = 500,
    seed: int = 42,
    init: str = "lowest_id",
    key: str = "point_id",
    convention: str = "inclusive",
) -> DataFrame:
    """For k in ``kstart .. kstart + h - 1``: fit, label and score with ``t = sample_size / k``.

    One row per k: ``k``, ``silhouette`` and ``is_best`` (highest silhouette, ties: smallest
    k); a k whose points all fall into one cluster has a null silhouette. The points are
    persisted once for the whole sweep. From the lowest ids, the h fits share
    each Lloyd round and the h scores share their passes, so the sweep reads the points about
    ``max_iter + 3`` times, whatever h is.
    """
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        sweep = sweep_clusterings(cached, kstart, h, max_iter, sample_size, seed, init, key, convention)
    finally:
        cached.unpersist()
    return sweep.table(points.sparkSession)


@dataclass(frozen=True)
class Sweep:
    """The fits and scores of several k, and the milliseconds that fitting and scoring took."""

    fits: dict[int, Centers]
    scores: dict[int, float | None]
    clustering_ms: int
    silhouette_ms: int

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette; ties go to the smallest."""
        scored = [k for k in self.scores if self.scores[k] is not None]
        return min(scored, key=lambda k: (-self.scores[k], k)) if scored else None

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per k: ``k``, ``silhouette`` and ``is_best``."""
        rows = [(k, score, k == self.best_k) for k, score in self.scores.items()]
        return spark.createDataFrame(rows, "k int, silhouette double, is_best boolean")


def sweep_clusterings(
    points: DataFrame,
    kstart: int = 2,
    h: int = 10,
    max_iter: int = 20,
    sample_size: float = 500,
    seed: int = 42,
    init: str = "lowest_id",
    key: str = "point_id",
    convention: str = "inclusive",
    order: Sequence[str] | None = None,
) -> Sweep:
    """Fit and score every k of :func:`silhouette_sweep` over persisted ``points``.

    ``order`` names the columns whose first points are the start, ``key`` by default. The start
    ``spread`` draws centers far apart (:func:`spread_centers`); a k with fewer different centers is left out.
    """
    if kstart < 2 or h < 1:
        raise ValueError("need kstart >= 2 and h >= 1")
    ks, began = list(range(kstart, kstart + h)), time.perf_counter()
    if init == "lowest_id":
        starts = lowest_id_centers(points, ks[-1], *(order or [key]))
        fitted = lloyd_many(points, [starts[:k] for k in ks], max_iter)
    elif init == "spread":
        starts = spread_centers(points, ks, seed, key)
        ks = [k for k in ks if len(starts[k]) == k]
        if not ks:
            raise ValueError("there are too few different points for two clusters")
        fitted = lloyd_many(points, [[c.coords for c in starts[k]] for k in ks], max_iter)
    else:
        fitted = [mllib_centers(points, k, max_iter, seed) for k in ks]
    fits = dict(zip(ks, fitted))
    labelled = label_clusterings(points, fitted, seed, key)
    try:
        labelled_at = time.perf_counter()
        scores = score_labelled(labelled, fits, {k: sample_size / k for k in ks}, seed, key, convention)
    finally:
        labelled.unpersist()
    return Sweep(fits, scores, round(1000 * (labelled_at - began)), round(1000 * (time.perf_counter() - labelled_at)))


def best_clustering(points: DataFrame, key: str = "point_id", **options) -> tuple[DataFrame, DataFrame]:
    """Cluster the points with the k that scores best in a sweep.

    Returns ``key``, ``k`` and ``cluster`` for every point, and the table of all k with their scores.
    """
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        sweep = sweep_clusterings(cached, key=key, **options)
    finally:
        cached.unpersist()
    if sweep.best_k is None:
        raise ValueError("no number of clusters has a silhouette: all points coincide")
    labelled = assign_clusters(points, sweep.fits[sweep.best_k], keep=(key,))
    return labelled.select(key, F.lit(sweep.best_k).alias("k"), "cluster"), sweep.table(points.sparkSession)


def best_cluster_count(sweep: DataFrame) -> DataFrame:
    """One row: ``best_k`` and its ``silhouette``, from a sweep's ``is_best`` row."""
    return sweep.where("is_best").select(F.col("k").alias("best_k"), "silhouette")
