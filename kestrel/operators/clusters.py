"""Cluster sizes, stratified Poisson samples and per-cluster moments of a labelled point set.

A labelled point set has a ``coords`` column (``array<double>``, one dimension d throughout), an
integer ``cluster`` column and a key column that identifies each point. Cluster ids need not be
contiguous; duplicate coordinates are separate points.

Mean squared distances to a cluster never need pairwise work. With ``mean_j`` the coordinate-wise
mean of a set S_j and ``variance_j`` the mean squared distance of its points to ``mean_j``::

    (1 / |S_j|) * sum over y in S_j of ||x - y||^2  =  ||x - mean_j||^2 + variance_j

This centred form keeps full precision when points sit far from the origin relative to their
spread, unlike sums of squared norms. So every score is one pass to collect k rows of moments,
then one pass that scores each point against those k rows, O(N * k * d) in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.functions.draws import uniform_draw
from kestrel.functions.vectors import as_lists, as_matrix, dimension, distance_blocks

# Tables with a row per cluster are broadcast up to this many rows and joined by shuffle beyond.
BROADCAST_CLUSTERS = 100_000


@dataclass(frozen=True)
class ClusterStat:
    """Moments of the points S_j that stand for cluster ``cluster`` in a score.

    ``whole`` is true when S_j is the entire cluster (no sampling, or a cluster whose sample came
    out empty), so that every point of the cluster belongs to S_j. ``group`` tells clusterings
    apart when several are scored together (see the ``group`` arguments below).
    """

    cluster: int
    n: int
    mean: tuple[float, ...]
    variance: float
    whole: bool = True
    group: int | None = None


def cluster_sizes(points: DataFrame, k: int | None = None) -> DataFrame:
    """Points per cluster id: ``cluster``, ``size``.

    Given ``k``, ids 0 to k-1 are all listed, with size 0 when empty; ids outside that range
    that occur are listed too.
    """
    sizes = points.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    if k is None:
        return sizes
    spark = points.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(sizes, "cluster", "full_outer").select(
        "cluster", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    )


def collect_sizes(points: DataFrame, group: str | None = None) -> dict:
    """Cluster sizes as a dict, one entry per cluster with points.

    Keys are cluster ids, or ``(group, cluster)`` pairs when ``group`` names a column that tells
    several clusterings of the same points apart.
    """
    by = [group, "cluster"] if group else ["cluster"]
    rows = points.groupBy(*by).agg(F.count(F.lit(1)).alias("size")).collect()
    if group:
        return {(int(r[group]), int(r["cluster"])): int(r["size"]) for r in rows}
    return {int(r["cluster"]): int(r["size"]) for r in rows}


def keep_probabilities(
    spark: SparkSession, sizes: dict, t: float | dict[int, float], group: str | None = None
) -> DataFrame:
    """Per cluster, ``_p = min(t / size, 1)``, as a small in-memory table.

    With ``group``, ``sizes`` is keyed by (group, cluster) and ``t`` may give one value per group.
    """
    def t_of(g: int | None) -> float:
        value = t[g] if isinstance(t, dict) else t
        if value <= 0:
            raise ValueError("t must be positive")
        return float(value)

    if group:
        rows = [(g, c, min(t_of(g) / n, 1.0)) for (g, c), n in sizes.items() if n > 0]
        return spark.createDataFrame(rows, f"{group} int, cluster int, _p double")
    rows = [(c, min(t_of(None) / n, 1.0)) for c, n in sizes.items() if n > 0]
    return spark.createDataFrame(rows, "cluster int, _p double")


def flag_sample(
    points: DataFrame,
    t: float | dict[int, float] | None,
    seed: int | str = 42,
    key: Column | None = None,
    sizes: dict | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add ``in_sample``: the stratified Poisson sample with parameter ``t``.

    A point is kept when ``u < min(t / size, 1)``, with ``size`` its cluster's point count and
    ``u`` the seeded draw of its key (``point_id`` by default). The expected sample size of a
    cluster is ``min(t, size)``, so small clusters are kept whole. ``t=None`` keeps every point.
    A ``_u`` column already present is used as the draw.

    The per-cluster probabilities are joined by broadcast, without a shuffle of the points, unless
    there are more than ``BROADCAST_CLUSTERS``.
    """
    if t is None:
        return points.withColumn("in_sample", F.lit(True))
    key = key if key is not None else F.col("point_id")
    sizes = sizes if sizes is not None else collect_sizes(points, group)
    probs = keep_probabilities(points.sparkSession, sizes, t, group)
    probs = F.broadcast(probs) if len(sizes) <= BROADCAST_CLUSTERS else probs
    draw = F.col("_u") if "_u" in points.columns else uniform_draw(seed, key)
    on = [group, "cluster"] if group else ["cluster"]
    return (
        points.join(probs, on)
        .withColumn("in_sample", draw < F.col("_p"))
        .drop("_p")
    )


def sample_clusters(points: DataFrame, t: float, seed: int | str = 42, key: str = "point_id") -> DataFrame:
    """The kept points of the stratified sample: ``key``, ``cluster``."""
    flagged = flag_sample(points, t, seed, F.col(key))
    return flagged.where("in_sample").select(key, "cluster")


def sample_cluster_sizes(points: DataFrame, t: float, seed: int | str = 42, key: str = "point_id") -> DataFrame:
    """Per cluster: ``size`` and ``sample_size``, the number of its points kept."""
    flagged = flag_sample(points, t, seed, F.col(key))
    return flagged.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(F.col("in_sample"), 1)).alias("sample_size"),
    )


def merged_moments(
    keys: np.ndarray, n: np.ndarray, mean: np.ndarray, spread: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Put the moments of rows with equal ``keys`` together: one row per key.

    ``spread`` is the summed squared distance to the mean, per dimension; a point is a row with n = 1
    and spread 0. Means are taken as offsets from the key's first row. That keeps full precision far
    from the origin, and points that coincide have exactly their own mean and no spread.
    """
    found, first, own = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    own = own.reshape(-1)

    def total(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(own, column, len(found)) for column in values.T], axis=1)

    count = np.bincount(own, n, len(found))
    center = mean[first] + total((mean - mean[first][own]) * n[:, None]) / count[:, None]
    return found, count, center, total(spread + (mean - center[own]) ** 2 * n[:, None])


def partial_moments(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Moments of the points of each task: one row per task and cluster.

    Columns: the integer or boolean columns ``by``, ``n``, and ``mean`` and ``spread`` in coordinate
    order. :func:`summed_moments` puts the rows of all tasks together.
    """

    def rows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        coords = batch.column(len(by))
        x = as_matrix(coords, len(coords[0]) if len(coords) else 0)
        return _keys(batch, len(by)), np.ones(len(x)), x, np.zeros_like(x)

    return _moments_by_task(points.select(*by, "coords"), by, rows)


def summed_moments(partial: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows of :func:`partial_moments` put together: one row per cluster.

    All that is shuffled is one row per task and cluster, and a task holds one row per cluster of its own.
    """

    def rows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        n, mean, spread = (batch.column(len(by) + i) for i in range(3))
        d = len(mean[0]) if len(mean) else 0
        return _keys(batch, len(by)), n.to_numpy().astype(float), as_matrix(mean, d), as_matrix(spread, d)

    return _moments_by_task(partial.select(*by, "n", "mean", "spread").repartition(*by), by, rows)


def _keys(batch: pa.RecordBatch, n: int) -> np.ndarray:
    return np.stack([batch.column(i).cast(pa.int64()).to_numpy() for i in range(n)], axis=1)


def _moments_by_task(rows_in: DataFrame, by: Sequence[str], rows: Callable[[pa.RecordBatch], tuple]) -> DataFrame:
    """Merge what ``rows`` reads from each batch within every task."""
    kinds = [rows_in.schema[name].dataType for name in by]
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in zip(by, kinds))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            if len(batch):
                found = merged_moments(*rows(batch))
                if known and known[2].shape[1] != found[2].shape[1]:
                    raise ValueError(f"there are points of {known[2].shape[1]} and of {found[2].shape[1]} dimensions")
                known = merged_moments(*map(np.concatenate, zip(known, found))) if known else found
        if known:
            keys, n, mean, spread = known
            columns = [pa.array(column).cast(to_arrow_type(kind)) for column, kind in zip(keys.T, kinds)]
            columns += [pa.array(n.astype(np.int64)), *(as_lists(values) for values in (mean, spread))]
            yield pa.RecordBatch.from_arrays(columns, [*by, "n", "mean", "spread"])

    return rows_in.mapInArrow(add_up, f"{schema}, n bigint, mean array<double>, spread array<double>")


def cluster_moments(points: DataFrame) -> DataFrame:
    """Per cluster: ``n``, ``mean`` (values in coordinate order) and ``variance``.

    ``variance`` is the mean squared distance of the cluster's points to its mean: the
    population variance summed over dimensions, 0 for a single point.
    """
    total = F.aggregate("spread", F.lit(0.0), lambda total, x: total + x)
    return summed_moments(partial_moments(points, ["cluster"]), ["cluster"]).select(
        "cluster", "n", "mean", (total / F.col("n")).alias("variance")
    )


def collect_stats(points: DataFrame, d: int, sampled: bool, group: str | None = None) -> list[ClusterStat]:
    """Moments of the sets S_j used to score ``points``, one per cluster with points.

    Without sampling S_j is the whole cluster. With an ``in_sample`` column, S_j is the
    cluster's sampled points, or the whole cluster if none was sampled. Only clusters without a sample
    need their other points, whose moments come from the same pass. One or two rows per cluster reach
    the driver. With ``group``, the clusters of every clustering come from that one pass too.
    """
    by = [*([group] if group else []), "cluster", *(["in_sample"] if sampled else [])]
    sets: dict[tuple, dict[bool, Row]] = {}
    for r in summed_moments(partial_moments(points, by), by).collect():
        if len(r["mean"]) != d:
            raise ValueError(f"cluster {r['cluster']} has points of another dimension than {d}")
        key = int(r[group]) if group else None, int(r["cluster"])
        sets.setdefault(key, {})[sampled and r["in_sample"]] = r
    out = []
    for (g, cluster), rows in sets.items():
        use = rows.get(True) or rows[False]
        out.append(
            ClusterStat(
                cluster=cluster,
                n=int(use["n"]),
                mean=tuple(use["mean"]),
                variance=sum(use["spread"]) / use["n"],
                whole=True not in rows,
                group=g,
            )
        )
    return sorted(out, key=lambda s: (s.group or 0, s.cluster))


def distances_to_clusters(points: DataFrame, stats: Sequence[ClusterStat], key: str = "point_id") -> DataFrame:
    """One row per point and per cluster: ``key``, ``cluster`` (the target) and ``distance``."""
    means, variances = np.array([s.mean for s in stats]), np.array([s.variance for s in stats])
    clusters = np.array([s.cluster for s in stats], dtype=np.int32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, distances in distance_blocks(as_matrix(batch.column(1), means.shape[1]), means):
                own = np.repeat(np.arange(len(batch))[rows], len(clusters))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(own)),
                        pa.array(np.tile(clusters, len(distances))),
                        pa.array((distances + variances).ravel()),
                    ],
                    [key, "cluster", "distance"],
                )

    kind = points.schema[key].dataType.simpleString()
    return points.select(key, "coords").mapInArrow(compare, f"`{key}` {kind}, cluster int, distance double")


def cluster_distances(points: DataFrame, key: str = "point_id") -> DataFrame:
    """Mean squared distance from every point to every cluster (the point counts in its own)."""
    d = dimension(points)
    return distances_to_clusters(points, collect_stats(points, d, sampled=False), key)


def sample_cluster_distances(points: DataFrame, t: float, seed: int | str = 42, key: str = "point_id") -> DataFrame:
    """Mean squared distance from every point to every cluster's Poisson sample S_j.

    A cluster whose sample came out empty is represented by all of its points.
    """
    d = dimension(points)
    flagged = flag_sample(points, t, seed, F.col(key))
    return distances_to_clusters(points, collect_stats(flagged, d, sampled=True), key)
