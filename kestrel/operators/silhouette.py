"""Silhouette scores of a clustering, exact or estimated from a per-cluster Poisson sample.

For a point x of cluster c, with w_j(x) the mean squared Euclidean distance from x to the points
S_j standing for cluster j::

    a = w_c(x)        b = min over j != c of w_j(x)        s(x) = (b - a) / max(a, b)

and s = 0 when a = b = 0. Two conventions exist for a:

* ``inclusive`` (the default) averages over all of S_c, x itself included when it belongs to
  S_c, so a singleton cluster has a = 0.
* ``textbook`` leaves x out: the sum over S_c divided by |S_c| - 1, and s = 0 when x is alone
  in S_c. Points outside S_c keep the plain mean. With no sampling this is the silhouette of
  Rousseeuw (1987) on squared distances.

Every w_j comes from the moments of S_j (see :mod:`kestrel.operators.clusters`), so a score
costs two passes over the points and no pairwise work, and it never moves a point to the
driver or through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.draws import uniform_draw
from kestrel.functions.vectors import as_matrix, dimension, distance_blocks
from kestrel.operators.clusters import (
    ClusterStat,
    collect_sizes,
    collect_stats,
    flag_sample,
)
from kestrel.session import persist_for_reuse

CONVENTIONS = ("inclusive", "textbook")


def _score(points: np.ndarray, cluster: np.ndarray, member: np.ndarray, stats: Sequence[ClusterStat], textbook: bool):
    """a, b, the silhouette and the cluster that gives b for each point; NaN where undefined."""
    ids = np.array([s.cluster for s in stats])
    sizes, variances = np.array([float(s.n) for s in stats]), np.array([s.variance for s in stats])
    own = np.minimum(np.searchsorted(ids, cluster), len(ids) - 1)
    a, b, other = np.zeros((3, len(points)))
    for rows, distances in distance_blocks(points, np.array([s.mean for s in stats])):
        distances += variances
        at = np.arange(len(distances)), own[rows]
        a[rows] = distances[at]
        distances[at] = np.inf
        b[rows] = distances.min(1)
        other[rows] = ids[distances.argmin(1)]
    alone = np.zeros(len(points), dtype=bool)
    if textbook:
        alone = member & (sizes[own] <= 1)
        a = np.where(member, a * sizes[own] / np.maximum(sizes[own] - 1, 1), a)
    largest = np.maximum(a, b)
    score = np.where(alone | (largest <= 0), 0.0, (b - a) / np.where(largest > 0, largest, 1.0))
    a[alone] = np.nan
    known = ids[own] == cluster
    return np.where(known, [a, b, score, other], np.nan)


def score_points(
    points: DataFrame,
    stats: Sequence[ClusterStat],
    convention: str = "inclusive",
    keep: Sequence[str] = ("point_id",),
    in_set: Column | None = None,
    group: str | None = None,
    name_other: bool = False,
) -> DataFrame:
    """Per point: the ``keep`` columns, ``cluster``, ``a``, ``b`` and ``silhouette``.

    With ``name_other``, also ``other``: the cluster that gives b (ties: the smallest id). Only points of clusters present in ``stats`` are scored. ``in_set`` says whether a point
    belongs to its own cluster's S_c, which matters for the textbook convention only. With
    ``group``, ``stats`` may hold the clusters of several clusterings; each point is scored
    against those of its own group.
    """
    if convention not in CONVENTIONS:
        raise ValueError(f"convention must be one of {CONVENTIONS}")
    groups: dict[int, list[ClusterStat]] = {}
    for s in sorted(stats, key=lambda s: s.cluster):
        groups.setdefault(s.group or 0, []).append(s)
    if not groups or min(map(len, groups.values())) < 2:
        raise ValueError("a silhouette needs at least two clusters")
    d, textbook = len(stats[0].mean), convention == "textbook"

    @F.arrow_udf("struct<a: double, b: double, silhouette: double, other: double>")
    def score(coords: pa.Array, cluster: pa.Array, member: pa.Array, of: pa.Array) -> pa.Array:
        x, labels, chosen = as_matrix(coords, d), cluster.to_numpy(), of.to_numpy()
        inside, found = member.to_numpy(zero_copy_only=False).astype(bool), np.full((4, len(x)), np.nan)
        for g in np.unique(chosen):
            rows = np.flatnonzero(chosen == g)
            if int(g) in groups:
                found[:, rows] = _score(x[rows], labels[rows], inside[rows], groups[int(g)], textbook)
        return pa.StructArray.from_arrays(
            [pa.array(column, from_pandas=True) for column in found], ["a", "b", "silhouette", "other"]
        )

    keep = [*keep, group] if group and group not in keep else list(keep)
    scored = points.select(
        *keep,
        "cluster",
        score.asNondeterministic()(
            "coords",
            "cluster",
            in_set if in_set is not None else F.lit(True),
            F.col(group).cast("int") if group else F.lit(0),
        ).alias("_score"),
    )
    other = [F.col("_score.other").cast("int").alias("other")] if name_other else []
    return scored.where("_score.silhouette is not null").select(
        *keep, "cluster", "_score.a", "_score.b", "_score.silhouette", *other
    )


def membership(stats: Sequence[ClusterStat], group: str | None = None) -> Column:
    """True for sampled points and for points of clusters that stand whole for themselves."""
    member = F.col("in_sample")
    for s in stats:
        if s.whole:
            own = F.col("cluster") == s.cluster
            member = member | ((F.col(group) == s.group) & own if group else own)
    return member


def point_silhouettes(
    points: DataFrame,
    convention: str = "inclusive",
    keep: Sequence[str] = ("point_id",),
) -> DataFrame:
    """Exact per-point silhouettes of the whole clustering."""
    stats = collect_stats(points, dimension(points), sampled=False)
    return score_points(points, stats, convention, keep)


def misplaced_points(points: DataFrame, keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """Points closer to another cluster than to their own: ``keep``, cluster, better_cluster, silhouette."""
    stats = collect_stats(points, dimension(points), sampled=False)
    scored = score_points(points, stats, keep=keep, name_other=True).where("silhouette < 0")
    return scored.select(*keep, "cluster", F.col("other").alias("better_cluster"), "silhouette")


def point_approx_silhouettes(
    points: DataFrame,
    t: float | None,
    seed: int | str = 42,
    convention: str = "inclusive",
    key: Column | None = None,
    keep: Sequence[str] = ("point_id",),
    sizes: dict[int, int] | None = None,
) -> DataFrame:
    """Per-point silhouettes of all points, each scored against the per-cluster sample.

    S_j is cluster j's sampled points, or the whole cluster if none was sampled. The sample
    flag is needed in the scoring pass only by the textbook convention; the inclusive score
    reads the points without drawing again.
    """
    flagged = flag_sample(points, t, seed, key, sizes)
    stats = collect_stats(flagged, dimension(points), sampled=t is not None)
    if convention == "inclusive" or t is None:
        return score_points(points, stats, convention, keep)
    return score_points(flagged, stats, convention, keep, membership(stats))


def approx_silhouette(
    points: DataFrame,
    t: float | None,
    seed: int | str = 42,
    convention: str = "inclusive",
    key: Column | None = None,
    sizes: dict[int, int] | None = None,
) -> DataFrame:
    """One row: ``silhouette``, the mean over all points of their approximate silhouette.

    It equals the exact silhouette once ``t`` reaches the largest cluster size; ``t=None``
    skips sampling.
    """
    scored = point_approx_silhouettes(points, t, seed, convention, key, keep=(), sizes=sizes)
    return scored.agg(F.avg("silhouette").alias("silhouette"))


def exact_silhouette(points: DataFrame, convention: str = "inclusive") -> DataFrame:
    """One row: ``silhouette``, the mean exact silhouette of all points."""
    return point_silhouettes(points, convention, keep=()).agg(F.avg("silhouette").alias("silhouette"))


def sample_silhouette(
    points: DataFrame,
    t: float,
    seed: int | str = 42,
    convention: str = "inclusive",
    key: Column | None = None,
    sizes: dict[int, int] | None = None,
) -> DataFrame:
    """One row: ``silhouette`` and ``sample_size``, the exact silhouette of the sample alone.

    Only sampled points are scored, against the sampled points of each cluster; clusters with
    nothing sampled take no part. It uses the same sample as :func:`approx_silhouette` for the
    same seed, and does not reweight clusters. The sample (about t points per cluster) is drawn
    once and persisted for its two passes, and the one-row result is computed right away.
    """
    sample = flag_sample(points, t, seed, key, sizes).where("in_sample")
    sample = sample.select("cluster", "coords").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = collect_stats(sample, dimension(points), sampled=False)
        row = score_points(sample, stats, convention, keep=()).agg(
            F.avg("silhouette").alias("silhouette"),
            F.count(F.lit(1)).alias("sample_size"),
        ).first()
    finally:
        sample.unpersist()
    return points.sparkSession.createDataFrame(
        [(row["silhouette"], row["sample_size"])], "silhouette double, sample_size bigint"
    )


def silhouette_by_cluster(points: DataFrame, convention: str = "inclusive") -> DataFrame:
    """Per cluster: ``size`` and ``silhouette``, the mean exact silhouette of its points."""
    scored = point_silhouettes(points, convention, keep=())
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("silhouette").alias("silhouette"),
    )


def silhouette_by_sample_size(
    points: DataFrame,
    ts: Sequence[float] = (10, 50, 200, 1000),
    seed: int | str = 42,
    convention: str = "inclusive",
    key: Column | None = None,
) -> DataFrame:
    """Per ``t``: ``sample_size``, ``approx_silhouette``, ``sample_silhouette`` and the exact score.

    All values of ``t`` are scored together: each point is drawn once and expanded to one row
    per ``t``, and sizes, moments and scores are grouped by (t, cluster), so the work takes a
    fixed number of passes however many values of ``t`` there are. The points are persisted
    for the passes and released at the end.
    """
    points = persist_for_reuse(points, points.columns)
    try:
        return _by_sample_size(points, list(ts), seed, convention, key)
    finally:
        points.unpersist()


def _by_sample_size(points: DataFrame, ts: list[float], seed, convention: str, key: Column | None) -> DataFrame:
    d = dimension(points)
    sizes = collect_sizes(points)
    exact = exact_silhouette(points, convention).first()["silhouette"]
    groups = {i: float(t) for i, t in enumerate(ts)}
    draw = uniform_draw(seed, key if key is not None else F.col("point_id"))
    long = points.select("coords", "cluster", draw.alias("_u"), F.explode(F.array(*[F.lit(i) for i in groups])).alias("_t"))
    grouped_sizes = {(i, c): n for i in groups for c, n in sizes.items()}
    flagged = flag_sample(long, groups, seed, sizes=grouped_sizes, group="_t")

    stats = collect_stats(flagged, d, sampled=True, group="_t")
    scored_on = long if convention == "inclusive" else flagged
    in_set = None if convention == "inclusive" else membership(stats, "_t")
    approx = _mean_by_group(score_points(scored_on, stats, convention, keep=(), in_set=in_set, group="_t"))

    sample = flagged.where("in_sample").select("coords", "cluster", "_t").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sample_stats = collect_stats(sample, d, sampled=False, group="_t")
        scored = score_points(sample, sample_stats, convention, keep=(), group="_t")
        within = {
            int(r["_t"]): (r["silhouette"], int(r["n"]))
            for r in scored.groupBy("_t").agg(F.avg("silhouette").alias("silhouette"), F.count(F.lit(1)).alias("n")).collect()
        }
    finally:
        sample.unpersist()
    rows = [(t, within[i][1], approx[i], within[i][0], exact) for i, t in groups.items()]
    schema = "t double, sample_size bigint, approx_silhouette double, sample_silhouette double, exact_silhouette double"
    return points.sparkSession.createDataFrame(rows, schema)


def _mean_by_group(scored: DataFrame) -> dict[int, float]:
    """Mean silhouette per value of the group column ``_t``."""
    return {int(r["_t"]): r["s"] for r in scored.groupBy("_t").agg(F.avg("silhouette").alias("s")).collect()}
