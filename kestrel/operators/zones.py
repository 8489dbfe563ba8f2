"""Divides an area into compact zones, and improves a given clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import dimension, nearest_center
from kestrel.operators.clusters import collect_sizes, collect_stats
from kestrel.operators.kmeans import Centers, label_points, lloyd, spread_centers
from kestrel.operators.silhouette import silhouette_by_cluster
from kestrel.session import persist_for_reuse


def zone_centers(points: DataFrame, zones: int, max_iter: int = 20, seed: int = 42, key: str = "point_id") -> Centers:
    """Centers of up to ``zones`` compact zones; persist ``points`` first.

    With no more different places than zones, each place is a center. Otherwise Lloyd's rounds start from
    centers drawn far apart.
    """
    places = points.select("coords").distinct().limit(zones + 1).collect()
    if len(places) <= zones:
        return sorted(tuple(r["coords"]) for r in places)
    return lloyd(points, [c.coords for c in spread_centers(points, [zones], seed, key)[zones]], max_iter)


def divide_into_zones(
    points: DataFrame, zones: int, max_iter: int = 20, seed: int = 42, key: str = "point_id"
) -> tuple[DataFrame, DataFrame]:
    """Put every point into the zone with the nearest center.

    Returns the zones with points (zone, center, n_points and ``spread``, the mean squared distance to the
    center) and the zone of every point (``key`` and zone).
    """
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        centers = zone_centers(cached, zones, max_iter, seed, key)
    finally:
        cached.unpersist()
    if not centers:
        raise ValueError("no points")
    found = points.select(key, nearest_center("coords", centers).alias("_near"))
    zoned = found.select(key, F.col("_near.cluster").alias("zone"), F.col("_near.distance").alias("_away"))
    table = points.sparkSession.createDataFrame([(i, list(c)) for i, c in enumerate(centers)], "zone int, center array<double>")
    sums = zoned.groupBy("zone").agg(F.count("*").alias("n_points"), F.avg("_away").alias("spread"))
    return table.join(sums, "zone"), zoned.drop("_away")


def refine_clusters(points: DataFrame, max_iter: int = 20, key: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """Move points to the cluster they fit better, by Lloyd's rounds from the means of the given clusters.

    Returns one row per old cluster (cluster, old_size, new_size, center, and old_silhouette and
    new_silhouette, the mean exact silhouette of its points in either clustering, null without points), and the
    new cluster of every point. It is an error if the points are in fewer than two clusters, before or after.
    """
    cached = persist_for_reuse(points, [key, "coords", "cluster"])
    try:
        stats = collect_stats(cached, dimension(cached), sampled=False)
        ids = [s.cluster for s in stats]
        centers = lloyd(cached, [s.mean for s in stats], max_iter)
        named = F.array(*map(F.lit, ids))
        moved = cached.select(key, "coords", F.get(named, label_points(cached, centers)).alias("cluster"))
        old, new = ({r["cluster"]: r for r in silhouette_by_cluster(each).collect()} for each in (cached, moved))
        sizes = collect_sizes(moved)
    finally:
        cached.unpersist()
    rows = [
        (c, old[c]["size"], sizes.get(c, 0), list(center), old[c]["silhouette"], new[c]["silhouette"] if c in new else None)
        for c, center in zip(ids, centers)
    ]
    schema = "cluster int, old_size bigint, new_size bigint, center array<double>, old_silhouette double, new_silhouette double"
    relabelled = points.select(key, F.get(named, label_points(points, centers)).alias("cluster"))
    return points.sparkSession.createDataFrame(rows, schema), relabelled
