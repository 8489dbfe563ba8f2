"""Jobs that group points and deliver the group of every one: pickup zones, household load profiles.

Each job publishes its full results (the group of every point, the scores of every k, bad lines with a
reason) below the shared folder, and returns the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import distance_to_own
from kestrel.operators import kmeans, silhouette, zones
from kestrel.operators.clusters import cluster_moments
from kestrel.plans.clustering import M, ROUNDS, SEED, SWEEP_COUNT, SWEEP_START
from kestrel.plans.streams import job_folder
from kestrel.session import persist_for_reuse
from kestrel.sinks import publish, read_published
from kestrel.sources.points import classify_point_lines, without_valid_text
from kestrel.tables import read_table

ZONES = 1000


def spread_start_centers(spark: SparkSession, base: str) -> DataFrame:
    """Well spread start centers for k-means, for k = 2 to 11, the same on every run."""
    points = read_table(spark, base, "scatter_points").select("point_id", "coords")
    cached = persist_for_reuse(points, ["point_id", "coords"])
    try:
        found = kmeans.spread_centers(cached, range(SWEEP_START, SWEEP_START + SWEEP_COUNT), SEED)
    finally:
        cached.unpersist()
    rows = [(k, j, center.key) for k, centers in found.items() for j, center in enumerate(centers)]
    return spark.createDataFrame(rows, "k int, cluster int, point_id bigint")


def pickup_zones(spark: SparkSession, base: str) -> DataFrame:
    """Up to 1,000 compact zones of the pickup area, with their pickups and spread."""
    summary, zoned = zones.divide_into_zones(read_table(spark, base, "pickup_points"), ZONES, ROUNDS, SEED)
    publish(spark, job_folder(spark, "pickup_zones", base), {"pickups": zoned})
    return summary.select("zone", "center", F.col("n_points").alias("n_pickups"), "spread")


def refined_pickup_clusters(spark: SparkSession, base: str) -> DataFrame:
    """What moving pickups to the cluster they fit better changes, per cluster."""
    summary, moved = zones.refine_clusters(read_table(spark, base, "pickup_points"), ROUNDS)
    publish(spark, job_folder(spark, "refined_pickup_clusters", base), {"pickups": moved})
    return summary


def household_load_groups(spark: SparkSession, base: str) -> DataFrame:
    """The groups of households in the raw load profiles: size, typical day and most typical profile."""
    target = job_folder(spark, "household_load_groups", base)
    lines = read_table(spark, base, "profile_lines").select("line_id", "file_name", "line")
    parsed = without_valid_text(classify_point_lines(lines, labelled=False))
    run = publish(spark, target, {"lines": parsed.select("line_id", "file_name", "line", "reason", "coords")})
    schema = "line_id bigint, file_name string, line string, reason string, coords array<double>"
    points = read_published(spark, target, "lines", schema, run).where("reason is null")
    return load_groups(points.select("line_id", "coords"), f"{target}/groups")


def load_groups(points: DataFrame, target: str, key: str = "line_id") -> DataFrame:
    """Group ``points`` with the k from 2 to 11 that scores best, starting from spread centers.

    Publishes the scores of every k and the group of every point below ``target``. Returns one row per group with
    points: k, cluster, n_profiles, typical_day (its mean), example_line_id (the point nearest to the mean;
    ties: the smallest key) and silhouette, the mean sampled score of its points.
    """
    cached = persist_for_reuse(points, [key, "coords"])
    try:
        sweep = kmeans.sweep_clusterings(cached, SWEEP_START, SWEEP_COUNT, ROUNDS, M, SEED, init="spread", key=key)
        if sweep.best_k is None:
            raise ValueError("no number of groups has a silhouette: all profiles coincide")
        k = sweep.best_k
        grouped = kmeans.assign_clusters(cached, sweep.fits[k], keep=(key, "coords"))
        publish(points.sparkSession, target, {"scores": sweep.table(points.sparkSession), "profiles": grouped.select(key, "cluster")})
        scored = silhouette.point_approx_silhouettes(grouped, M / k, SEED, key=F.col(key), keep=())
        scores = {r["cluster"]: r["s"] for r in scored.groupBy("cluster").agg(F.avg("silhouette").alias("s")).collect()}
        means = {r["cluster"]: r for r in cluster_moments(grouped).collect()}
        away: Column = distance_to_own("coords", "cluster", {c: r["mean"] for c, r in means.items()})
        nearest = grouped.groupBy("cluster").agg(F.min(F.struct(away.alias("away"), F.col(key).alias("key"))).alias("nearest"))
        examples = {r["cluster"]: r["nearest"]["key"] for r in nearest.collect()}
    finally:
        cached.unpersist()
    rows = [(k, c, r["n"], r["mean"], examples[c], scores[c]) for c, r in sorted(means.items())]
    schema = "k int, cluster int, n_profiles bigint, typical_day array<double>, example_line_id bigint, silhouette double"
    return points.sparkSession.createDataFrame(rows, schema)
