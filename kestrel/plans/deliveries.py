"""Review files that are delivered again and again, added to the review history once.

Deliveries are kept beside the history, which is never rewritten. A file is known by its name and content: the
same file delivered again adds nothing, and a corrected one takes the place of its earlier version. Bad lines
are kept with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ratings
from kestrel.plans.streams import generation_folder, job_folder
from kestrel.sinks import last_of
from kestrel.sources.reviews import classify_review_lines
from kestrel.streaming.deltas import DeltaTable, commit_batch, live_parts, read_current
from kestrel.tables import read_table

LINES = "file_name string, version bigint, product_id string, user_id string, rating double, ts bigint, line string, reason string"
FILES = "file_name string, version bigint, n_lines bigint, digest decimal(38,0)"


def _newest(files: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("version", "n_lines", "digest"), "version").alias("_newest")
    return files.groupBy("file_name").agg(newest).select("file_name", "_newest.*")


TABLES = {"lines": DeltaTable(LINES, lambda lines: lines), "files": DeltaTable(FILES, _newest)}


def deliver_reviews(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Add the files in ``lines`` (file_name, line) that are new or changed to the deliveries below ``target``."""
    last, _ = last_of(lambda number: live_parts(spark, target, number) or None)
    content = F.sum(F.xxhash64("line").cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest")
    arrived = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"), content)
    known = read_current(spark, target, TABLES)["files"]
    fresh = arrived.join(known, ["file_name", "n_lines", "digest"], "left_anti").withColumn("version", F.lit(last + 1).cast("bigint"))
    fresh = fresh.select("file_name", "version", "n_lines", "digest").checkpoint()
    if fresh.isEmpty():
        return
    parsed = classify_review_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    added = parsed.join(fresh.select("file_name", "version"), "file_name")
    names = [field.split()[0] for field in LINES.split(", ")]
    commit_batch(spark, target, last + 1, TABLES, {"lines": added.select(*names), "files": fresh})


def delivered_lines(spark: SparkSession, target: str) -> DataFrame:
    """The lines of every delivered file's newest version: reviews, and bad lines with a ``reason``."""
    current = read_current(spark, target, TABLES)
    return current["lines"].join(current["files"].select("file_name", "version"), ["file_name", "version"])


def top_products_after_delivery(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best products after adding the delivered review files, with their earlier ranks and scores."""
    target = generation_folder(spark, job_folder(spark, "review_deliveries", base), base, "review_feed")
    deliver_reviews(spark, read_table(spark, base, "review_feed").select("file_name", "line"), target)
    added = delivered_lines(spark, target).where("reason is null")
    return ratings.top_product_changes(ratings.compared_scores(read_table(spark, base, "product_reviews"), added))
