"""Product scores maintained while reviews arrive as a stream of files.

A new review changes its reviewer's mean, and with it the normalized rating of every earlier review by that
reviewer, so scores cannot be updated from the new rows alone. The job keeps what they follow from:

* per product and reviewer: the reviewer's highest rating of the product;
* per reviewer: the sum and number of their ratings.

Each micro-batch writes only the products and reviewers in it (see :mod:`kestrel.streaming.deltas`). A product's
score is the largest ``highest rating - reviewer's mean``, taken when scores are asked for. Reviewers with very
many products are spread over several join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.ratings import HOT_USER_ROWS, hot_users, rated_reviews
from kestrel.operators.salting import salted_join
from kestrel.session import shared_dir
from kestrel.sinks import publish, read_published
from kestrel.streaming.deltas import FAN_IN, DeltaTable, commit_batch, read_current

REVIEW_SCHEMA = (
    "review_id bigint, product_id string, user_id string, rating double, ts bigint, loaded_at timestamp"
)
SCORES_SCHEMA = "product_id string, max_norm_rating double"


def _best(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_id", "user_id").agg(F.max("best").alias("best"))


def _sums(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


TABLES = {
    "pairs": DeltaTable("product_id string, user_id string, best double", _best),
    "users": DeltaTable("user_id string, total double, n bigint", _sums),
}


def fold_batch(spark: SparkSession, reviews: DataFrame, batch_id: int, target: str, fan_in: int = FAN_IN) -> None:
    """Add one batch of reviews to the state below ``target``."""
    rated = rated_reviews(reviews)
    changes = {
        "pairs": _best(rated.withColumnRenamed("rating", "best")),
        "users": _sums(rated.select("user_id", F.col("rating").alias("total"), F.lit(1).cast("bigint").alias("n"))),
    }
    commit_batch(spark, target, batch_id, TABLES, changes, fan_in)


def start_product_scores(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    fan_in: int = FAN_IN,
) -> StreamingQuery:
    """Maintain product scores from the Parquet review files arriving at ``source``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).select("product_id", "user_id", "rating").writeStream.foreachBatch(
        lambda batch, batch_id: fold_batch(batch.sparkSession, batch, batch_id, target, fan_in)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_product_scores(spark: SparkSession, target: str) -> DataFrame:
    """The scores of all reviews so far: ``product_id``, ``max_norm_rating``."""
    state = read_current(spark, target, TABLES)
    shared_dir(spark)
    users = state["users"].checkpoint()
    joined = salted_join(state["pairs"], users, "user_id", hot_users(users, HOT_USER_ROWS, count="n"))
    return joined.groupBy("product_id").agg(F.max(F.col("best") - F.col("total") / F.col("n")).alias("max_norm_rating"))


def write_product_scores(spark: SparkSession, target: str) -> DataFrame:
    """Write the current scores to a table of their own, and read it back."""
    run = publish(spark, f"{target}/scores", {"scores": current_product_scores(spark, target)})
    return read_published(spark, f"{target}/scores", "scores", SCORES_SCHEMA, run)
