"""Review scoring jobs over the ``product_reviews`` table of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import ratings
from kestrel.tables import read_table


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_reviews").select("review_id", "product_id", "user_id", "rating")


def user_mean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: the number of rated reviews and their mean rating."""
    return ratings.user_mean_ratings(_reviews(spark, base))


def normalize_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each rated review with its rating minus its reviewer's mean rating."""
    return ratings.normalize_ratings(_reviews(spark, base))


def max_normalized_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per product: the largest normalized rating among its reviews."""
    return ratings.max_normalized_ratings(_reviews(spark, base))


def salted_max_normalized_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The product scores taken in two rounds over 8 buckets per product."""
    return ratings.salted_max_normalized_ratings(_reviews(spark, base), buckets=8)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    """The 10 products with the largest score, ranked."""
    return ratings.top_products(_reviews(spark, base), 10)
