"""Jobs that turn raw line tables into typed tables, with bad lines set aside.

Each job parses and numbers the lines once and writes a single table partitioned by ``kind``:
``kind=typed`` holds one row per valid line, ``kind=quarantine`` one row per bad line with its
reason. Publishing is write-once (see :mod:`kestrel.sinks`), so rerunning the job, or running it
again after it stopped midway, leaves readers with exactly one copy of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sinks import publish, read_published
from kestrel.sources.points import numbered_point_lines
from kestrel.sources.reviews import numbered_review_lines

REVIEW_LINES_SCHEMA = (
    "file_name string, line_no bigint, product_id string, user_id string, rating double, "
    "ts bigint, line string, reason string, kind string"
)
POINT_LINES_SCHEMA = "file_name string, line_no bigint, coords array<double>, line string, reason string, kind string"
LABELLED_LINES_SCHEMA = f"cluster int, {POINT_LINES_SCHEMA}"


def _kind() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))


def load_review_lines(spark: SparkSession, lines: DataFrame, target: str) -> str:
    """Parse review lines, write typed rows and quarantined lines below ``target``; the run id."""
    numbered = numbered_review_lines(lines)
    out = numbered.select(
        "file_name", "line_no", "product_id", "user_id", "rating", "ts",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", _kind().alias("kind"),
    )
    return publish(spark, target, {"lines": out}, partition_by={"lines": ["kind"]})


def load_point_lines(
    spark: SparkSession, lines: DataFrame, target: str, partitions: int | None = None, labelled: bool = False
) -> str:
    """Parse point lines and write points and quarantined lines below ``target``; the run id.

    ``partitions`` spreads the typed points evenly over that many files (by a hash of the line
    key), so later jobs that reuse them, such as a k sweep, start from even partitions.
    """
    numbered = numbered_point_lines(lines, labelled)
    out = numbered.select(
        "file_name", "line_no",
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ("coords", "cluster")[: 1 + labelled]],
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason", _kind().alias("kind"),
    )
    if partitions:
        out = out.repartition(partitions, "file_name", "line_no")
    return publish(spark, target, {"lines": out}, partition_by={"lines": ["kind"]})


def typed_reviews(spark: SparkSession, target: str, run: str | None = None) -> DataFrame:
    """The typed reviews of the newest published load below ``target``."""
    rows = read_published(spark, target, "lines", REVIEW_LINES_SCHEMA, run)
    return rows.where(F.col("kind") == "typed").select(
        "file_name", "line_no", "product_id", "user_id", "rating", "ts"
    )


def quarantined_lines(spark: SparkSession, target: str, schema: str = REVIEW_LINES_SCHEMA, run: str | None = None) -> DataFrame:
    """The quarantined lines of the newest published load below ``target``."""
    rows = read_published(spark, target, "lines", schema, run)
    return rows.where(F.col("kind") == "quarantine").select("file_name", "line_no", "line", "reason")


def typed_points(spark: SparkSession, target: str, run: str | None = None, labelled: bool = False) -> DataFrame:
    """The typed points of the newest published load below ``target``."""
    rows = read_published(spark, target, "lines", LABELLED_LINES_SCHEMA if labelled else POINT_LINES_SCHEMA, run)
    return rows.where(F.col("kind") == "typed").select("file_name", "line_no", "coords", *["cluster"][: int(labelled)])
