"""Exactly-once ingestion of raw review files arriving in a folder.

A file that arrives is split over tasks like any text file. Its lines are numbered within the micro-batch, which
holds whole files, and parsed with the rules of :mod:`kestrel.sources.reviews`. Valid and bad lines go to one
table, each batch exactly once, even when the job is stopped and restarted; the small files of many
batches are merged now and then (see :mod:`kestrel.streaming.deltas`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.points import number_split_lines, relative_name, without_valid_text
from kestrel.sources.reviews import REVIEW_COLUMNS, classify_review_lines
from kestrel.streaming.deltas import DeltaTable, commit_batch, read_current

INGEST_SCHEMA = (
    "file_name string, line_no bigint, product_id string, user_id string, rating double, ts bigint, "
    "line string, reason string"
)
TABLES = {"lines": DeltaTable(INGEST_SCHEMA, lambda lines: lines)}


def start_review_ingest(
    spark: SparkSession,
    incoming: str,
    pattern: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest review files matching ``incoming/pattern``, plain or compressed, into ``target``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(f"{incoming.rstrip('/')}/{pattern}", lineSep="\n").select(
        relative_name(incoming).alias("file_name"), F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("_src")
    )
    return ingest_lines(lines, target, checkpoint, available_now, number_split_lines)


def ingest_lines(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    number: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Ingest a stream of review lines (file_name, line_no, line); ``number`` adds the line numbers if they are missing."""
    names = [field.split()[0] for field in INGEST_SCHEMA.split(", ")]

    def parse(batch: DataFrame, batch_id: int) -> None:
        parsed = without_valid_text(classify_review_lines(number(batch))).select(*names)
        commit_batch(batch.sparkSession, target, batch_id, TABLES, {"lines": parsed})

    writer = lines.writeStream.foreachBatch(parse).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows ingested so far."""
    return read_current(spark, target, TABLES)["lines"].where("reason is null").select(*REVIEW_COLUMNS)


def ingest_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The bad lines set aside so far, with their reasons."""
    return read_current(spark, target, TABLES)["lines"].where("reason is not null").select("file_name", "line_no", "line", "reason")
