"""Running word counts over documents that arrive as a stream of files.

Each micro-batch counts its own words and writes these counts alone (see :mod:`kestrel.streaming.deltas`);
readers add them up. A stopped job resumes from its checkpoint and never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.words import words
from kestrel.streaming.deltas import FAN_IN, DeltaTable, commit_batch, read_current

DOCUMENT_SCHEMA = "doc_id bigint, text string"
TABLES = {"counts": DeltaTable("word string, n bigint", lambda counts: counts.groupBy("word").agg(F.sum("n").alias("n")))}


def start_word_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    fan_in: int = FAN_IN,
) -> StreamingQuery:
    """Count words of the Parquet document files arriving at ``source`` into ``target``.

    ``available_now`` processes what has arrived and stops; otherwise the job keeps running.
    """
    reader = spark.readStream.schema(DOCUMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = words(batch).groupBy("word").agg(F.count("*").alias("n"))
        commit_batch(batch.sparkSession, target, batch_id, TABLES, {"counts": counts}, fan_in)

    writer = reader.parquet(source).select("doc_id", "text").writeStream.foreachBatch(count)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts of all documents so far: ``word``, ``n``."""
    return read_current(spark, target, TABLES)["counts"]
