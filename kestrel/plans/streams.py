"""Streaming jobs over a folder of tables, each table read as a stream of Parquet files.

Output and checkpoint live below the shared checkpoint folder, keyed by the input folder, so
running a job again resumes from its checkpoint: files already processed are skipped and the
published result stays the same.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_run_id, shared_dir
from kestrel.sinks import latest_run, publish, read_published
from kestrel.streaming import product_scores, word_counts
from kestrel.tables import read_table, stream_source, table_path


# Bumped whenever a job's checkpointed state changes shape, so old checkpoints are not reused.
STATE_VERSION = 5


def job_folder(spark: SparkSession, job: str, base: str) -> str:
    """The folder of ``job`` for input ``base``, below the shared folder."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kestrel/{job}/v{STATE_VERSION}/{digest}"


def generation_folder(spark: SparkSession, folder: str, base: str, table: str) -> str:
    """Where a stream over ``table`` keeps its output: below ``folder``, anew if files it has read were changed.

    A stream knows its files by name, so it would not notice that one was rewritten. One row per file
    passes through Spark's driver.
    """
    listed = read_table(spark, base, table).select(
        F.col("_metadata.file_path"), F.col("_metadata.file_size"),
        F.col("_metadata.file_modification_time").cast("double").cast("string"),
    )
    present = {tuple(r) for r in listed.distinct().collect()}
    schema = "file string, size bigint, modified string, generation string"
    last = latest_run(spark, f"{folder}/files")
    known = [] if last is None else read_published(spark, f"{folder}/files", "files", schema, last).collect()
    old = {tuple(r)[:3] for r in known}
    generation = known[0]["generation"] if known and old <= present else new_run_id()
    if old != present:
        files = spark.createDataFrame([(*f, generation) for f in sorted(present)], schema)
        publish(spark, f"{folder}/files", {"files": files})
    return f"{folder}/{generation}"


def streaming_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Run the word count stream over ``corpus_lines`` until caught up; the current counts."""
    folder = generation_folder(spark, job_folder(spark, "streaming_word_counts", base), base, "corpus_lines")
    query = word_counts.start_word_counts(
        spark, stream_source(table_path(base, "corpus_lines")), f"{folder}/table", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return word_counts.current_word_counts(spark, f"{folder}/table")


def streaming_product_scores(spark: SparkSession, base: str) -> DataFrame:
    """Run the product score stream over ``product_reviews`` until caught up; the scores."""
    folder = generation_folder(spark, job_folder(spark, "streaming_product_scores", base), base, "product_reviews")
    query = product_scores.start_product_scores(
        spark, stream_source(table_path(base, "product_reviews")), f"{folder}/table", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return product_scores.write_product_scores(spark, f"{folder}/table")
