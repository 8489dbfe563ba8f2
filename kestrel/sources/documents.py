"""Documents stored as text files, one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.points import read_text_lines


def read_documents(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One document per line of the text files below ``root``: doc_id, file_name, line_no, text.

    ``doc_id`` is ``file_name:line_no``, unique and stable across runs. Blank lines are empty
    documents and count like any other; a final line break does not start another document.
    Files may be plain or compressed.
    """
    lines = read_text_lines(spark, root, pattern)
    return lines.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("doc_id"),
        "file_name",
        "line_no",
        F.col("line").alias("text"),
    )
