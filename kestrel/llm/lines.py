"""Removal of lines that many documents of a corpus share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import ASCII_SPACE, carried, restored, text_digest


def line_key(line: Column) -> Column:
    """The line stripped of ASCII white space at both ends, with A-Z in lower case.

    ``lower`` also changes letters such as É, so it serves only lines that are all ASCII.
    """
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, upper, lower)
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop long lines found in ``min_docs`` documents or more, except in the largest ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``. A line counts by its ``line_key`` when that has at least
    ``min_chars`` code points. Returns every row and column of ``docs`` with the repeated lines
    taken out of ``text``, and with ``n_lines`` (before dropping) and ``n_dropped``; columns that
    already have these names are replaced.

    A null or empty text is one empty line and comes back empty. Rows that share a ``doc_id``
    count as one document. Rows without a ``doc_id`` count together as one document that sorts
    before all others. An empty table gives an empty result.

    Only 128-bit hashes of lines are shuffled to be counted. The text itself is shuffled once, to
    meet the positions of its dropped lines.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", text_digest(text).alias("of"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
    hashed = keyed.select(
        "doc_id", "of", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    common = (
        hashed.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        hashed.join(common, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), "of").agg(F.collect_set("pos").alias("dropped"))
    )
    # Splitting below the join keeps Spark from splitting again for every line that is looked up.
    whole = docs.select(carried(docs), text_digest(text).alias("digest"), F.split(text, "\n").alias("lines"))
    joined = whole.join(dropped, F.col("row")["doc_id"].eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped")), lambda i: F.get(F.col("lines"), i)
    )
    return joined.select(*restored(docs, {
        "text": F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }))
