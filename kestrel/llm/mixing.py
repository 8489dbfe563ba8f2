"""Mixing the sources of a corpus to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot t looks up the fractional part of
t times the golden ratio in the cumulative shares of the sources, so every stretch of the mix
holds each source in about its share. The r-th slot of a source takes the r-th block of that
source's shuffled documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.common import carried, checkpointed, restored, text_digest

GOLDEN = (math.sqrt(5) - 1) / 2
#: Slots ranked in one task, and documents whose positions are summed in one task, on average.
SLOTS_PER_GROUP = 1 << 16
DOCS_PER_GROUP = 1 << 12


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, cap: float = 2.0) -> list[float]:
    """Share ``total`` by weight, no source above ``cap`` times its size.

    What a source cannot take goes to the others by weight, until none is above its cap. A total
    beyond what all sources can take leaves every source at its cap.
    """
    targets, rest = [0.0] * len(sizes), set(range(len(sizes)))
    while rest:
        level = max(0.0, total - sum(targets)) / sum(weights[i] for i in rest)
        full = {i for i in rest if level * weights[i] >= cap * sizes[i]}
        for i in full or rest:
            targets[i] = float(cap * sizes[i] if full else level * weights[i])
        rest = rest - full if full else set()
    return targets


def repeating_weights(n: int, weights: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """The weights dealt to ``n`` sources in turn."""
    return [weights[i % len(weights)] for i in range(n)]


def _schedule(spark, targets: list[int], block: int) -> DataFrame:
    """The slots of the mix: slot, src (index of the source) and rank (of the slot in its source)."""
    needed = [math.ceil(t / block) for t in targets]
    total = sum(needed)
    bounds = np.cumsum(needed) / max(total, 1)

    @F.arrow_udf("int")
    def source_at(points: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, points.to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.minimum(found, len(bounds) - 1), pa.int32())

    # The slot number is split in two, which keeps the fraction exact for very long schedules.
    high, low = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    point = (high * math.fmod(GOLDEN * (1 << 20), 1) + low * GOLDEN) % 1
    slots = spark.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    slots = checkpointed(slots.select("slot", source_at("point").alias("src")))
    slots = slots.withColumn("part", F.floor(F.col("slot") / SLOTS_PER_GROUP))
    counts = slots.groupBy("src", "part").count()
    before = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("src", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("src", "part").orderBy("slot")
    ranked = slots.withColumn("n", F.row_number().over(within) - 1).join(offsets, ["src", "part"])
    ranked = ranked.select("slot", "src", (F.col("n") + F.col("offset")).alias("rank"))
    # The sequence gives each source its share only to within a few slots: extra ones are dropped
    # and missing ones follow at the end.
    wanted = spark.createDataFrame([(i, n) for i, n in enumerate(needed)], "src int, needed long")
    got = counts.groupBy("src").agg(F.sum("count").alias("got"))
    short = wanted.join(got, "src", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("needed > got")
    missing = short.select("src", F.explode(F.sequence("got", F.col("needed") - 1)).alias("rank"))
    missing = missing.select((F.lit(total) + F.col("rank")).alias("slot"), "src", "rank")
    return ranked.join(F.broadcast(wanted), "src").where("rank < needed").drop("needed").unionByName(missing)


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 2,
    block_words: int = 1024,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``share`` times all words of ``docs`` (doc_id, text, source).

    Sources in code point order, null last, are dealt ``weights`` in turn. No source is used more
    than ``max_repeats`` times over.

    Returns two tables. The first has one row per row of ``docs``: doc_id, digest (of the text),
    source, size (words), source_size, target (words the mix should take from the source),
    taken (words it takes from the document, repeats counted) and first_slot (where the schedule
    first reads the document, null if it never does). The second is the mix: slot, src,
    doc_id, digest and the word range ``start`` to ``end`` of that document read in that slot.

    Texts that are null or have no words have size 0 and are never taken. Reruns give the same
    mix. One row per source, not per document, passes through Spark's driver, like the weights.
    """
    spark = docs.sparkSession
    sized = checkpointed(docs.select(
        "doc_id", text_digest(F.coalesce("text", F.lit(""))).alias("digest"), "source", word_count(F.col("text")).alias("size")
    ))
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["words"] for r in totals]
    targets = capped_targets(sizes, repeating_weights(len(sizes), weights), share * sum(sizes), max_repeats)
    whole = [round(t) for t in targets]
    sources = F.broadcast(spark.createDataFrame(
        [(i, r["source"], r["words"], t, w) for i, (r, t, w) in enumerate(zip(totals, targets, whole))],
        "src int, source string, source_size long, target double, words long",
    ))
    named = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # Each document's position in its source's shuffled order, summed first over groups of
    # documents with neighbouring shuffle keys and then within each group.
    groups = 1 << max(0, math.ceil(math.log2(max(1, sum(r["docs"] for r in totals)) / DOCS_PER_GROUP)))
    drawn = named.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "digest"))
    drawn = drawn.withColumn("part", F.shiftrightunsigned("draw", 40) % groups)
    sums = drawn.groupBy("src", "part").agg(F.sum("size").alias("words_in"))
    before = Window.partitionBy("src").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("src", "part", F.coalesce(F.sum("words_in").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("src", "part").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["src", "part"])
    placed = checkpointed(placed.withColumn("at", F.col("at") + F.col("offset")).drop("part", "draw", "offset"))

    # The document stands at ``at`` in every repeat of its source; cut it where blocks begin.
    again = placed.where("size > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    begins = again.withColumn("from", F.col("at") + F.col("repeat") * F.col("source_size")).where("from < words")
    begins = begins.withColumn("to", F.least(F.col("from") + F.col("size"), "words"))
    first, last = F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words)
    pieces = begins.withColumn("rank", F.explode(F.sequence(first, last)))
    pieces = pieces.withColumns({
        "start": F.greatest("from", F.col("rank") * block_words) - F.col("from"),
        "end": F.least("to", (F.col("rank") + 1) * block_words) - F.col("from"),
    })
    mix = _schedule(spark, whole, block_words).join(
        pieces.select("src", "rank", "doc_id", "digest", "at", "start", "end"), ["src", "rank"]
    )
    used = mix.groupBy("src", "at").agg(
        F.sum(F.col("end") - F.col("start")).alias("taken"), F.min("slot").alias("slot")
    )
    # Documents without words share their position with the next one, so only sized ones match.
    taken = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    plan = placed.join(used, ["src", "at"], "left").select(
        "doc_id", "digest", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("slot")).alias("first_slot"),
    )
    return plan, mix.select("slot", "src", "doc_id", "digest", "start", "end")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` takes it, rounded to whole texts.

    Returns the columns of ``docs``; a document taken twice is two equal rows. Documents without
    words are left out.
    """
    plan, _ = mix_sources(docs, **options)
    copies = plan.where("size > 0").groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of")).agg(
        F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies")
    ).where("copies > 0")
    digest = text_digest(F.coalesce("text", F.lit("")))
    rows = docs.select(carried(docs), "text", digest.alias("digest")).join(
        copies, F.col("row")["doc_id"].eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    )
    repeated = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*restored(docs, {"text": F.col("text")}))
