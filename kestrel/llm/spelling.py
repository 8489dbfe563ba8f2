"""Groups spelling variants: words that differ by one code point, led by the most frequent spelling.

Near words are found with an index of variable-length grams. A gram is read from every place of a
word, between a start and an end mark: two code points, and one more as long as the gram read so far is
frequent. The dictionary of frequent grams is pruned to those that make up more than a thousandth of
all grams, so it has fewer than a thousand entries of each length, however large the vocabulary is.

One edit affects only the grams that read over its place. Two near words therefore share all grams that
end before it and all that start after it. Merging the lists of all these grams is one join: the grams
before the edit spell out the beginning of the word up to the last one's end, those after it the rest,
and both together are the key. All words under a key differ in the few code points left open, so a list is
bounded by the alphabet, not by the vocabulary. Candidates are then verified in full.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_, eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import checkpointed

#: Lengths of grams.
SHORTEST, LONGEST = 2, 4
#: A gram is frequent if it makes up more than this share of all grams of its length.
FREQUENT = 1 / 1000
#: Marks before and after a word; words can't hold them.
START, END = "\x02", "\x03"
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000

# Base and modulus of the running digests.
_BASE, _PRIME = 1_000_003, 2**61 - 1

_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, drop_one_in: int | None = None) -> DataFrame:
    """Per word of ``docs`` (doc_id, text): ``word`` and ``n``, its occurrences.

    Words are runs of letters from A to Z and from À to ÿ; only A to Z are lower-cased. Null texts have none. With
    ``drop_one_in``, that share of the (document, word) pairs loses one code point, drawn by the CRC-32 of
    ``doc_id:word``, which plants misspellings at a known rate; rows without a doc_id lose none.
    """

    def spelled(doc_id: int | None, text: str) -> Iterator[tuple[str, int]]:
        lowered: Counter[str] = Counter()
        for run, n in Counter(_RUNS.findall(text)).items():
            lowered[run.lower() if run.isascii() else run.translate(_LOWER)] += n
        if not drop_one_in or doc_id is None:
            yield from lowered.items()
            return
        begun = zlib.crc32(f"{doc_id}:".encode())
        for word, n in lowered.items():
            draw = zlib.crc32(word.encode(), begun)
            at = draw % len(word)
            yield (word if draw % drop_one_in else word[:at] + word[at + 1:]), n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for word, n in spelled(doc_id.as_py(), text.as_py()):
                    counts[word] += n
                if len(counts) > COUNTED_AT_ONCE:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    def as_batch(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counted = docs.where("text is not null").select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams that are read on beyond their end: fewer than 1 / FREQUENT of each length."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    lengths = F.array(*[F.lit(q) for q in range(SHORTEST, LONGEST)])
    placed = words.select(marked.alias("w"), F.explode(lengths).alias("q")).where(F.length("w") >= F.col("q"))
    starts = F.sequence(F.lit(1), F.length("w") - F.col("q") + 1)
    grams = placed.select("q", F.explode(F.transform(starts, lambda p: F.substr("w", p, F.col("q")))).alias("gram"))
    counts = grams.groupBy("q", "gram").agg(F.count("*").alias("n"))
    totals = {r["q"]: r["n"] for r in counts.groupBy("q").agg(F.sum("n").alias("n")).collect()}
    least = F.coalesce(*[F.when(F.col("q") == q, n * FREQUENT) for q, n in totals.items()], F.lit(0.0))
    return {r["gram"] for r in counts.where(F.col("n") > least).select("gram").collect()}


def untouched(word: str, frequent: set[str]) -> tuple[list[int], list[int], list[int]]:
    """The grams that each single edit of ``word`` leaves alone, merged into one key per place of the edit.

    Beside the keys stand the places, and the code points that the edit takes: one (replaced or left out) or none (one
    put in before it). A key is a
    digest of the place and of the parts that the grams spell out, taken from running digests of the word, so a
    word of any length takes time and memory in proportion to it. Digests that agree by chance are sorted out later.
    """
    marked = START + word + END
    size, before, after = len(marked), [0], [0]
    for code in map(ord, marked):
        before.append((before[-1] * _BASE + code) % _PRIME)
    for code in map(ord, reversed(marked)):
        after.append((after[-1] * _BASE + code) % _PRIME)
    ends = []
    for start in range(size - 1):
        end = start + SHORTEST
        while end < size and end - start < LONGEST and marked[start:end] in frequent:
            end += 1
        ends.append(end)
    keys, places, taken, known, upto = [], [], [], 0, 0
    for place in range(1, size):
        while known < len(ends) and ends[known] <= place:
            upto = max(upto, ends[known])
            known += 1
        for takes in (0, 1) if place < size - 1 else (0,):
            keys.append(hash((place, upto, before[upto], after[size - place - takes])))
            places.append(place)
            taken.append(takes)
    return keys, places, taken


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one code point put in, left out or replaced.

    Columns word, n, near and near_n, one row per pair and direction. Words must be distinct.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2_000) for i in range(0, len(batch), 2_000)):
                listed = [untouched(word, frequent) for word in part.column(0).to_pylist()]
                own = pa.array([i for i, (keys, _, _) in enumerate(listed) for _ in keys], pa.int32())
                grams, places, taken = ([x for columns in listed for x in columns[i]] for i in range(3))
                columns = [pa.array(grams, pa.int64()), pa.array(places, pa.int32()), pa.array(taken, pa.int32())]
                columns += [part.column(0).take(own), part.column(1).take(own)]
                yield pa.RecordBatch.from_arrays(columns, ["grams", "place", "takes", "word", "n"])

    lists = words.select("word", "n").mapInArrow(index, "grams bigint, place int, takes int, word string, n bigint")
    a, b = lists.alias("a"), lists.alias("b")
    merged = a.join(b, (F.col("a.grams") == F.col("b.grams")) & (F.col("a.word") < F.col("b.word")))

    def around(side: str) -> list[Column]:
        word, place = F.col(f"{side}.word"), F.col(f"{side}.place")
        return [place, word.substr(F.lit(1), place - 1), word.substr(place + F.col(f"{side}.takes"), F.length(word))]

    # The parts before and after the edit must agree in full, so the words differ by this edit alone.
    verified = (F.col("a.takes") + F.col("b.takes") > 0) & reduce(and_, map(eq, around("a"), around("b")))
    pairs = merged.where(verified).select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Lead each word to its usual spelling: word, n, n_near, form, form_n, root.

    ``form`` is the most frequent near word (ties: the first in code point order) if it occurs at least
    ``ratio`` times as often, which must exceed 1; null else. ``root`` is the word reached by following forms, the
    word itself without one. ``words`` has one row per word, with columns word and n; null words are left out.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    words = checkpointed(words.where("word is not null").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen: Column = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.less")).alias("form_n"),
    )
    found = checkpointed(found)
    return found.join(roots(found.where("form is not null").select("word", "form")), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to their ends: word and root. Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ahead = checkpointed(steps.join(further, "root", "left"))
        steps = ahead.select("word", F.coalesce("beyond", "root").alias("root"))
        if ahead.where("beyond is not null").isEmpty():
            return steps
