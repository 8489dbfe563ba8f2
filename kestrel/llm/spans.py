"""Removal of passages that an earlier document of the corpus already holds.

A suffix automaton of reference text tells, for every word of a document that streams through it,
how long a run of words ending there also occurs in the reference. Here every document is
reference for all later ones, so one automaton of everything could neither be built nor sent to
all tasks. Instead the reference is sharded by content. Each window of words is filed under its
smallest hashed n-gram, its anchor. Equal windows have equal anchors, so the automaton of an
anchor's own passages finds every match of the windows filed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.llm.common import carried, checkpointed, restored, text_digest

#: Words in the n-gram that files a window; a power of two.
GRAM = 8
#: Windows kept together in one passage, and different passages of an anchor in one automaton.
#: Neither changes what is found.
PASSAGE, SHARD = 64, 2048


class SuffixAutomaton:
    """All runs of words that occur in the texts added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, after: int, word: int) -> int:
        """The state for runs of ``word`` after ``state`` alone, cut from the longer ones of ``after``."""
        if self.length[after] == self.length[state] + 1:
            return after
        clone = self._state(self.length[state] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = clone
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, known, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, self.next[state][word], word)
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that was added before."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def passages(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of a text into runs with one anchor: anchor, first window and windows of each."""
    none = np.zeros(0, dtype=np.int64)
    if len(words) < window:
        return none, none, none
    grams, size = words, 1
    while size < GRAM:
        grams, size = grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + (grams[size:] ^ grams[size:] >> np.uint64(29)), size * 2
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    anchors = _smallest(grams, window - GRAM + 1)
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    ends = np.concatenate((starts[1:], [len(anchors)]))
    if (ends - starts).max() > PASSAGE:
        starts = np.concatenate([np.arange(i, j, PASSAGE) for i, j in zip(starts, ends)])
        ends = np.concatenate((starts[1:], [len(anchors)]))
    return anchors[starts].view(np.int64), starts, ends - starts


def _file_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, of, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = word_hashes(text.as_py())
            anchors, starts, counts = passages(words, window)
            if not len(starts):
                continue
            raw, tail = memoryview(words.tobytes()), window - 1
            content = [
                xxhash.xxh3_64_intdigest(raw[8 * i : 8 * (i + n + tail)]) for i, n in zip(starts.tolist(), counts.tolist())
            ]
            yield pa.RecordBatch.from_arrays([
                pa.array([doc] * len(starts), batch.schema.field(0).type), pa.array(np.full(len(starts), of)), pa.array(anchors), pa.array(np.array(content, dtype=np.uint64).view(np.int64)),
                pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)),
            ], ["doc_id", "of", "anchor", "content", "start", "windows"])


def _read_words(window: int, each_window: bool, id_type: pa.DataType):
    """The words of wanted passages, or a row with a hash for each of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.filter(batch.column("wanted").is_valid()).to_pylist():
                words, out = word_hashes(row["text"]), []
                for p in row["wanted"]:
                    for start in range(p["start"], p["start"] + p["windows"]) if each_window else [p["start"]]:
                        n = 1 if each_window else p["windows"]
                        own = words[start : start + n + window - 1].tobytes()
                        key = p["anchor"]
                        if each_window:
                            key, own = int.from_bytes(xxhash.xxh3_64_digest(own), "big", signed=True), b""
                        out.append((row["row"]["doc_id"], row["of"], key, start, own))
                kinds = (id_type, pa.int64(), pa.int64(), pa.int32(), pa.binary())
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "of", "anchor", "start", "words"]
                )

    return run


def _stream_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stream each anchor's passages, sorted by document, through the automaton of earlier documents."""
    anchor = doc = automaton = None
    waiting: list[list[int]] = []
    for batch in batches:
        out = []
        docs, of, anchors, starts = (batch.column(i).to_pylist() for i in range(4))
        for d, o, a, start, raw in zip(docs, of, anchors, starts, batch.column(4)):
            words = np.frombuffer(raw.as_py(), dtype=np.uint64).tolist()
            if a != anchor:
                anchor, automaton, waiting = a, SuffixAutomaton(), []
            elif d != doc:
                for earlier in waiting:
                    automaton.add(earlier)
                waiting = []
            doc = d
            found = np.fromiter(automaton.matches(words), dtype=np.int64, count=len(words))[window - 1 :] >= window
            edges = np.flatnonzero(np.diff(np.concatenate(([0], found.astype(np.int8), [0]))))
            out += [(d, o, start + int(i), int(j - i)) for i, j in zip(edges[::2], edges[1::2])]
            waiting.append(words)
        kinds = (batch.schema.field(0).type, pa.int64(), pa.int32(), pa.int32())
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "of", "start", "windows"]
        )


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller ``doc_id``.

    ``texts`` has row (a struct with ``doc_id``), of (the text's digest) and text. Returns doc_id,
    of, start (word index of the first window) and windows.
    """
    textual = isinstance(texts.select("row.doc_id").schema[0].dataType, StringType)
    kind, id_type = ("string", pa.string()) if textual else ("bigint", pa.int64())
    filed = texts.select(F.col("row")["doc_id"].cast(kind).alias("doc_id"), "of", "text").where(
        "doc_id is not null"
    ).mapInArrow(
        lambda b: _file_passages(b, window),
        f"doc_id {kind}, of bigint, anchor bigint, content bigint, start int, windows int",
    )
    # Most anchors occur in one document only. Finding the others reads the texts twice, which
    # costs less than keeping every passage.
    seen = filed.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    shared = checkpointed(filed.join(seen.select("anchor"), "anchor", "left_semi"))
    # Equal passages need no automaton: all but the earliest document's are repeated as a whole.
    contents = shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = contents.where("first < last").select("anchor", "content", "first")
    whole = shared.join(copied, ["anchor", "content"]).where("doc_id > first").select("doc_id", "of", "start", "windows")
    # What is left are the earliest holders of different passages with the same anchor.
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("lo"), F.max("first").alias("hi"))
    mixed = mixed.where("n > 1 and lo < hi").select("anchor", "n")
    held = contents.join(mixed, "anchor").select("anchor", "content", "n", F.col("first").alias("doc_id"))
    passage = F.struct("anchor", "start", "windows")
    wanted = checkpointed(
        shared.join(held, ["anchor", "content", "doc_id"]).groupBy(F.col("doc_id").alias("id"), F.col("of").alias("key")).agg(
            F.collect_list(F.when(F.col("n") <= SHARD, passage)).alias("few"),
            F.collect_list(F.when(F.col("n") > SHARD, passage)).alias("many"),
        )
    )

    def words_of(passages: str, each_window: bool) -> DataFrame:
        # A left join of all texts by the same columns as the one that removes the spans in the
        # end, so that Spark shuffles the texts once for both.
        own = texts.join(wanted, (F.col("row")["doc_id"] == F.col("id")) & (F.col("of") == F.col("key")), "left")
        return own.select("row", "of", "text", F.col(passages).alias("wanted")).mapInArrow(
            _read_words(window, each_window, id_type), f"doc_id {kind}, of bigint, anchor bigint, start int, words binary"
        )

    streamed = words_of("few", False).repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        lambda b: _stream_shards(b, window), f"doc_id {kind}, of bigint, start int, windows int"
    )
    found = whole.unionByName(streamed)
    # An anchor that very many passages share would make a shard without bound. Its windows are
    # compared one by one instead, which counts equal ones in parts.
    if not wanted.where(F.size("many") > 0).isEmpty():
        each = words_of("many", True).drop("words")
        first = each.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        again = each.join(first.where("first < last"), "anchor").where("doc_id > first")
        found = found.unionByName(again.select("doc_id", "of", "start", F.lit(1).alias("windows")))
    return found


def _without(text: Column, spans: Column, window: int) -> Column:
    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts, found):
            words = (value.as_py() or "").encode("utf-8", "replace").split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs.as_py() or []:
                change[run["start"]] += 1
                change[run["start"] + run["windows"] + window - 1] -= 1
            stays = np.cumsum(change[:-1]) == 0
            kept = [words[i] for i in np.flatnonzero(stays)] if not stays.all() else words
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        kinds = (pa.string(), pa.int64(), pa.int64())
        columns = list(zip(*out)) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["text", "n_words", "n_removed"])

    return cut(text, spans)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in ``window`` words also found in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` (a whole number, or a text ordered by its bytes) and ``text``; all of it is judged before anything is removed. Returns
    every row and column of ``docs`` with the words that stay, joined by single spaces, as
    ``text``, and with ``n_words`` (before) and ``n_removed``; columns of these names are replaced.

    A null text counts as empty. Texts shorter than ``window`` words stay whole. Rows that share a
    ``doc_id`` do not count as earlier than each other. Rows without one stay whole and repeat
    nothing.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    texts = docs.select(carried(docs), text_digest(F.coalesce("text", F.lit(""))).alias("of"), "text")
    spans = _repeated_windows(texts, window).groupBy(F.col("doc_id").alias("id"), F.col("of").alias("key")).agg(
        F.collect_list(F.struct("start", "windows")).alias("spans")
    )
    joined = texts.join(spans, (F.col("row")["doc_id"] == F.col("id")) & (F.col("of") == F.col("key")), "left")
    cut = joined.select("row", _without(F.col("text"), F.col("spans"), window).alias("cut"))
    return cut.select(*restored(docs, {name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")}))
