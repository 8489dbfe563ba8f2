"""Near-duplicate texts by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 4 bits differ in at most 4 of their 8 bytes, so at
least 4 bytes agree, each in its own position. The inverted index has one posting list for each
choice of 3 byte positions and the bytes found there. Fingerprints that meet in a list have their
shared bytes counted, and only pairs with the guaranteed 4 have their bits compared. Lists of single
bytes would let a 256th of all fingerprints meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import carried, checkpointed, restored, text_digest
from kestrel.llm.components import connected_components

BYTES = 8
#: Byte positions that the key of a posting list fixes. More make shorter, but more, lists.
KEY_BYTES = 3
#: Shingles hashed at a time, so that a very long text needs no more memory than this many.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as lower case and words are separated by ASCII white space. A text of fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1 :]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(last), CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), last[k : k + CHUNK].tolist())
        hashes = np.array([digest(joined[i:j], seed) for i, j in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def simhash(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """``fingerprint`` of a text column, as a bigint."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle, seed) for t in texts], pa.int64())

    return hashed(text)


def _alike(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share the bytes that ``max_bits`` changes must leave alone, and differ in no more bits."""
    changes = one ^ other
    shared = np.count_nonzero(changes.view(np.uint8).reshape(-1, BYTES) == 0, axis=1)
    alike = shared >= BYTES - max_bits
    alike[alike] = np.bitwise_count(changes[alike]) <= max_bits
    return alike


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[np.uint64, np.uint64]]:
    """A few links that connect all members within ``max_bits`` of each other, never all pairs."""
    left, found = members, []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            near = _alike(left, member, max_bits)
            if near.any():
                reached.extend(left[near])
                found.extend((member, other) for other in left[near])
                left = left[~near]
    return found


def _read_lists(batches: Iterator[pa.RecordBatch], max_bits: int, max_list: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each posting list of the sorted (mask, fingerprint) rows.

    A list of more than ``max_list`` fingerprints comes back as rows (mask, a), to be linked by
    ``_link_long_lists``. No more than that many rows of a list are held at once.
    """
    held, passing = np.zeros((2, 0), dtype=np.uint64), None

    def rows(mask, a, b) -> pa.RecordBatch:
        arrays = [None if x is None else np.asarray(x, dtype=np.uint64).view(np.int64) for x in (mask, a, b)]
        length = len(arrays[1])
        columns = [pa.nulls(length, pa.int64()) if x is None else pa.array(x, pa.int64()) for x in arrays]
        return pa.RecordBatch.from_arrays(columns, ["mask", "a", "b"])

    def linked(table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        pairs = starts[ends - starts == 2]
        a, b = table[1, pairs], table[1, pairs + 1]
        near = _alike(a, b, max_bits)
        longer = ends - starts > 2
        more = [x for i, j in zip(starts[longer], ends[longer]) for x in _spanning_links(table[1, i:j], max_bits)]
        more = np.array(more, dtype=np.uint64).reshape(-1, 2)
        return rows(None, np.concatenate([a[near], more[:, 0]]), np.concatenate([b[near], more[:, 1]]))

    for batch in batches:
        new = np.stack([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
        table = np.concatenate([held, new], axis=1)
        if not table.shape[1]:
            continue
        keys = np.stack([table[0], table[0] & table[1]])
        starts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1))
        ends = np.concatenate((starts[1:], [table.shape[1]]))
        last = tuple(keys[:, -1])
        long = ends - starts > max_list
        long[0] |= passing == tuple(keys[:, 0])
        for i, j in zip(starts[long], ends[long]):
            yield rows(table[0, i:j], table[1, i:j], None)
        passing = last if long[-1] else None
        held = table[:, :0] if long[-1] else table[:, starts[-1] :]
        complete = ~long
        complete[-1] = False
        yield linked(table, starts[complete], ends[complete])
    if held.shape[1]:
        yield linked(held, np.array([0]), np.array([held.shape[1]]))


def _link_long_lists(long: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the fingerprints of long posting lists (mask, a), without comparing pairs.

    Two fingerprints are within ``max_bits`` exactly if some value lies within half of that from
    both. Each fingerprint is listed under all such values and linked to the smallest one there.
    """

    def centers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, a in zip(*(c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)):
                free = [np.uint64(1) << np.uint64(i) for i in range(64) if not int(mask) >> i & 1]
                flips = [sum(c, np.uint64(0)) for n in range(max_bits // 2 + 1) for c in combinations(free, n)]
                values = (np.array(flips, dtype=np.uint64) ^ a).view(np.int64)
                same = [pa.array(np.full(len(values), x).view(np.int64)) for x in (mask, a)]
                yield pa.RecordBatch.from_arrays([same[0], same[1], pa.array(values)], ["mask", "a", "center"])

    near = long.select("mask", "a").mapInArrow(centers, "mask bigint, a bigint, center bigint")
    lowest = near.groupBy("mask", "center").agg(F.min("a").alias("b"))
    return near.join(lowest, ["mask", "center"]).where("a != b").select("a", "b").distinct()


def fingerprint_components(prints: DataFrame, max_bits: int = 4, max_list: int = 20_000) -> DataFrame:
    """Group distinct fingerprints (column ``fingerprint``) linked at ``max_bits`` differing bits or fewer.

    Returns ``fingerprint`` and ``component``, the smallest fingerprint reachable, for those that
    have a link. ``max_bits`` is 0, 2, 4 or 6. ``max_list`` only decides how a posting list is
    searched, not what is found.
    """
    if max_bits not in (0, 2, 4, 6):
        raise ValueError("max_bits must be 0, 2, 4 or 6")
    positions = combinations(range(BYTES), min(KEY_BYTES, BYTES - max_bits))
    kept = [sum(0xFF << 8 * i for i in chosen) for chosen in positions]
    masks = F.array(*[F.lit(int(np.uint64(m).view(np.int64))) for m in kept])
    postings = prints.select(F.explode(masks).alias("mask"), "fingerprint")
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    lists = postings.repartition("mask", key).sortWithinPartitions("mask", key)
    found = checkpointed(
        lists.mapInArrow(lambda b: _read_lists(b, max_bits, max_list), "mask bigint, a bigint, b bigint")
    )
    links = found.where("b is not null").select("a", "b")
    long = found.where("b is null")
    if not long.isEmpty():
        links = links.union(_link_long_lists(long, max_bits))
    return connected_components(links).withColumnsRenamed({"node": "fingerprint"})


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and group near duplicates.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``digest`` (of the text, to tell rows
    with the same ``doc_id`` apart), ``fingerprint`` (bigint), ``component``, the smallest
    fingerprint reachable over links of at most ``max_bits`` differing bits, and ``component_id``,
    the smallest ``doc_id`` reachable. Only ``component`` tells all groups apart: unrelated rows can
    share a ``doc_id`` or have none.

    Null and empty texts, and texts without words, have fingerprint 0 and are linked like any
    other. Rows without a ``doc_id`` take part but never name a component that has another row.
    """
    prints = checkpointed(docs.select(
        "doc_id", text_digest(F.coalesce("text", F.lit(""))).alias("digest"), simhash(F.col("text"), shingle).alias("fingerprint")
    ))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = distinct.join(fingerprint_components(distinct, max_bits), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "digest", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Returns the columns of ``docs``. A row without a ``doc_id`` stays only if its whole group has
    none. Of several rows with the smallest ``doc_id``, one with the smallest text digest stays.
    """

    def keyed(doc_id: Column, digest: Column) -> list[Column]:
        # Never null, so that one shuffle by these columns serves the join and the grouping.
        known = F.coalesce(doc_id.cast("string"), F.lit(""))
        return [doc_id.isNull().alias("unnamed"), known.alias("id"), digest.alias("digest")]

    first = near_duplicates(docs, shingle, max_bits).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    )
    keep = first.select(*keyed(F.col("first.doc_id"), F.col("first.digest")))
    digest = text_digest(F.coalesce("text", F.lit("")))
    rows = docs.select(carried(docs), "text", *keyed(F.col("doc_id"), digest)).join(keep, keep.columns, "left_semi")
    single = rows.groupBy(*keep.columns).agg(F.min_by(F.struct("row", "text"), F.to_json("row")).alias("kept"))
    return single.select("kept.*").select(*restored(docs, {"text": F.col("text")}))
