"""Credentials in documents, told apart from widely copied examples by who holds them.

Patterns find candidates. A candidate's value is then counted over the whole corpus: a value that
many owners or many repositories hold is a copied example, one that few hold looks live.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import checkpointed, text_digest

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Any long token; kept only if it mixes letters and digits at random and looks live.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}")
KINDS = ("assign", "access", "hex", "opaque")
MIN_ENTROPY = 3.5


def entropy(value: str) -> float:
    """Bits per character of the value's own character frequencies."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret value) of every candidate, by start and then kind.

    Kinds are indexes into ``KINDS``. Matches of a kind do not overlap. An assignment counts if
    its value has 6 characters or more, an access key with 20 or more, a hex run with 24 or more.
    An opaque token counts if nothing else covers it.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    starts, ends = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in OPAQUE.finditer(text):
        before = bisect_left(starts, m.end())
        covered = before and ends[before - 1] > m.start()
        if not covered and any(c.isalpha() for c in m[0]) and entropy(m[0]) >= MIN_ENTROPY:
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def candidates(text: Column) -> Column:
    """An array of structs (kind, start, end, value_hash) for each text; empty for null."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_hash", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, value_hash: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[
            {"kind": KINDS[kind], "start": start, "end": end,
             "value_hash": xxhash.xxh64_intdigest(value.encode()) - (1 << 63)}
            for start, kind, end, value in find_candidates(text.as_py() or "")
        ] for text in texts]
        return pa.array(rows, pa.list_(item))

    return scan(text)


def scan_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1, max_repositories: int = 10
) -> DataFrame:
    """Find credentials in every document and say how widely each is held.

    ``docs`` has ``doc_id`` and ``text``, and columns naming the repository and the owner of each
    document. Returns ``doc_id``, ``digest`` (of the text) and ``secrets``, an array of structs
    start, kind, end, repositories, owners and live, ordered by start and kind. ``live`` is true
    if no more than ``max_owners`` owners hold the value, in no more than ``max_repositories``
    repositories, so that an example copied within one large owner isn't live either. Opaque tokens, which no pattern vouches
    for, are listed only when live.

    Null and empty texts give an empty array. A null repository or owner counts as one more
    repository or owner. Only hashes of the values leave the scan, never the values.
    """
    scanned = checkpointed(docs.select(
        "doc_id", text_digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        candidates(F.col("text")).alias("found"),
    ))
    each = scanned.select("doc_id", "digest", "repository", "owner", F.explode("found").alias("at")).select("*", "at.*")
    # One row for each value and holder first, so that a value copied everywhere is counted in parts.
    by_repository = each.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = by_repository.groupBy("value_hash", "owner").agg(F.count("one").alias("repositories"))
    held = by_owner.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    judged = each.join(held, "value_hash").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    )
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("order")
    span = F.struct("start", order, "kind", "end", "repositories", "owners", "live")
    spans = judged.where("live or kind != 'opaque'").groupBy(
        F.col("doc_id").alias("id"), F.col("digest").alias("of")
    ).agg(F.sort_array(F.collect_set(span)).alias("secrets"))
    empty = F.filter(F.array(F.struct(
        F.lit(0).alias("start"), F.lit(0).cast("long").alias("order"), F.lit("").alias("kind"), F.lit(0).alias("end"),
        F.lit(0).cast("long").alias("repositories"), F.lit(0).cast("long").alias("owners"), F.lit(False).alias("live"),
    )), lambda x: x["live"])
    joined = scanned.select("doc_id", "digest").join(
        spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left"
    )
    return joined.select("doc_id", "digest", F.coalesce("secrets", empty).alias("secrets"))
