"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few random dimensions and ordered by their place on a Hilbert curve.
Vectors close to each other are often, not always, close on the curve, so several curves with
other projections and offsets are used. Each curve is cut into ranges of equally many rows, and a
query looks at the ranges around its own. Its windows on all curves are merged before anything is
measured, so that no row is compared with it twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.common import as_matrix, checkpointed, equally_long, usable_vector
from kestrel.llm.hilbert import hilbert_keys

#: Rows, and queries, compared in one task; it does not change what is found.
BLOCK = 8192
#: Intervals of equally many points that each projected dimension is measured in.
STEPS = 64
#: Ranges of a curve in a window on one side of the query.
RANGES = 10


def _projections(length: int, curves: int, dims: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The random directions of every curve, side by side as columns, and the curves' offsets."""
    rng = np.random.default_rng(seed)
    planes = [np.linalg.qr(rng.normal(size=(length, min(dims, length))))[0] for _ in range(curves)]
    return np.concatenate(planes, axis=1), rng.uniform(0, 0.5, size=(curves, min(dims, length)))


def _quantiles(rows: DataFrame, values: str, width: int, steps: int) -> dict[int, np.ndarray]:
    """For each ``length`` in ``rows``, ``steps`` + 1 quantiles, evenly spaced in rank, of the up to ``width`` elements of ``values``."""
    ranks = [i / steps for i in range(steps + 1)]
    each = [F.percentile_approx(F.get(values, F.lit(i)), ranks, 20 * steps) for i in range(width)]
    return {length: np.array([c for c in cuts if c]) for length, *cuts in rows.groupBy("length").agg(*each).collect()}


def _with_lists(rows: pa.RecordBatch, name: str, values: np.ndarray) -> pa.RecordBatch:
    """``rows`` with the length of their vectors and one list of ``values`` each."""
    length = as_matrix(rows.column("vector")).shape[1]
    ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
    added = [pa.array(np.full(len(rows), length, dtype=np.int32)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))]
    return pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "length", name])


def _places(vectors: np.ndarray, planes: np.ndarray, shifts: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """The place of each vector (row) on each curve (column).

    A coordinate is the share of all points below it, so a few far points never crowd the others
    into one cell.
    """
    curves, dims = shifts.shape
    bits, levels = 63 // max(dims, 2), np.linspace(0, 0.5, quantiles.shape[1])
    shares = np.stack([np.interp(x, q, levels) for x, q in zip((vectors @ planes).T, quantiles)], axis=1)
    placed = [shares[:, c * dims : (c + 1) * dims] + shifts[c] for c in range(curves)]
    grids = [np.clip(p * (1 << bits), 0, (1 << bits) - 1).astype(np.int64) for p in placed]
    return np.stack([hilbert_keys(g, bits).astype(np.int64) for g in grids], axis=1)


def windows(places: np.ndarray, own: np.ndarray, cuts: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """For each query, the rows that lie within ``reach`` ranges of it on any curve, each once.

    ``places`` and ``own`` hold the places of rows and queries, one column for each curve, and
    ``cuts`` the borders of each curve's ranges.
    """
    order, spans = np.argsort(places, axis=0), []
    for curve, borders in enumerate(cuts):
        ordered, last = places[order[:, curve], curve], len(borders) - 1
        low = np.searchsorted(borders, own[:, curve], side="left") - 1 - reach
        high = np.searchsorted(borders, own[:, curve], side="right") + reach
        first = np.where(low < 0, 0, np.searchsorted(ordered, borders[np.maximum(low, 0)], side="left"))
        after = np.where(high > last, len(ordered), np.searchsorted(ordered, borders[np.minimum(high, last)], side="right"))
        spans.append((first, after))
    for query in range(len(own)):
        seen = np.zeros(len(places), dtype=bool)
        for curve, (first, after) in enumerate(spans):
            seen[order[first[query] : after[query], curve]] = True
        yield np.flatnonzero(seen)


def _closest(queries: pa.Table, points: pa.Table, k: int, cuts: dict[int, np.ndarray], reach: dict[int, int]) -> pa.Table:
    """The ``k`` points nearest to each query among its windows, by distances of the original vectors."""
    columns: list[list] = [[], [], []]
    if len(queries) and len(points):
        ids, vectors = points["vec_id"].to_numpy(), as_matrix(points["vector"].combine_chunks())
        squares, length = (vectors**2).sum(1), vectors.shape[1]
        places, own_places = (as_matrix(t["places"].combine_chunks(), np.int64) for t in (points, queries))
        merged = windows(places, own_places, cuts[length], reach[length])
        own_vectors = as_matrix(queries["vector"].combine_chunks())
        for own, vector, rows in zip(queries["vec_id"].to_numpy(), own_vectors, merged):
            rows = rows[ids[rows] != own]
            if not len(rows):
                continue
            rough = squares[rows] - 2 * (vectors[rows] @ vector)
            limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
            # Products round differently from differences, so near ties are measured again.
            slack = 1e-9 * (squares.max() + vector @ vector)
            near = rows[rough <= limit + slack]
            exact = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            columns[0] += [own] * len(best)
            columns[1] += ids[near][best].tolist()
            columns[2] += exact[best].tolist()
    types = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10,
    curves: int = 12, dims: int = 9, window_share: float = 0.1, seed: int = 42,
) -> DataFrame:
    """The ``k`` vectors found nearest to each query by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries among its rows. A
    query is compared with the rows around it on each of the ``curves``: about ``window_share`` of
    all rows on either side, and no fewer than ``k``. Returns query_id, rank (from 1), vec_id and
    score, the distance; ties go to the smaller ``vec_id``.

    Vectors that are null, zero or hold a null or non-finite component take no part, nor do rows
    without a ``vec_id``. Only vectors as long as the query can be its neighbours. Rows with the
    query's own ``vec_id`` never are. Of equal vectors only the ``k`` + 1 smallest ids are compared,
    which is all that a result can hold.
    """
    usable = vectors.where(usable_vector(F.col("embedding")) & F.col("vec_id").isNotNull())
    flagged = usable.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = flagged.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).select("vec_id", "vector")
    both = checkpointed(points.withColumn("query", F.lit(False)).unionByName(flagged.where("query")))
    counts = dict(both.where("not query").groupBy(F.size("vector")).count().collect())
    planes = {length: _projections(length, curves, dims, seed) for length in counts}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in equally_long(batch):
                rows = as_matrix(part.column("vector"))
                yield _with_lists(part, "along", rows @ planes[rows.shape[1]][0]).select(["length", "along"])

    along = both.where("not query").select("vector").mapInArrow(project, "length int, along array<double>")
    quantiles = _quantiles(along, "along", curves * dims, STEPS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in equally_long(batch):
                rows = as_matrix(part.column("vector"))
                length = rows.shape[1]
                yield _with_lists(part, "places", _places(rows, *planes[length], quantiles[length]))

    kind = both.schema["vector"].dataType.simpleString()
    placed = checkpointed(both.mapInArrow(place, f"vec_id bigint, vector {kind}, query boolean, length int, places array<bigint>"))
    ranges = int(np.ceil(RANGES / window_share))
    cuts = _quantiles(placed.where("not query"), "places", curves, ranges)
    reach = {length: int(np.ceil(ranges * min(1.0, max(window_share, k / n)))) for length, n in counts.items()}

    # Every block of queries meets every block of rows once.
    asked_blocks, row_blocks = (max(1, -(-n // BLOCK)) for n in (placed.where("query").count(), sum(counts.values())))
    draw = F.xxhash64(F.lit(seed), "vec_id")
    columns = ["vec_id", "vector", "places", "length", "asked", "held"]
    asked = placed.where("query").withColumn("asked", F.pmod(draw, F.lit(asked_blocks))).withColumn(
        "held", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
    ).select(*columns).toDF(*columns)  # fresh columns, as both sides come from one table
    rows = placed.where("not query").withColumn("held", F.pmod(draw, F.lit(row_blocks)).cast("int")).withColumn(
        "asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(asked_blocks - 1).cast("long")))
    ).select(*columns)
    keys = ["length", "asked", "held"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda left, right: _closest(left, right, k, cuts, reach), "query_id bigint, vec_id bigint, score double"
    )
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("query_id", "rank", "vec_id", "score")
