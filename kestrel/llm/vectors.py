"""Near-duplicate vectors by an exact range join in metric space.

Cosine similarity of at least c is a distance of at most sqrt(2 - 2c) between unit vectors. Pivots
cut space into cells. A vector closer to the border of another cell than that distance is also
sent there, so that every pair to be found meets in a cell and cells can be searched on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import as_matrix, checkpointed, equally_long, usable_vector
from kestrel.llm.components import connected_components

#: Vectors of a cell compared at once, and the most pivots; neither changes what is found.
BLOCK, MOST_PIVOTS = 4096, 1024
SAMPLED_PER_PIVOT = 64


def _units(vectors: pa.Array) -> np.ndarray:
    rows = as_matrix(vectors)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """``count`` sampled vectors moved to the middle of what lies around them."""
    pivots = sample[:count].copy()
    for _ in range(rounds):
        nearest = _squared_distances(sample, pivots).argmin(1)
        for cell in np.unique(nearest):
            pivots[cell] = sample[nearest == cell].mean(0)
    return np.unique(pivots, axis=0)


def cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, guest) for each cell a vector is sent to: its own, and later ones within reach.

    A vector at distance d from its own pivot and e from another is at least
    (e**2 - d**2) / (2 * distance of the pivots) from the other cell, which by the triangle
    inequality bounds its distance from everything there.
    """
    squares = _squared_distances(units, pivots)
    home = squares.argmin(1)
    apart = np.sqrt(_squared_distances(pivots, pivots))[home]
    gap = squares - squares[np.arange(len(units)), home][:, None]
    reached = (gap <= 2 * apart * radius + 1e-9) & (np.arange(len(pivots)) > home[:, None])
    row, cell = np.nonzero(reached)
    rows, cells = np.concatenate([np.arange(len(units)), row]), np.concatenate([home, cell])
    return rows, cells, np.arange(len(rows)) >= len(units)


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """A few (row, column) links that connect all that ``linked`` connects."""
    fresh_rows, fresh_columns, found = linked.any(1), linked.any(0), []
    for seed in np.flatnonzero(fresh_rows):
        reached = [(seed, True)] if fresh_rows[seed] else []
        fresh_rows[seed] = False
        while reached:
            at, is_row = reached.pop()
            fresh = fresh_columns if is_row else fresh_rows
            new = np.flatnonzero((linked[at] if is_row else linked[:, at]) & fresh)
            fresh[new] = False
            reached += [(n, not is_row) for n in new]
            found += [(at, n) if is_row else (n, at) for n in new]
    return found


def _compare(left: pa.Table, right: pa.Table, min_cosine: float) -> pa.Table:
    """Link counts (a, null, links) and connecting links (a, b, null) between two blocks of a cell."""
    a, b, links = [], [], []
    if len(left) and len(right):
        own, other = left["node"].to_numpy(), right["node"].to_numpy()
        guest = right["guest"].to_numpy(zero_copy_only=False).astype(bool)
        x, y = _units(left["vector"].combine_chunks()), _units(right["vector"].combine_chunks())
        weigh_own, weigh_other = left["copies"].to_numpy(), right["copies"].to_numpy()
        for start in range(0, len(own), 512):
            rows = slice(start, start + 512)
            # Two residents of the cell meet twice, in either order; one of them counts.
            linked = (x[rows] @ y.T >= min_cosine) & (guest | (own[rows, None] < other))
            if not linked.any():
                continue
            for nodes, counts in ((own[rows], linked @ weigh_other), (other, weigh_own[rows] @ linked)):
                some = np.flatnonzero(counts)
                a += nodes[some].tolist()
                b += [None] * len(some)
                links += counts[some].tolist()
            pairs = _spanning_links(linked)
            a += [int(own[start + i]) for i, _ in pairs]
            b += [int(other[j]) for _, j in pairs]
            links += [None] * len(pairs)
    return pa.table([pa.array(c, pa.int64()) for c in (a, b, links)], names=["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, seed: int = 42) -> DataFrame:
    """Link all vectors with a cosine of at least ``min_cosine`` and group them.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per row of ``vectors``: vec_id,
    n_links (other rows linked directly), component_id (the smallest ``vec_id`` reachable by
    links, its own included) and kept, whether that is its own.

    Vectors that are null, zero or hold a null or non-finite component link with nothing, and
    vectors of different lengths never link with each other. Equal
    vectors are compared as one and counted as many. A large cell is compared in blocks, so no
    task holds more than two blocks. The pivots come from a bounded sample (64 vectors for each of
    at most 1,024 pivots); they decide how much is compared, not what is found.
    """
    spark, vector = vectors.sparkSession, F.col("embedding")
    keyed = vectors.select(
        "vec_id", "embedding", usable_vector(vector).alias("usable"), F.xxhash64(F.lit(seed), vector).alias("node")
    )
    groups = keyed.where("usable").groupBy("node").agg(
        F.first("embedding").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    groups = checkpointed(groups)
    total = groups.count()
    wanted = min(MOST_PIVOTS, max(1, total // BLOCK))
    drawn = groups.orderBy("node").limit(wanted * SAMPLED_PER_PIVOT).select("vector").toArrow()
    if not total:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = {}
    for part in equally_long(drawn):
        sample = _units(part["vector"].combine_chunks())
        pivots[sample.shape[1]] = choose_pivots(sample, -(-len(sample) // SAMPLED_PER_PIVOT))
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in equally_long(batch):
                units = _units(part.column("vector"))
                length = units.shape[1]
                # A length too rare for the sample has a single cell around the origin.
                rows, cells, guests = cells_of(units, pivots.get(length, np.zeros((1, length))), radius)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(rows)).columns, pa.array(cells + length * MOST_PIVOTS), pa.array(guests)],
                    [*part.schema.names, "cell", "guest"],
                )

    kind = groups.schema["vector"].dataType.simpleString()
    spread_out = checkpointed(groups.select("node", "vector", "copies").mapInArrow(
        spread, f"node bigint, vector {kind}, copies bigint, cell bigint, guest boolean"
    ))
    sizes = spread_out.groupBy("cell").agg(F.count("*").alias("all"), F.count_if(~F.col("guest")).alias("own"))
    blocks = sizes.select("cell", F.ceil(F.col("own") / BLOCK).alias("lefts"), F.ceil(F.col("all") / BLOCK).alias("rights"))
    split = spread_out.join(F.broadcast(blocks), "cell").where("lefts > 0")
    draw = F.xxhash64(F.lit(seed + 1), "node")
    left = split.where("not guest").withColumn("l", F.pmod(draw, "lefts")).withColumn(
        "r", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rights") - 1))
    )
    right = split.withColumn("r", F.pmod(draw, "rights")).withColumn(
        "l", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1))
    )
    columns = ["node", "vector", "copies", "guest", "cell", "l", "r"]
    left, right = left.select(*columns).toDF(*columns), right.select(*columns)  # fresh columns on one side
    found = checkpointed(
        left.groupBy("cell", "l", "r").cogroup(right.groupBy("cell", "l", "r"))
        .applyInArrow(lambda x, y: _compare(x, y, min_cosine), "a bigint, b bigint, links bigint")
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    reached = connected_components(found.where("b is not null").select("a", "b"))
    named = groups.select("node", "copies", "first_id").join(reached, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        F.col("node").alias("of"), "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return keyed.join(named, F.col("usable") & (F.col("node") == F.col("of")), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("of").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
