"""Vector arithmetic on Arrow batches of ``array<double>`` columns.

Centers and cluster statistics travel to the tasks as arrays, so the plan is the same whatever
their number and dimension. Distances are sums of squared differences taken dimension by
dimension, so equal inputs give bit-equal distances and ties stay ties.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distances held at once while a batch is compared with many centers.
DISTANCES_AT_ONCE = 1 << 22
# From this many centers on, groups of them are ruled out together.
MANY_CENTERS = 64


def dimension(points: DataFrame, coords: str = "coords") -> int:
    """The dimension of the points, read from the first row."""
    row = points.select(F.size(coords).alias("d")).first()
    if row is None:
        raise ValueError("no points")
    return int(row["d"])


def as_matrix(coords: pa.Array, d: int) -> np.ndarray:
    """One row of ``d`` doubles per point; points of another dimension are an error."""
    if len(coords) and (np.diff(coords.offsets.to_numpy()) != d).any():
        raise ValueError(f"there are points of another dimension than {d}")
    return coords.flatten().to_numpy(zero_copy_only=False).reshape(len(coords), d)


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def distance_blocks(points: np.ndarray, others: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances of ``points`` to all ``others``, in blocks of rows that fit in memory."""
    step = max(1, DISTANCES_AT_ONCE // max(1, len(others)))
    for start in range(0, len(points), step):
        rows = slice(start, start + step)
        yield rows, squared_distances(points[rows], others)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared distance of every point to every other, summed dimension by dimension."""
    total = np.zeros((len(points), len(others)))
    for i in range(points.shape[1]):
        total += (points[:, i, None] - others[:, i]) ** 2
    return total


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The index of each point's nearest center; ties go to the smallest index."""
    return nearest_with_distance(points, centers)[0]


def nearest_with_distance(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest center, and its squared distance.

    More than MANY_CENTERS are compared by groups: a point looks into the group with the nearest middle
    first, and then only into those that reach closer than what it has found (triangle inequality). The
    result is the same as by comparing all.
    """
    labels, best = np.zeros(len(points), dtype=np.int32), np.full(len(points), np.inf)
    if len(centers) <= MANY_CENTERS:
        for rows, distances in distance_blocks(points, centers):
            labels[rows] = distances.argmin(1)
            best[rows] = distances.min(1)
        return labels, best
    middles, groups, reach = _center_groups(centers)
    step = max(1, DISTANCES_AT_ONCE // len(middles))
    for start in range(0, len(points), step):
        part = slice(start, start + step)
        labels[part], best[part] = _nearest_by_group(points[part], centers, middles, groups, reach)
    return labels, best


def _center_groups(centers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """About sqrt(k) middles that lie far apart, the centers nearest to each, and how far these reach."""
    chosen, away = [0], np.full(len(centers), np.inf)
    for _ in range(int(len(centers) ** 0.5)):
        away = np.minimum(away, squared_distances(centers, centers[chosen[-1:]])[:, 0])
        chosen.append(int(away.argmax()))
    middles = centers[np.unique(chosen)]
    to_middles = squared_distances(centers, middles)
    own = to_middles.argmin(1)
    groups = [np.flatnonzero(own == g) for g in range(len(middles))]
    reach = np.array([to_middles[members, g].max(initial=0) for g, members in enumerate(groups)]) ** 0.5
    return middles, groups, reach


def _nearest_by_group(
    points: np.ndarray, centers: np.ndarray, middles: np.ndarray, groups: list[np.ndarray], reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    to_middles = squared_distances(points, middles)
    own = to_middles.argmin(1)
    least = to_middles ** 0.5 - reach
    labels, best = np.zeros(len(points), dtype=np.int32), np.full(len(points), np.inf)
    for first in (True, False):
        for g, members in enumerate(groups):
            # The slack covers rounding, so that a tie is never missed.
            open_rows = (own == g) if first else (own != g) & (least[:, g] <= best**0.5 * (1 + 1e-9) + 1e-9 * reach[g])
            rows = np.flatnonzero(open_rows)
            if len(rows) and len(members):
                distances = squared_distances(points[rows], centers[members])
                at, closest = distances.argmin(1), distances.min(1)
                better = (closest < best[rows]) | ((closest == best[rows]) & (members[at] < labels[rows]))
                labels[rows[better]], best[rows[better]] = members[at[better]], closest[better]
    return labels, best


def nearest_center(coords: str, centers: Sequence[Sequence[float]]) -> Column:
    """For each row's point a struct with the index of its nearest ``cluster`` and the squared ``distance``."""
    others = np.array(centers, dtype=float)

    @F.arrow_udf("struct<cluster: int, distance: double>")
    def label(values: pa.Array) -> pa.Array:
        found = nearest_with_distance(as_matrix(values, others.shape[1]), others)
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["cluster", "distance"])

    return label(coords)


def distance_to_own(coords: str, cluster: str, centers: dict[int, Sequence[float]]) -> Column:
    """The squared distance of each row's point to the center of its own cluster."""
    ids = np.array(sorted(centers))
    places = np.array([centers[c] for c in sorted(centers)], dtype=float)

    @F.arrow_udf("double")
    def measure(values: pa.Array, own: pa.Array) -> pa.Array:
        at = np.searchsorted(ids, own.to_numpy())
        return pa.array(((as_matrix(values, places.shape[1]) - places[at]) ** 2).sum(1))

    return measure(coords, cluster)


def nearest_distances(coords: str, fits: Sequence[Sequence[Sequence[float]]]) -> Column:
    """For each row's point an array with the squared distance to its nearest center in every fit."""
    arrays = [np.array(centers, dtype=float) for centers in fits]

    @F.arrow_udf("array<double>")
    def measure(values: pa.Array) -> pa.Array:
        points = as_matrix(values, arrays[0].shape[1])
        return as_lists(np.stack([nearest_with_distance(points, centers)[1] for centers in arrays], axis=1))

    return measure(coords)


def nearest_indexes(coords: str, fits: Sequence[Sequence[Sequence[float]]]) -> Column:
    """For each row's point an array with the index of its nearest center in every fit."""
    arrays = [np.array(centers, dtype=float) for centers in fits]

    @F.arrow_udf("array<int>")
    def label(values: pa.Array) -> pa.Array:
        points = as_matrix(values, arrays[0].shape[1])
        return as_lists(np.stack([nearest(points, centers) for centers in arrays], axis=1))

    return label(coords)
