"""Seeded pseudo-random draws that depend on a row's key alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def uniform_draw(seed: int | str, key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``.

    The first 8 hex digits of the MD5 of the UTF-8 string ``'<seed>:<key>'``, read as an
    unsigned integer and divided by 2^32. The draw depends on the key only, never on row order,
    partitioning or the other columns, so duplicate rows with different keys are drawn
    independently and a rerun keeps the same rows.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_TWO_TO_32)
