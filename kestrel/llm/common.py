"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir

#: The characters that separate words and are stripped from lines: space, tab to carriage return.
ASCII_SPACE = " \t\n\u000b\f\r"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut.

    Spark removes the files when the frame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_digest(text: Column) -> Column:
    """A 64-bit digest of a text, which tells rows with the same ``doc_id`` apart."""
    return F.xxhash64(text)


def carried(docs: DataFrame) -> Column:
    """Every column of ``docs`` but ``text``, in one struct named ``row``.

    An operator's own columns beside it then never clash with those of the input.
    """
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns if c.lower() != "text"]).alias("row")


def restored(docs: DataFrame, results: dict[str, Column]) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with ``results`` put in place or added at the end."""
    left = {name.lower(): column.alias(name) for name, column in results.items()}
    columns = [left.pop(c.lower()) if c.lower() in left else F.col("row")[c].alias(c) for c in docs.columns]
    return columns + list(left.values())


def usable_vector(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list array of equally long vectors as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def equally_long(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """``rows`` in parts whose ``vector`` column holds vectors of one length each."""
    lengths = pc.list_value_length(rows.column("vector")).to_numpy()
    for length in np.unique(lengths):
        yield rows.filter(pa.array(lengths == length))
