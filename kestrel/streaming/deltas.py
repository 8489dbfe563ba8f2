"""Tables that a stream keeps current by writing only what each batch changed.

A batch writes its changes as one part and then commits the list of live parts under its own number. Once
FAN_IN parts of a level have gathered, they are merged into one part of the next level. After n batches there
are only about FAN_IN * log(n) live parts, and a row has been written about log(n) times, not n times. Readers
merge the live parts.

A batch that is replayed after its commit changes nothing; one that stopped before it is written anew, and
nobody reads the parts it left. Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import new_run_id
from kestrel.sinks import last_of, read_if_there

#: Parts of one level that are merged into one of the next.
FAN_IN = 8
_PARTS = "level int, run string"


@dataclass(frozen=True)
class DeltaTable:
    """A table kept as parts with ``schema``; ``merge`` puts the rows of several parts together."""

    schema: str
    merge: Callable[[DataFrame], DataFrame]


def live_parts(spark: SparkSession, target: str, batch_id: int) -> list[tuple[int, str]]:
    """The (level, run) of all parts after a batch; empty if it has not been committed."""
    return [tuple(r) for r in read_if_there(spark, f"{target}/batches/{batch_id:012d}/*", _PARTS)]


def read_parts(spark: SparkSession, target: str, name: str, table: DeltaTable, runs: list[str]) -> DataFrame:
    """The merged rows of the given parts."""
    if not runs:
        return spark.createDataFrame([], table.schema)
    return table.merge(spark.read.schema(table.schema).parquet(*[f"{target}/parts/{run}/{name}" for run in runs]))


def read_current(spark: SparkSession, target: str, tables: dict[str, DeltaTable]) -> dict[str, DataFrame]:
    """All ``tables`` as they are after the last committed batch."""
    _, live = last_of(lambda batch_id: live_parts(spark, target, batch_id) or None)
    runs = [run for _, run in live or []]
    return {name: read_parts(spark, target, name, table, runs) for name, table in tables.items()}


def commit_batch(
    spark: SparkSession, target: str, batch_id: int, tables: dict[str, DeltaTable], changes: dict[str, DataFrame], fan_in: int = FAN_IN
) -> None:
    """Add the ``changes`` of one batch to the tables below ``target``, exactly once.

    Batches are numbered from 0 without gaps, as Spark's streams number them.
    """
    if live_parts(spark, target, batch_id):
        return
    live = live_parts(spark, target, batch_id - 1) if batch_id else []
    if batch_id and not live:
        raise ValueError(f"batch {batch_id - 1} was never committed below {target}; the stream's checkpoint belongs to another table")
    run = new_run_id()
    for name, rows in changes.items():
        rows.write.parquet(f"{target}/parts/{run}/{name}")
    live, level = [*live, (0, run)], 0
    while len(full := [part for at, part in live if at == level]) >= fan_in:
        merged = new_run_id()
        for name, table in tables.items():
            read_parts(spark, target, name, table, full).write.parquet(f"{target}/parts/{merged}/{name}")
        live = [part for part in live if part[0] != level] + [(level + 1, merged)]
        level += 1
    spark.createDataFrame(live, _PARTS).coalesce(1).write.parquet(f"{target}/batches/{batch_id:012d}/{run}")
