"""Write-once publishing of job outputs, safe to rerun and to resume after a stop.

Each run writes its tables into a fresh folder ``<target>/<run id>/`` and, only once every table
is complete, publishes itself by writing a marker ``<target>/published/<number>/<run id>``. Markers are
numbered from 0, so readers find the newest by doubling and halving steps: of n markers they open about
2 log2(n). A run that stopped midway never published, so readers do not see it; rerunning writes a new
complete run. Nothing is overwritten or deleted, so the job never removes data it did not make.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from kestrel.session import new_run_id

T = TypeVar("T")


def last_of(entry: Callable[[int], T | None]) -> tuple[int, T | None]:
    """The last of the entries numbered 0, 1, 2 and so on, and its number; (-1, None) if there is none."""
    at, found, step = -1, None, 1
    while (ahead := entry(at + step)) is not None:
        at, found, step = at + step, ahead, 2 * step
    while step > 1:
        step //= 2
        if (ahead := entry(at + step)) is not None:
            at, found = at + step, ahead
    return at, found


def read_if_there(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The rows of a small Parquet table, none if it isn't there."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _published(spark: SparkSession, target: str) -> tuple[int, str | None]:
    """The number and name of the newest published run. Of runs published at the same moment it is the later one."""
    def run(number: int) -> str | None:
        rows = read_if_there(spark, f"{target.rstrip('/')}/published/{number:012d}/*", "run string")
        return max((r["run"] for r in rows), default=None)

    return last_of(run)


def publish(
    spark: SparkSession,
    target: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, Sequence[str]] | None = None,
) -> str:
    """Write ``tables`` as Parquet into a new run folder below ``target`` and publish it."""
    run, base = new_run_id(), target.rstrip("/")
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        columns = (partition_by or {}).get(name)
        if columns:
            writer = writer.partitionBy(*columns)
        writer.parquet(f"{base}/{run}/{name}")
    publish_run(spark, base, run)
    return run


def publish_run(spark: SparkSession, target: str, run: str) -> None:
    """Mark the complete run folder ``<target>/<run>`` as published."""
    number = _published(spark, target)[0] + 1
    marker = spark.createDataFrame([(run,)], "run string").coalesce(1)
    marker.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/published/{number:012d}/{run}")


def latest_run(spark: SparkSession, target: str) -> str | None:
    """The newest published run below ``target``, or None."""
    return _published(spark, target)[1]


def read_published(spark: SparkSession, target: str, name: str, schema: str, run: str | None = None) -> DataFrame:
    """Table ``name`` of the newest (or the given) published run, read with ``schema``."""
    run = run or latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"nothing published below {target}")
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{run}/{name}")
