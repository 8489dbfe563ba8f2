"""Where jobs keep what they write or reuse: the shared checkpoint folder, persisted inputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; jobs write their
    tables, checkpoints and stream state below it. Only a local session without the setting gets
    a fresh temporary folder, which is then also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="kestrel-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def persist_for_reuse(points: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``columns`` of ``points``, persisted for many passes.

    The input's partitions stay unless ``partitions`` asks for another number, to spread a small
    table that is read as one split, say.
    """
    selected = points.select(*columns)
    return (selected.repartition(partitions) if partitions else selected).persist(StorageLevel.MEMORY_AND_DISK)
