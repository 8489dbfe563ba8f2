"""Labels load profiles as their files arrive, with groups fitted once on the first file.

The first start fits the centers on the file whose name comes first and publishes them beside the output.
Every later start reads them back, so no file that arrives later changes a center or an earlier row.
Labelling a line needs nothing but the centers. The lines therefore go through Spark's file sink, whose
commit log and checkpoint make each one land exactly once, however files are grouped on arrival and
wherever the job stops. Valid lines are stored with their group, bad ones with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.vectors import nearest_center
from kestrel.operators.kmeans import Centers, fit_kmeans
from kestrel.sinks import latest_run, publish, read_published
from kestrel.sources.points import classify_point_lines

LINE_SCHEMA = "line_id bigint, file_name string, line string"
LABEL_SCHEMA = "line_id bigint, file_name string, cluster int, distance double, line string, reason string, kind string"
CENTER_SCHEMA = "cluster int, center array<double>"


def fitted_centers(spark: SparkSession, source: str, model: str, k: int = 8, max_iter: int = 20) -> Centers:
    """The centers published below ``model``; fitted on the first file of ``source`` if there are none yet.

    The first file must have arrived whole. It is an error if it has fewer than ``k`` valid lines.
    """
    if latest_run(spark, model) is None:
        lines = spark.read.schema(LINE_SCHEMA).parquet(source)
        first = lines.agg(F.min("file_name")).first()[0]
        parsed = classify_point_lines(lines.where(F.col("file_name") == first), labelled=False).where("reason is null")
        publish(spark, model, {"centers": fit_kmeans(parsed.select("line_id", "coords"), k, max_iter, key="line_id")})
    rows = read_published(spark, model, "centers", CENTER_SCHEMA).orderBy("cluster").collect()
    return [tuple(r["center"]) for r in rows]


def start_profile_labels(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    k: int = 8,
    max_iter: int = 20,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Label the raw lines (line_id, file_name, line) of the Parquet files arriving at ``source``.

    Labelled lines are appended to ``target/lines``; the centers are kept in ``target/model``.
    """
    centers = fitted_centers(spark, source, f"{target}/model", k, max_iter)
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parsed = classify_point_lines(reader.parquet(source), labelled=False, d=len(centers[0]))
    valid = F.col("reason").isNull()
    # Bad lines may hold any number of coordinates; a center stands in for them, as the function sees all rows.
    measured = parsed.withColumn("coords", F.when(valid, F.col("coords")).otherwise(F.array(*map(F.lit, centers[0]))))
    found = measured.withColumn("_near", nearest_center("coords", centers))
    out = found.select(
        "line_id", "file_name",
        F.when(valid, F.col("_near.cluster")).alias("cluster"),
        F.when(valid, F.col("_near.distance")).alias("distance"),
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
        F.when(valid, F.lit("labelled")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    writer = out.writeStream.format("parquet").partitionBy("kind").option("checkpointLocation", checkpoint)
    writer = writer.option("path", f"{target}/lines")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def labelled_profiles(spark: SparkSession, target: str) -> DataFrame:
    """The profiles labelled so far: line_id, file_name, cluster and the squared distance to its center."""
    rows = spark.read.schema(LABEL_SCHEMA).parquet(f"{target}/lines")
    return rows.where("kind = 'labelled'").select("line_id", "file_name", "cluster", "distance")


def profile_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The bad lines set aside so far, with their reasons."""
    rows = spark.read.schema(LABEL_SCHEMA).parquet(f"{target}/lines")
    return rows.where("kind = 'quarantine'").select("line_id", "file_name", "line", "reason")
