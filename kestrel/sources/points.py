"""Raw point files: labelled ``x1,...,xd,cluster`` lines and unlabelled ``x1 x2 ... xd`` lines.

Both kinds remove surrounding white space (spaces, tabs, carriage returns) first. Labelled lines
split on every comma, the last field being an integer cluster id (``3.0`` is bad) and every other
field a finite coordinate. Unlabelled lines split on every single space, so a double space makes
an empty, bad field, and a tab or comma between numbers makes the line bad. The dimension d is
the coordinate count that most parsable lines have (ties: the smaller); parsable lines of another
count are bad, as are blank and header lines.

Finding d takes one aggregate over the lines (one row reaches the driver); parsing and
validation are column expressions. Points can also be read from text files, plain or gzip, one
point per line, with the same rules and the same line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import is_finite, to_int
from kestrel.sources.lines import number_lines

LABELLED_COLUMNS = ("file_name", "line_no", "coords", "cluster")
UNLABELLED_COLUMNS = ("file_name", "line_no", "coords")
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")

# Surrounding spaces, tabs and carriage returns of a whole line.
_LINE_EDGES = r"^[ \t\r]+|[ \t\r]+$"

# What a cast to double accepts but a coordinate may not hold: letters (NaN, 1d, hex) and a point
# without digits on both sides.
_NOT_IN_NUMBERS = r"[^0-9eE+\-.,\s]|(?<![0-9])\.|\.(?![0-9])"

# Line numbering cuts no chunks within a split of a text file, which is bounded anyway.
_WHOLE_SPLIT = 1 << 62


def _coordinates(body: Column, fields: Column) -> tuple[Column, Column]:
    """The fields of the line ``body`` as doubles, and whether all of them are finite numbers."""
    values = fields.try_cast("array<double>")
    return values, ~body.rlike(_NOT_IN_NUMBERS) & F.forall(values, is_finite)


def _classify(lines: DataFrame, labelled: bool) -> DataFrame:
    """Add ``coords``, ``cluster`` (labelled only), ``_n`` (coordinate count) and ``_bad``.

    ``_bad`` is null for a parsable line and a reason otherwise; the dimension check comes later.
    """
    body = F.regexp_replace(F.col("line"), _LINE_EDGES, "")
    if labelled:
        fields = F.split(body, ",", -1)
        coord_fields = F.slice(fields, 1, F.size(fields) - 1)
        cluster = to_int(F.element_at(fields, -1))
        coords, coords_ok = _coordinates(body, coord_fields)
        bad = (
            F.when(body == "", F.lit("blank line"))
            .when(cluster.isNull(), F.lit("cluster is not an integer"))
            .when(~coords_ok, F.lit("coordinate is not a finite number"))
        )
        extra = [cluster.alias("cluster")]
    else:
        fields = F.split(body, " ", -1)
        coords, coords_ok = _coordinates(body, fields)
        bad = F.when(body == "", F.lit("blank line")).when(~coords_ok, F.lit("field is not a finite number"))
        extra = []
    return lines.select("*", coords.alias("coords"), *extra, F.size(coords).alias("_n"), bad.alias("_bad"))


def dominant_dimension(classified: DataFrame) -> int | None:
    """The coordinate count most parsable lines have (ties: the smaller); None if none parse.

    The counts per coordinate count are ranked inside Spark, so one row reaches the driver.
    """
    counts = classified.where(F.col("_bad").isNull()).groupBy("_n").agg(F.count(F.lit(1)).alias("lines"))
    best = counts.orderBy(F.col("lines").desc(), F.col("_n").asc()).select("_n").first()
    return None if best is None else int(best["_n"])


def _with_reason(classified: DataFrame, d: int | None) -> DataFrame:
    """Add the final ``reason``: null for a valid line."""
    wrong_size = F.concat(F.col("_n").cast("string"), F.lit(f" coordinates, expected {d}"))
    reason = F.when(F.col("_bad").isNotNull(), F.col("_bad"))
    reason = reason.when(F.col("_n") != F.lit(d), wrong_size) if d is not None else reason
    return classified.withColumn("reason", reason).drop("_bad", "_n")


def classify_point_lines(lines: DataFrame, labelled: bool, d: int | None = None) -> DataFrame:
    """Raw point lines with their parsed ``coords`` (and ``cluster``) and ``reason``.

    Valid lines have ``d`` coordinates, by default as many as most parsable lines.
    """
    classified = _classify(lines, labelled)
    return _with_reason(classified, dominant_dimension(classified) if d is None else d)


def numbered_point_lines(lines: DataFrame, labelled: bool) -> DataFrame:
    """Every line with its ``line_no``, parsed fields and ``reason``; ``line`` is kept for bad ones.

    Lines are parsed before the numbering shuffle, which then carries no text of valid lines.
    """
    return number_lines(without_valid_text(classify_point_lines(lines, labelled)))


def without_valid_text(classified: DataFrame) -> DataFrame:
    """Classified lines with ``line`` null where it is valid."""
    return classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def read_pickup_lines(lines: DataFrame) -> DataFrame:
    """One labelled point per valid line: file_name, line_no, coords, cluster."""
    numbered = numbered_point_lines(lines, labelled=True)
    return numbered.where(F.col("reason").isNull()).select(*LABELLED_COLUMNS)


def quarantine_pickup_lines(lines: DataFrame) -> DataFrame:
    """One row per bad labelled point line: file_name, line_no, line, reason."""
    numbered = numbered_point_lines(lines, labelled=True)
    return numbered.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_scatter_lines(lines: DataFrame) -> DataFrame:
    """One unlabelled point per valid line: file_name, line_no, coords."""
    numbered = numbered_point_lines(lines, labelled=False)
    return numbered.where(F.col("reason").isNull()).select(*UNLABELLED_COLUMNS)


def quarantine_scatter_lines(lines: DataFrame) -> DataFrame:
    """One row per bad unlabelled point line: file_name, line_no, line, reason."""
    numbered = numbered_point_lines(lines, labelled=False)
    return numbered.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Lines of the text files below ``root`` matching ``pattern``: file_name, line_no, line.

    Files may be plain or compressed (gzip and other Hadoop codecs, by file extension).
    ``file_name`` is the path relative to ``root``. Many tasks share a large plain file; its lines
    are numbered within each split and shifted by the line counts of the splits before. A
    compressed file is read by one task. A final line break does not start another line.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/{pattern}", lineSep="\n").select(
        relative_name(root).alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_src"),
    )
    return number_split_lines(lines)


def number_split_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of whole text files, given where the split that each was read from starts (``_src``)."""
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    return number_lines(placed, chunk_rows=_WHOLE_SPLIT).select("file_name", "line_no", "line")


def relative_name(root: str) -> Column:
    """The path below ``root`` of the file that a row was read from."""
    root_path = _path_part(root.rstrip("/"))
    # Spark gives the path URL-encoded, but leaves a plus sign as it is.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # The relative name starts after the first occurrence of the root's path in the file's URI.
    start = F.instr(path, root_path + "/") + F.lit(len(root_path) + 1)
    return path.substr(start, F.lit(1 << 30))


def _path_part(uri: str) -> str:
    """The path of a file URI or plain path: ``hdfs://nn/a/b`` and ``file:/a/b`` give ``/a/b``."""
    if "://" in uri:
        return "/" + uri.split("://", 1)[1].split("/", 1)[-1]
    return uri.split(":", 1)[-1] if uri.startswith("file:") else uri


def read_point_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    labelled: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Points from raw text files below ``root``, plain or gzip, with every line classified.

    Returns every line with file_name, line_no, line, coords (and cluster) and reason; keep the
    rows whose reason is null for the points. A compressed file is read by one task, so
    ``partitions`` spreads the lines over that many partitions for the work that follows.
    """
    lines = read_text_lines(spark, root, pattern)
    if partitions:
        lines = lines.repartition(partitions, "file_name", "line_no")
    classified = _classify(lines, labelled)
    return _with_reason(classified, dominant_dimension(classified))


def valid_points(classified: DataFrame, on_error: str = "drop") -> DataFrame:
    """The valid points of classified lines; ``on_error='fail'`` raises on the first bad line."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    if on_error == "fail":
        bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").first()
        if bad is not None:
            raise ValueError(f"{bad['file_name']} line {bad['line_no']}: {bad['reason']}")
    columns = [c for c in LABELLED_COLUMNS if c in classified.columns]
    return classified.where(F.col("reason").isNull()).select(*columns)


def read_labeled_points(spark: SparkSession, path: str, on_error: str = "drop", pattern: str = "*") -> DataFrame:
    """Labelled points (``x1,...,xd,cluster`` lines) from the text files below ``path``.

    Columns: file_name, line_no, coords, cluster. Bad lines are dropped, or raise with
    ``on_error='fail'``.
    """
    return valid_points(read_point_files(spark, path, pattern, labelled=True), on_error)


def read_points(
    spark: SparkSession,
    path: str,
    partitions: int | None = None,
    on_error: str = "drop",
    pattern: str = "*",
) -> DataFrame:
    """Unlabelled points (space-separated lines) from the text files below ``path``, plain or gzip.

    Columns: file_name, line_no, coords, spread over ``partitions`` partitions when given.
    Bad lines are dropped, or raise with ``on_error='fail'``.
    """
    return valid_points(read_point_files(spark, path, pattern, labelled=False, partitions=partitions), on_error)


def point_feed_summary(lines: DataFrame, labelled: bool) -> DataFrame:
    """Per file: ``n_lines``, ``n_valid`` and ``n_bad`` of raw point lines, before use.

    Validity does not depend on line numbers, so this needs no numbering shuffle: one
    aggregate finds the dimension and one counts per file.
    """
    classified = classify_point_lines(lines, labelled)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
    )
    return counts.withColumn("n_bad", F.col("n_lines") - F.col("n_valid"))
