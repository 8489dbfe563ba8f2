"""Jobs over raw line tables: ``review_feed``, ``pickup_lines`` and ``scatter_lines``.

Line tables are read with each row's stored position, from which line numbers follow (see
:mod:`kestrel.sources.lines`).
"""

from __future__ import annotations

import hashlib
import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import kmeans, ratings, silhouette
from kestrel.operators.clusters import collect_sizes
from kestrel.plans import loading
from kestrel.session import persist_for_reuse, shared_dir
from kestrel.sources import points as point_lines
from kestrel.sources import reviews as review_lines
from kestrel.tables import read_table, read_with_position

log = logging.getLogger(__name__)

T = 50.0
SEED = 42
TOP_N = 10


def _lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_with_position(spark, base, name).select("file_name", "line", "_src", "_row")


def read_review_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed reviews from the valid lines of the review files."""
    return review_lines.read_review_lines(_lines(spark, base, "review_feed"))


def quarantine_review_lines(spark: SparkSession, base: str) -> DataFrame:
    """The review lines that do not parse, with a reason."""
    return review_lines.quarantine_review_lines(_lines(spark, base, "review_feed"))


def review_feed_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per review file: lines, valid lines and bad lines."""
    return review_lines.review_feed_summary(read_table(spark, base, "review_feed"))


def read_pickup_lines(spark: SparkSession, base: str) -> DataFrame:
    """Labelled points from the valid lines of the pickup files."""
    return point_lines.read_pickup_lines(_lines(spark, base, "pickup_lines"))


def quarantine_pickup_lines(spark: SparkSession, base: str) -> DataFrame:
    """The pickup lines that do not parse, with a reason."""
    return point_lines.quarantine_pickup_lines(_lines(spark, base, "pickup_lines"))


def read_scatter_lines(spark: SparkSession, base: str) -> DataFrame:
    """Unlabelled points from the valid lines of the scatter files."""
    return point_lines.read_scatter_lines(_lines(spark, base, "scatter_lines"))


def quarantine_scatter_lines(spark: SparkSession, base: str) -> DataFrame:
    """The scatter lines that do not parse, with a reason."""
    return point_lines.quarantine_scatter_lines(_lines(spark, base, "scatter_lines"))


def pickup_feed_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup file: lines, valid lines and bad lines."""
    return point_lines.point_feed_summary(read_table(spark, base, "pickup_lines"), labelled=True)


def scatter_feed_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per scatter file: lines, valid lines and bad lines."""
    return point_lines.point_feed_summary(read_table(spark, base, "scatter_lines"), labelled=False)


def top_products_report(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best products scored straight from the raw review files."""
    valid = review_lines.valid_reviews(read_table(spark, base, "review_feed"))
    return ratings.top_products(valid, TOP_N)


def clustering_silhouette_report(spark: SparkSession, base: str) -> DataFrame:
    """Sampled and sample-only silhouettes of the clustering in the raw pickup files, bad lines set aside."""
    target = _target(spark, "clustering_silhouette_report", base)
    run = loading.load_point_lines(spark, _lines(spark, base, "pickup_lines"), target, labelled=True)
    return silhouette_report(loading.typed_points(spark, target, run, labelled=True), T, SEED)


def line_key() -> Column:
    """``file_name:line_no``, the key of a point read from a file."""
    return F.concat_ws(":", "file_name", F.col("line_no").cast("string"))


def silhouette_report(points: DataFrame, t: float, seed: int) -> DataFrame:
    """One row: n_points, n_clusters, sample_size, approx_silhouette, sample_silhouette, approx_ms, sample_ms.

    Points are keyed by file and line for the sample draw. They are persisted for the passes of both
    scores and released at the end. The time of a score includes sampling and moments; the cluster sizes
    found for the first also serve the second.
    """
    keyed = persist_for_reuse(points.select(line_key().alias("key"), "coords", "cluster"), ["key", "coords", "cluster"])
    try:
        started = time.perf_counter()
        sizes = collect_sizes(keyed)
        approx = silhouette.approx_silhouette(keyed, t, seed, key=F.col("key"), sizes=sizes).first()["silhouette"]
        approx_ms = int((time.perf_counter() - started) * 1000)
        started = time.perf_counter()
        sample = silhouette.sample_silhouette(keyed, t, seed, key=F.col("key"), sizes=sizes).first()
        sample_ms = int((time.perf_counter() - started) * 1000)
    finally:
        keyed.unpersist()
    row = (sum(sizes.values()), len(sizes), int(sample["sample_size"]), approx, sample["silhouette"], approx_ms, sample_ms)
    schema = (
        "n_points bigint, n_clusters bigint, sample_size bigint, approx_silhouette double, sample_silhouette double, "
        "approx_ms bigint, sample_ms bigint"
    )
    return points.sparkSession.createDataFrame([row], schema)


def point_file_sweep_report(spark: SparkSession, base: str) -> DataFrame:
    """Fit and score k = 2 to 11 straight from the raw scatter files, with the time each step took.

    Bad lines are set aside with a reason, and the time spent reading is logged.
    """
    began = time.perf_counter()
    target = _target(spark, "point_file_sweep_report", base)
    run = loading.load_point_lines(spark, _lines(spark, base, "scatter_lines"), target)
    log.info("reading the points took %d ms", 1000 * (time.perf_counter() - began))
    return sweep_report(loading.typed_points(spark, target, run))


def sweep_report(points: DataFrame, **options) -> DataFrame:
    """One row per k: k, n_points, silhouette, is_best, clustering_ms (fit and label) and silhouette_ms.

    The first points by file and line are the start. All k share their passes over the points, so
    the time of a step is divided evenly among them.
    """
    keyed = persist_for_reuse(points.select("*", line_key().alias("key")), ["key", "coords", "file_name", "line_no"])
    try:
        n_points = keyed.count()
        sweep = kmeans.sweep_clusterings(keyed, seed=SEED, key="key", order=["file_name", "line_no"], **options)
    finally:
        keyed.unpersist()
    h = len(sweep.scores)
    rows = [
        (k, n_points, score, k == sweep.best_k, *((ms + i) // h for ms in (sweep.clustering_ms, sweep.silhouette_ms)))
        for i, (k, score) in enumerate(sweep.scores.items())
    ]
    schema = "k int, n_points bigint, silhouette double, is_best boolean, clustering_ms bigint, silhouette_ms bigint"
    return points.sparkSession.createDataFrame(rows, schema)


def _target(spark: SparkSession, job: str, base: str) -> str:
    """The job's output folder for input folder ``base``, below the shared folder."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kestrel/{job}/{digest}"


def load_review_feed(spark: SparkSession, base: str) -> DataFrame:
    """Load the review files into a typed table (bad lines quarantined) and read it back."""
    target = _target(spark, "load_review_feed", base)
    run = loading.load_review_lines(spark, _lines(spark, base, "review_feed"), target)
    return loading.typed_reviews(spark, target, run)


def load_point_files(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Load the scatter point files into a typed table, and read it back.

    ``partitions`` spreads the points over that many files; by default the input's own
    partitions stay.
    """
    target = _target(spark, "load_point_files", base)
    run = loading.load_point_lines(spark, _lines(spark, base, "scatter_lines"), target, partitions)
    return loading.typed_points(spark, target, run)


# Reference SQL for the queries above that do not depend on stored line order, written for
# DuckDB over a view named review_feed. It restates the line rules independently: one trailing
# carriage return removed, split on commas, a valid line has a finite number as third field.

_VALID_REVIEW_LINES = r"""
WITH body AS (
  SELECT file_name,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM review_feed),
fields AS (SELECT file_name, string_split(text, ',') AS parts FROM body),
checked AS (
  SELECT file_name, parts,
         coalesce(len(parts) >= 3
                  AND regexp_full_match(parts[3], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
                  AND isfinite(TRY_CAST(regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS DOUBLE)), FALSE) AS ok
  FROM fields)
"""

REVIEW_FEED_SUMMARY_SQL = _VALID_REVIEW_LINES + """
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE ok)::BIGINT AS n_valid,
       (count(*) - count(*) FILTER (WHERE ok))::BIGINT AS n_bad
FROM checked GROUP BY file_name
"""

TOP_PRODUCTS_REPORT_SQL = _VALID_REVIEW_LINES + r""",
r AS (SELECT parts[1] AS product_id, parts[2] AS user_id,
             TRY_CAST(regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS DOUBLE) AS rating
      FROM checked WHERE ok),
m AS (SELECT user_id, avg(rating) AS mean_rating FROM r GROUP BY user_id),
s AS (SELECT product_id, max(rating - mean_rating) AS max_norm_rating FROM r JOIN m USING (user_id) GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY round(max_norm_rating, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, max_norm_rating
FROM s ORDER BY round(max_norm_rating, 9) DESC, product_id LIMIT 10
"""


def _point_summary_sql(table: str, labelled: bool) -> str:
    """Per file: lines, valid lines and bad lines of raw point lines, restated in DuckDB SQL."""
    number = r"'\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'"
    finite = r"isfinite(TRY_CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE))"
    coordinate_ok = f"lambda f: coalesce(regexp_full_match(f, {number}) AND {finite}, FALSE)"
    if labelled:
        fields = "string_split(body, ',')"
        coords = "parts[1:len(parts) - 1]"
        extra = (r"AND regexp_full_match(parts[len(parts)], '\s*[+-]?[0-9]+\s*') "
                 r"AND TRY_CAST(regexp_replace(parts[len(parts)], '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL")
    else:
        fields, coords, extra = "string_split(body, ' ')", "parts", ""
    return f"""
WITH lines AS (SELECT file_name, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS body FROM {table}),
split AS (SELECT file_name, body, {fields} AS parts FROM lines),
parsed AS (
  SELECT file_name, len({coords}) AS n,
         body <> '' {extra} AND list_bool_and(list_transform({coords}, {coordinate_ok})) AS ok
  FROM split),
dim AS (SELECT n FROM parsed WHERE ok GROUP BY n ORDER BY count(*) DESC, n LIMIT 1)
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE ok AND n = (SELECT n FROM dim))::BIGINT AS n_valid,
       (count(*) - count(*) FILTER (WHERE ok AND n = (SELECT n FROM dim)))::BIGINT AS n_bad
FROM parsed GROUP BY file_name
"""


PICKUP_FEED_SUMMARY_SQL = _point_summary_sql("pickup_lines", labelled=True)

SCATTER_FEED_SUMMARY_SQL = _point_summary_sql("scatter_lines", labelled=False)
