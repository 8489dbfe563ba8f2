import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from kestrel.sources import points as point_lines
from kestrel.tables import read_with_position


def write_lines(folder, name, rows, files=1, row_group_size=3):
    """Store (file_name, line) rows as a Parquet table, split over ``files`` files in order."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    step = -(-len(rows) // files)
    for i in range(files):
        chunk = rows[i * step:(i + 1) * step]
        table = pa.table({"file_name": [r[0] for r in chunk], "line": [r[1] for r in chunk]})
        pq.write_table(table, f"{folder}/{name}.parquet/part-{i:03d}.parquet", row_group_size=row_group_size)


# Made-up review lines covering the shapes a delivery can hold.
REVIEW_LINES = [
    "product_id,user_id,rating,ts",
    "Q1,R1,5.0,100",
    "Q1,R2, 4.0 ,200\r",
    "Q2,R1,3",
    "Q3,R3,2.5,notanumber,extra",
    "",
    "Q4,R4",
    "Q5,R5,five,1",
    "Q5,R5,NaN,1",
    "Q5,R5,1e400,1",
    "q1,R1 ,1e0, 7 ",
    "Q1,R1,5.0,100",
    ",,1.0,",
    "Q6,R6,4.0.1,5",
]


# Made-up labelled point lines; most have two coordinates.
PICKUP_LINES = [
    "lat,lon,cluster",
    "45.1,7.6,0",
    " 45.2 , 7.7 ,1\r",
    "45.3,7.8,3.0",
    "45.4,abc,1",
    "45.5,7.9",
    "45.6,7.1,8.2,2",
    "",
    "NaN,7.0,1",
    "45.7,7.2,-2",
    "45.1,7.6,0",
]


def test_pickup_lines(spark, scratch):
    write_lines(scratch, "pickups", [("p/a.csv", line) for line in PICKUP_LINES])
    lines = read_with_position(spark, scratch, "pickups")
    good = {r["line_no"]: (r["coords"], r["cluster"]) for r in point_lines.read_pickup_lines(lines).collect()}
    assert good == {2: ([45.1, 7.6], 0), 3: ([45.2, 7.7], 1), 10: ([45.7, 7.2], -2), 11: ([45.1, 7.6], 0)}
    bad = {r["line_no"] for r in point_lines.quarantine_pickup_lines(lines).collect()}
    assert bad == {1, 4, 5, 6, 7, 8, 9}


# Made-up unlabelled point lines; most have three coordinates.
SCATTER_LINES = [
    "1.0 2.0 3.0",
    " 1.5 2.5 3.5 \r",
    "1.0  2.0 3.0",
    "1.0\t2.0\t3.0",
    "1.0,2.0,3.0",
    "1e3 2.0E-1 -3",
    "1.0 2.0",
    "1.0 2.0 3.0 4.0",
    "inf 1 2",
    "",
    "12345678901234567 1 2",
]


def test_scatter_lines(spark, scratch):
    write_lines(scratch, "scatter", [("s/a.txt", line) for line in SCATTER_LINES])
    lines = read_with_position(spark, scratch, "scatter")
    good = {r["line_no"]: r["coords"] for r in point_lines.read_scatter_lines(lines).collect()}
    assert good == {
        1: [1.0, 2.0, 3.0], 2: [1.5, 2.5, 3.5], 6: [1000.0, 0.2, -3.0], 11: [12345678901234567.0, 1.0, 2.0]
    }
    bad = {r["line_no"] for r in point_lines.quarantine_scatter_lines(lines).collect()}
    assert bad == {3, 4, 5, 7, 8, 9, 10}


def test_plain_and_gzip_files_give_the_same_rows(spark, scratch):
    text = "\n".join(SCATTER_LINES) + "\n"
    os.makedirs(f"{scratch}/plain/s")
    os.makedirs(f"{scratch}/gz/s")
    with open(f"{scratch}/plain/s/a.txt", "w") as out:
        out.write(text)
    with gzip.open(f"{scratch}/gz/s/a.txt.gz", "wt") as out:
        out.write(text)
    plain = point_lines.read_point_files(spark, f"{scratch}/plain", "*/*")
    packed = point_lines.read_point_files(spark, f"{scratch}/gz", "*/*")
    rows = lambda df: sorted((r["line_no"], r["line"], r["coords"] if r["reason"] is None else None) for r in df.collect())
    assert rows(plain) == rows(packed)
    assert {r["file_name"] for r in plain.collect()} == {"s/a.txt"}
    assert len(plain.collect()) == len(SCATTER_LINES)
    valid = plain.where(F.col("reason").isNull()).select("line_no").collect()
    assert sorted(r["line_no"] for r in valid) == [1, 2, 6, 11]


def test_a_split_file_keeps_its_line_numbers(spark, scratch):
    folder = f"{scratch}/my files"
    os.makedirs(folder)
    # Made-up lines of uneven length, some empty or ending in a carriage return.
    texts = {name: [f"{name} {i} " + "x" * (i * 7 % 90) if i % 5 else "" for i in range(n)] for name, n in (("a b+c.txt", 900), ("d.txt", 3))}
    texts["d.txt"][1] += "\r"
    for name, rows in texts.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write("\n".join(rows) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        got = sorted(map(tuple, point_lines.read_text_lines(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((name, i, line) for name, rows in texts.items() for i, line in enumerate(rows, 1))


def test_spellings_that_are_no_coordinates(spark):
    # Made-up lines: what Java reads as a double is not always a coordinate.
    texts = ["1 2", "1d 2", "1. 2", ".5 2", "0x1 2", "1e1.5 2", "+1 -2e-3", "1e400 2", "Infinity 2", "1\t 2", "- 2"]
    lines = spark.createDataFrame([("f", t) for t in texts], "file_name string, line string")
    got = point_lines.classify_point_lines(lines, labelled=False).where("reason is null")
    assert sorted(r["line"] for r in got.collect()) == sorted(["1 2", "+1 -2e-3", "1\t 2"])


def test_documents_round_trip_through_text_files(spark, scratch):
    from kestrel.operators import words
    from kestrel.sources.documents import read_documents

    # Made-up documents: a blank one, doubled spaces and a trailing carriage return.
    texts = ["a b", "", "a  c\r", "b"]
    os.makedirs(f"{scratch}/docs")
    with gzip.open(f"{scratch}/docs/part-0.txt.gz", "wt", newline="") as out:
        out.write("\n".join(texts) + "\n")
    docs = read_documents(spark, f"{scratch}/docs")
    assert sorted(r["doc_id"] for r in docs.collect()) == ["part-0.txt.gz:1", "part-0.txt.gz:2", "part-0.txt.gz:3", "part-0.txt.gz:4"]
    memory = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(map(tuple, words.word_counts(docs).collect())) == sorted(map(tuple, words.word_counts(memory).collect()))
    assert words.document_count(docs).first()["n_documents"] == 4


def test_point_files_spread_and_fail_mode(spark, scratch):
    os.makedirs(f"{scratch}/pts")
    with open(f"{scratch}/pts/a.txt", "w") as out:
        out.write("\n".join(SCATTER_LINES) + "\n")
    classified = point_lines.read_point_files(spark, f"{scratch}/pts", partitions=4)
    assert classified.rdd.getNumPartitions() == 4
    assert sorted(r["line_no"] for r in point_lines.valid_points(classified).collect()) == [1, 2, 6, 11]
    with pytest.raises(ValueError):
        point_lines.valid_points(classified, on_error="fail")


@pytest.mark.parametrize(
    "name, reader, quarantine",
    [
        ("pickup_lines", point_lines.read_pickup_lines, point_lines.quarantine_pickup_lines),
        ("scatter_lines", point_lines.read_scatter_lines, point_lines.quarantine_scatter_lines),
    ],
)
def test_every_line_is_read_or_quarantined_once(spark, sf001, name, reader, quarantine):
    from collections import Counter

    lines = read_with_position(spark, sf001, name)
    totals = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
    seen = [(r["file_name"], r["line_no"]) for r in reader(lines).select("file_name", "line_no").collect()]
    seen += [(r["file_name"], r["line_no"]) for r in quarantine(lines).select("file_name", "line_no").collect()]
    assert max(Counter(seen).values()) == 1
    assert sorted(seen) == sorted((f, i) for f, n in totals.items() for i in range(1, n + 1))


def test_loaders_equal_readers(spark, sf001):
    from kestrel.plans import feeds

    same = lambda a, b: sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert same(feeds.load_review_feed(spark, sf001), feeds.read_review_lines(spark, sf001))
    assert same(feeds.load_point_files(spark, sf001), feeds.read_scatter_lines(spark, sf001))


@pytest.mark.parametrize("name, labelled", [("pickup_lines", True), ("scatter_lines", False)])
def test_point_feed_summary_counts_readers(spark, sf001, name, labelled):
    lines = read_with_position(spark, sf001, name)
    summary = {r["file_name"]: r for r in point_lines.point_feed_summary(lines, labelled).collect()}
    reader = point_lines.read_pickup_lines if labelled else point_lines.read_scatter_lines
    valid = {r["file_name"]: r["count"] for r in reader(lines).groupBy("file_name").count().collect()}
    for file_name, row in summary.items():
        assert row["n_valid"] == valid.get(file_name, 0)
        assert row["n_lines"] == row["n_valid"] + row["n_bad"]


@pytest.mark.parametrize("name", ["pickup_feed_summary", "scatter_feed_summary"])
def test_feed_summaries_match_reference_sql(spark, sf001, duck, name):
    from kestrel.plans import feeds
    from tests.helpers import same_rows

    same_rows(getattr(feeds, name)(spark, sf001).collect(), duck.execute(getattr(feeds, f"{name.upper()}_SQL")).fetchall())
