import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kestrel.operators import words
from kestrel.sinks import last_of
from kestrel.streaming import product_scores, profile_labels, review_ingest, word_counts
from tests.helpers import same_rows


def drop_docs(folder, name, rows):
    table = pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_word_counts_survive_a_restart(spark, scratch):
    source, target, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(source)
    first = [(1, "a b  a"), (2, "")]
    second = [(3, "b c"), (4, " a")]
    drop_docs(source, "part-1", first)
    word_counts.start_word_counts(spark, source, target, checkpoint).awaitTermination()
    drop_docs(source, "part-2", second)
    word_counts.start_word_counts(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    word_counts.start_word_counts(spark, source, target, checkpoint).awaitTermination()
    docs = spark.createDataFrame(first + second, "doc_id bigint, text string")
    same_rows(word_counts.current_word_counts(spark, target).collect(), words.word_counts(docs).collect())


REVIEWS = [
    (1, "pA", "u1", 5.0), (2, "pB", "u1", 1.0), (3, "pA", "u2", 2.0), (4, "pC", "u2", None),
    (5, "pB", "u3", 4.0), (6, "pC", "u1", 3.0), (7, "pA", "u3", 1.0), (8, "pD", "u2", 4.0),
]


def drop_reviews(folder, name, rows):
    table = pa.table({
        "review_id": [r[0] for r in rows], "product_id": [r[1] for r in rows], "user_id": [r[2] for r in rows],
        "rating": pa.array([r[3] for r in rows], pa.float64()), "ts": pa.array([None] * len(rows), pa.int64()),
        "loaded_at": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    target = f"{scratch}/out"
    schema = "product_id string, user_id string, rating double"
    batch0 = spark.createDataFrame([("pA", "u1", 5.0), ("pB", "u1", 1.0)], schema)
    batch1 = spark.createDataFrame([("pA", "u2", 2.0), ("pB", "u1", 3.0)], schema)
    product_scores.fold_batch(spark, batch0, 0, target)
    product_scores.fold_batch(spark, batch1, 1, target)
    product_scores.fold_batch(spark, batch1, 1, target)
    got = {r["product_id"]: r["max_norm_rating"] for r in product_scores.current_product_scores(spark, target).collect()}
    assert got == {"pA": 2.0, "pB": 0.0}


# Made-up review lines, including bad ones, as they might arrive in files.
FILE_A = ["Q1,R1,5.0,1", "header,user,rating", "Q2,R1,3.0,2\r"]
FILE_B = ["", "Q1,R2,4.0", "Q1,R1,5.0,1"]


def test_newest_run_is_found_among_many():
    for n in (0, 1, 2, 5, 8, 1000, 4097):
        asked = []
        assert last_of(lambda i: asked.append(i) or (i if i < n else None)) == ((n - 1, n - 1) if n else (-1, None))
        assert len(asked) <= 2 * n.bit_length() + 2


def test_a_large_text_file_is_split_and_numbered(spark, scratch):
    """Made-up review lines, more than one split of the file holds."""
    os.makedirs(f"{scratch}/in/reviews")
    lines = [f"Q{i},R{i % 9},{i % 5}.0,{i}" if i % 10 else "bad" for i in range(20_000)]
    with open(f"{scratch}/in/reviews/a.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        review_ingest.start_review_ingest(spark, f"{scratch}/in", "*/*", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {r["line_no"]: r["product_id"] for r in review_ingest.ingested_reviews(spark, f"{scratch}/out").collect()}
    assert found == {i + 1: f"Q{i}" for i in range(20_000) if i % 10}
    assert review_ingest.ingest_quarantine(spark, f"{scratch}/out").count() == 2_000


def test_word_counts_notice_a_rewritten_table(spark, scratch):
    from kestrel.plans import streams

    for mode, texts in (("overwrite", ["a b"]), ("append", ["b"]), ("overwrite", ["c"])):
        docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
        docs.write.mode(mode).parquet(f"{scratch}/corpus_lines.parquet")
        want = words.word_counts(spark.read.parquet(f"{scratch}/corpus_lines.parquet")).collect()
        same_rows(streams.streaming_word_counts(spark, scratch).collect(), want)


def test_registered_word_count_stream_matches_reference_sql(spark, sf001, duck):
    from kestrel.plans import streams

    for _ in range(2):
        got = streams.streaming_word_counts(spark, sf001).collect()
    same_rows(got, duck.execute(words.WORD_COUNTS_SQL).fetchall())


def drop_profiles(folder, number, rows):
    names = ["line_id", "file_name", "line"]
    pq.write_table(pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)}), f"{folder}/part-{number}.parquet")


def test_profile_labels_are_the_same_when_stopped_between_files(spark, scratch):
    """Made-up profiles of 3 hours, with bad lines; the later files hold values that would move the centers."""
    files = [[(f * 100 + i, f"p{f}", f"{i % 4 * 10 + f} {i % 3} {i}") for i in range(20)] + [(f * 100 + 50, f"p{f}", "1 2")] for f in range(4)]
    results = []
    for name, stops in (("whole", [4]), ("stopped", [1, 3, 3, 4])):
        source, target = f"{scratch}/{name}/in", f"{scratch}/{name}/out"
        os.makedirs(source)
        arrived = 0
        for upto in stops:
            for f in range(arrived, upto):
                drop_profiles(source, f, files[f])
            arrived = upto
            profile_labels.start_profile_labels(
                spark, source, target, f"{scratch}/{name}/ck", k=3, files_per_batch=1 if name == "stopped" else None
            ).awaitTermination()
        results.append(sorted(map(tuple, profile_labels.labelled_profiles(spark, target).collect())))
        assert sorted(r["line_id"] for r in profile_labels.profile_quarantine(spark, target).collect()) == [50, 150, 250, 350]
    assert results[0] == results[1] and [r[0] for r in results[0]] == [r[0] for rows in files for r in rows[:-1]]
