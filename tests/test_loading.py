import pyarrow as pa
import pyarrow.parquet as pq

from kestrel.plans import loading
from kestrel.sinks import latest_run
from kestrel.tables import read_with_position


def write_feed(folder):
    lines = ["Q1,R1,5.0,1", "bad", "Q2,R2,4.0,2", "Q1,R1,5.0,1"]
    table = pa.table({"file_name": ["r/a.csv"] * len(lines), "line": lines})
    pq.write_table(table, f"{folder}/feed.parquet")


def test_rerun_leaves_exactly_one_copy(spark, scratch):
    write_feed(scratch)
    lines = read_with_position(spark, scratch, "feed")
    target = f"{scratch}/out"
    assert latest_run(spark, target) is None
    first = loading.load_review_lines(spark, lines, target)
    second = loading.load_review_lines(spark, lines, target)
    assert latest_run(spark, target) == second and second > first
    typed = sorted(tuple(r) for r in loading.typed_reviews(spark, target).collect())
    assert typed == [
        ("r/a.csv", 1, "Q1", "R1", 5.0, 1), ("r/a.csv", 3, "Q2", "R2", 4.0, 2), ("r/a.csv", 4, "Q1", "R1", 5.0, 1)
    ]
    bad = [tuple(r) for r in loading.quarantined_lines(spark, target).collect()]
    assert bad == [("r/a.csv", 2, "bad", "fewer than 3 fields")]


def test_unpublished_run_is_invisible(spark, scratch):
    write_feed(scratch)
    lines = read_with_position(spark, scratch, "feed")
    target = f"{scratch}/out"
    run = loading.load_review_lines(spark, lines, target)
    # A run that stopped before publishing leaves a folder without a marker.
    lines.limit(1).write.parquet(f"{target}/run-99999999T999999999999-stopped/lines/kind=typed")
    assert latest_run(spark, target) == run
    assert loading.typed_reviews(spark, target).count() == 3


def test_point_load_spreads_partitions(spark, scratch):
    lines = ["1 2 3", "4 5 6", "x", "7 8 9"]
    pq.write_table(pa.table({"file_name": ["s/a.txt"] * 4, "line": lines}), f"{scratch}/pts.parquet")
    target = f"{scratch}/pout"
    loading.load_point_lines(spark, read_with_position(spark, scratch, "pts"), target, partitions=2)
    got = sorted((r["line_no"], r["coords"]) for r in loading.typed_points(spark, target).collect())
    assert got == [(1, [1.0, 2.0, 3.0]), (2, [4.0, 5.0, 6.0]), (4, [7.0, 8.0, 9.0])]


def test_reading_before_anything_is_published_fails_clearly(spark, scratch):
    import pytest

    from kestrel.sinks import read_published

    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{scratch}/nothing", "lines", "a int")


def test_shared_folder_comes_from_the_session(spark):
    from kestrel.session import new_run_id, shared_dir

    folder = shared_dir(spark)
    assert folder and folder.rstrip("/") == folder
    first, second = new_run_id(), new_run_id()
    assert first != second and first.startswith("run-")
