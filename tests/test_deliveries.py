"""Review files delivered again and again. The review lines are made up for the test."""
from kestrel.plans import deliveries

FIRST = [("a", "P1,u1,5.0,1"), ("a", "P2,u1,1.0,2"), ("a", "bad"), ("b", "P1,u2,4.0"), ("b", "P1,u2,4.0")]


def test_files_count_once_and_corrections_replace(spark, scratch):
    def deliver(rows):
        deliveries.deliver_reviews(spark, spark.createDataFrame(rows, "file_name string, line string"), scratch)
        found = deliveries.delivered_lines(spark, scratch).collect()
        return sorted((r["file_name"], r["product_id"], r["rating"]) for r in found if r["reason"] is None), len(found)

    first = [("a", "P1", 5.0), ("a", "P2", 1.0), ("b", "P1", 4.0), ("b", "P1", 4.0)]
    assert deliver(FIRST) == (first, 5)
    assert deliver(FIRST[::-1]) == (first, 5)
    assert deliver(FIRST[3:] + [("c", "P3,u2,1.0")]) == ([*first, ("c", "P3", 1.0)], 6)
    assert deliver([("b", "P9,u2,4.0")]) == ([*first[:2], ("b", "P9", 4.0), ("c", "P3", 1.0)], 5)
