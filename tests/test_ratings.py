import pytest
from kestrel.plans import feeds
from kestrel.plans import reviews as review_jobs
from tests.helpers import same_rows

SCHEMA = "review_id bigint, product_id string, user_id string, rating double"

# Hand-made reviews: ties, a repeated review, a one-review user and a negative best score.
F1 = [
    (1, "pA", "u1", 5.0), (2, "pB", "u1", 1.0), (3, "pC", "u1", 3.0),
    (4, "pA", "u2", 2.0), (5, "pD", "u2", 4.0),
    (6, "pE", "u3", 5.0),
    (7, "pB", "u4", 1.0), (8, "pB", "u4", 2.0), (9, "pF", "u4", 3.0),
    (10, "pG", "u5", 1.0), (11, "pA", "u5", 5.0),
]


@pytest.fixture()
def f1(spark):
    return spark.createDataFrame(F1, SCHEMA)


@pytest.mark.parametrize(
    "job, sql",
    [
        (feeds.top_products_report, feeds.TOP_PRODUCTS_REPORT_SQL),
        (feeds.review_feed_summary, feeds.REVIEW_FEED_SUMMARY_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, sf001, duck, job, sql):
    same_rows(job(spark, sf001).collect(), duck.execute(sql).fetchall())


def test_plan_aggregates_partially_and_prunes_columns(spark, sf001):
    plan = review_jobs.top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "partial_max" in plan
    read = review_jobs.max_normalized_ratings(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "loaded_at" not in read and ",ts:" not in read
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
