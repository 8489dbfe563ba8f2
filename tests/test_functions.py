import numpy as np
import pyarrow as pa
import pytest

from kestrel.functions import vectors
from kestrel.session import persist_for_reuse


def test_nearest_center_in_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    points, centers = rng.normal(size=(50, 64)), rng.normal(size=(7, 64))
    want = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
    assert (vectors.nearest(points, centers) == want).all()
    monkeypatch.setattr(vectors, "DISTANCES_AT_ONCE", 20)
    assert (vectors.nearest(points, centers) == want).all()


def test_points_of_another_dimension_are_refused():
    with pytest.raises(ValueError):
        vectors.as_matrix(pa.array([[1.0, 2.0], [3.0]]), 2)


def test_persisting_a_shuffled_input_starts_no_job(spark):
    shuffled = spark.range(100).repartition(3).selectExpr("id", "id % 3 AS g").groupBy("g").count()
    spark.sparkContext.setJobGroup("persisting", "")
    persisted = persist_for_reuse(shuffled, ["g"])
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("persisting")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    persisted.unpersist()
    assert not started
