import time

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tallycast.learning.boosting import BoostingSettings
from tallycast.learning.fitting import TrainingSet
from tallycast.plans import execution


@pytest.fixture(scope="module")
def examples(spark) -> TrainingSet:
    """Return a training set that uses about 220 kB of cache per fit."""
    columns = {
        "features": array_to_vector(F.array(F.col("id") / 2)),
        "label": F.col("id") / 3,
        "weight": F.lit(1.0),
    }
    return TrainingSet.prepare(spark.range(1_000).withColumns(columns), ["id"], 1)


@pytest.mark.parametrize(
    ("capacity", "side_by_side"), [(1, 1), (500_000, 2), (10**9, 4)]
)
def test_cache_capacity_limits_concurrent_fits(
    spark, examples, monkeypatch, capacity, side_by_side
):
    (model,) = examples.fit(BoostingSettings(1)).models
    active_fits, active_counts = [], []

    def slow_fit(estimator, df):
        active_fits.append(estimator)
        time.sleep(1)
        active_counts.append(len(active_fits))
        active_fits.pop()
        return model

    monkeypatch.setattr(execution, "cache_capacity", lambda _: capacity, raising=False)
    monkeypatch.setattr(GBTRegressor, "_fit", slow_fit)
    execution.map_concurrently(spark, examples.fit, [BoostingSettings(1)] * 4)
    assert (len(active_counts), max(active_counts)) == (4, side_by_side)


def test_failed_action_releases_cache_reservation(spark, monkeypatch):
    monkeypatch.setattr(
        execution, "cache_capacity", lambda _: pytest.fail("The room is still taken.")
    )
    budget = execution.CacheBudget()
    for _ in range(2):
        with pytest.raises(KeyError), budget.reserve(spark, 1):
            raise KeyError


def test_local_cache_capacity_is_a_fraction_of_jvm_heap(spark):
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert 0.2 * max_heap_bytes < execution.cache_capacity(spark) < 0.3 * max_heap_bytes
