import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.jobs.series_features import (
    calendar_holiday_features,
    lag_rolling_features,
)
from tallycast.jobs.series_features_sql import CALENDAR_HOLIDAY_FEATURES_SQL
from tallycast.jobs.statistical_forecasting import theta_forecast
from tallycast.jobs.table_exploration import cost_outlier_treatment, extreme_quantities
from tallycast.jobs.table_exploration_sql import COST_OUTLIER_TREATMENT_SQL
from tallycast.jobs.training_data import feature_matrix
from tallycast.jobs.training_data_sql import FEATURE_MATRIX_SQL
from tallycast.plans.distribution import Distribution
from tallycast.plans.execution import map_concurrently, materialize, get_checkpoint_dir
from tallycast.plans.joins import broadcast_if_small, join_lookup, join_skewed_lookup
from tallycast.plans.ordering import (
    POSITION,
    SLICE,
    with_running_totals,
    slice_by_range,
    with_random_position,
)
from tests.support import assert_same_rows, physical_plan, run_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def groups() -> dict[str | None, list[float]]:
    rng = np.random.default_rng(1)
    return {
        "hot": rng.lognormal(size=6000).round(3).tolist(),
        "ties": rng.integers(0, 3, 500).astype(float).tolist(),
        None: [-1.0, 2.0, 3.0, 10.0],
        "single": [7.0],
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    edge_case_rows = [
        ("hot", math.nan),
        ("hot", math.inf),
        ("ties", None),
        ("empty", None),
    ]
    return spark.createDataFrame(
        pa.table(dict(zip(["name", "x"], zip(*rows, *edge_case_rows))))
    )


def test_quantiles_are_exact_across_slices(values, groups):
    probabilities = [0, 0.01, 0.25, 0.5, 0.999, 1]
    actual = Distribution(values, "x", ["name"]).quantiles(probabilities).collect()
    assert len(actual) == len(groups) * len(probabilities)
    for row in actual:
        assert row.quantile == pytest.approx(
            np.quantile(groups[row.name], probabilities[row.quantile_no])
        )


def test_summary_matches_numpy_and_keeps_all_null_groups(values, groups):
    actual = {
        row.name: row for row in Distribution(values, "x", ["name"]).summary().collect()
    }
    hot_values = np.array(groups["hot"])
    q1, q3 = np.quantile(hot_values, [0.25, 0.75])
    inliers = hot_values[
        (hot_values >= q1 - 1.5 * (q3 - q1)) & (hot_values <= q3 + 1.5 * (q3 - q1))
    ]
    assert (actual["hot"].n_rows, actual["hot"].n, actual["hot"].n_outliers) == (
        6002,
        6000,
        6000 - len(inliers),
    )
    assert (actual["hot"].whisker_high, actual["hot"].sd_value) == pytest.approx(
        (inliers.max(), hot_values.std(ddof=1))
    )
    assert (actual["empty"].n_rows, actual["empty"].n, actual["empty"].q2) == (
        1,
        0,
        None,
    )
    assert (
        actual["single"].sd_value,
        actual["single"].skewness,
        actual["single"].q1,
    ) == (None, None, 7.0)


def test_hot_key_is_split_across_slices(spark):
    df = spark.range(8000).withColumn(
        "name", F.when(F.col("id") % 10 == 0, "rare").otherwise("hot")
    )
    slice_sizes = slice_by_range(df, ["name"], ["id"]).groupBy(SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < 0.4 * 8000


def test_running_totals_continue_across_slices(spark):
    df = spark.range(3000).withColumn("parity", F.col("id") % 2)
    for row in with_running_totals(
        df, ["parity"], [F.desc("id")], {"ids": F.col("id")}
    ).collect():
        assert (row.running_ids, row.total_ids) == (
            sum(range(row.id, 3000, 2)),
            sum(range(row.parity, 3000, 2)),
        )


def test_random_positions_are_a_permutation_independent_of_partitioning(spark):
    permuted_df = with_random_position(spark.range(1000), "id", purpose="test")
    assert sorted(row[POSITION] for row in permuted_df.collect()) == list(range(1000))
    assert_same_rows(
        with_random_position(spark.range(999, -1, -1, 7), "id", purpose="test"),
        permuted_df,
    )


def test_skewed_lookup_join_handles_hot_cold_null_and_unmatched_keys(spark):
    df = spark.createDataFrame(
        enumerate(["hot"] * 50 + [None] * 20 + ["cold", "unknown"]),
        "id long, name string",
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1, 50), (None, 2, 20), ("cold", 3, 1)],
        "name string, code int, n_rows int",
    )
    actual = (
        join_skewed_lookup(df, lookup_df, ["name"], "code", "id", hot_keys=1)
        .groupBy("name", "code")
        .count()
        .collect()
    )
    assert set(map(tuple, actual)) == {
        ("hot", 1, 50),
        (None, 2, 20),
        ("cold", 3, 1),
        ("unknown", None, 1),
    }


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", {(None, 1): 50, ("cold", 2): 1, ("cold", 3): 1}),
        (
            "left",
            {
                (None, 1): 50,
                ("cold", 2): 1,
                ("cold", 3): 1,
                ("hot stranger", None): 20,
                ("stranger", None): 1,
            },
        ),
        ("left_semi", {(None,): 50, ("cold",): 1}),
        ("left_anti", {("hot stranger",): 20, ("stranger",): 1}),
    ],
)
def test_large_lookup_join_handles_hot_cold_null_and_unmatched_keys(
    spark, with_large_lookups, how, expected
):
    names = [None] * 50 + ["hot stranger"] * 20 + ["cold", "stranger"]
    df = spark.createDataFrame(
        [("mine", name) for name in names], "_group_name string, name string"
    )
    lookup_df = spark.createDataFrame(
        [(None, 1), ("cold", 2), ("cold", 3), ("unused", 4)], "name string, code int"
    )
    actual = Counter(map(tuple, join_lookup(df, lookup_df, ["name"], how).collect()))
    assert actual == {("mine", *row): n_rows for row, n_rows in expected.items()}


def test_lookup_join_keeps_hot_key_distributed_across_partitions(
    spark, with_large_lookups
):
    df = spark.range(0, 8000, numPartitions=8).select(
        (F.col("id") * (F.col("id") % 2)).alias("key")
    )
    joined_df = join_lookup(df, spark.range(8000).toDF("key"), ["key"])
    sizes = [
        row["count"]
        for row in joined_df.select(F.spark_partition_id().alias("no"))
        .groupBy("no")
        .count()
        .collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 2000


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (calendar_holiday_features, CALENDAR_HOLIDAY_FEATURES_SQL),
        (cost_outlier_treatment, COST_OUTLIER_TREATMENT_SQL),
        (feature_matrix, FEATURE_MATRIX_SQL),
    ],
    ids=["holidays", "outliers", "categories"],
)
def test_jobs_match_reference_sql_with_large_lookups(
    spark, tiny_dir, with_large_lookups, job, sql
):
    assert_same_rows(job(spark, tiny_dir), run_sql(tiny_dir, sql))


def test_broadcast_if_small_respects_max_rows(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_materialize_uses_shared_checkpoint_dir(spark):
    assert materialize(spark.range(5)).count() == 5
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])


@pytest.mark.parametrize("job", [lag_rolling_features, theta_forecast])
def test_series_jobs_shuffle_only_to_deduplicate_and_partition_by_series(
    spark, tiny_dir, job
):
    plan = physical_plan(job(spark, tiny_dir))
    assert plan.count("Exchange") == 2
    assert "price" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "5, Partial" in physical_plan(extreme_quantities(spark, tiny_dir))
