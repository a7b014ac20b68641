import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.jobs.inputs_sql import QUANTITIES
from tallycast.jobs.series_features import future_regressor_frame
from tallycast.jobs.table_exploration import (
    column_profile_approx,
    line_value_quartiles_approx,
    target_qq_points,
)
from tallycast.operators.outliers import flag_outliers, outlier_treatments
from tallycast.operators.panel import (
    filter_business_days,
    handle_zeros,
    select_series,
    sort_panel,
)
from tallycast.operators.profiling import drop_missing, qq_points
from tallycast.studies.exploration import explore_table
from tests.support import day, make_panel, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_profile_has_close_distinct_counts_and_exact_missing_counts(
    spark, data_dir
):
    lines = run_sql(
        data_dir,
        "SELECT * REPLACE (if(isfinite(quantity), quantity, NULL) AS quantity) FROM demand_lines",
    )
    profile = column_profile_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == lines.column_names
    for row in profile:
        n_distinct = len(set(lines[row.column_name].drop_null().to_pylist()))
        assert (row.n_rows, row.n_missing) == (
            lines.num_rows,
            lines[row.column_name].null_count,
        )
        assert abs(row.approx_distinct - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    query = f"""WITH {QUANTITIES} SELECT unique_id, list_sort(list(quantity * unit_price)) AS ordered
                FROM quantities WHERE unit_price IS NOT NULL GROUP BY unique_id"""
    sorted_values = {
        row["unique_id"]: row["ordered"] for row in run_sql(data_dir, query).to_pylist()
    }
    actual = line_value_quartiles_approx(spark, data_dir).collect()
    assert len(actual) == len(sorted_values)
    for row in actual:
        values = sorted_values[row.unique_id]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            min_rank = max(math.floor((p - 0.01) * row.n), 1)
            max_rank = min(math.ceil((p + 0.01) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_qq_points_match_numpy(spark, data_dir):
    costs = run_sql(
        data_dir, "SELECT trip_cost FROM deliveries WHERE isfinite(trip_cost)"
    )[0].to_numpy()
    sample = np.percentile(costs, range(1, 100))
    normal = np.array(
        [NormalDist().inv_cdf(percent / 100) for percent in range(1, 100)]
    )
    fitted = np.polyval(np.polyfit(normal, sample, 1), normal)
    r2 = np.corrcoef(normal, sample)[0, 1] ** 2
    expected = np.column_stack([range(1, 100), sample, normal, fitted, np.full(99, r2)])
    np.testing.assert_allclose(
        sorted(target_qq_points(spark, data_dir).collect()), expected, atol=1e-9
    )


def test_qq_points_handle_constant_and_all_missing_columns(spark):
    constant_df = spark.range(10).select(F.lit(0.1).alias("x"))
    assert {row.line_r2 for row in qq_points(constant_df, "x").collect()} == {None}
    assert qq_points(constant_df.withColumn("x", F.lit(math.nan)), "x").count() == 0


def test_explore_table_profiles_arbitrary_schema_and_writes_side_outputs(spark, run):
    columns = [
        "id",
        "id * id AS `unit.price`",
        "id % 2 = 0 AS `is even`",
        "current_date() AS day",
    ]
    df = spark.range(40).selectExpr(*columns)
    report = {
        row.column_name: row for row in explore_table(df, run, keys=["id"]).collect()
    }
    assert {
        name: (row.column_role, row.n_distinct) for name, row in report.items()
    } == {
        "id": ("key", 40),
        "unit.price": ("numeric", 40),
        "is even": ("categorical", 2),
        "day": ("categorical", 1),
    }
    assert (run / "shape.json").read_json()["n_rows"] == 40
    row_counts = {
        "preview": 5,
        "numeric_summary": 1,
        "histograms": 40,
        "category_frequencies": 3,
        "correlations": 1,
    }
    assert {
        name: (run / name).read_frame().count() for name in row_counts
    } == row_counts


@pytest.mark.parametrize(
    "column", ["double(id)", "string(id)", "id + 4611686018427387904"]
)
def test_explore_table_handles_single_column_type(spark, run, column):
    assert explore_table(spark.range(3).selectExpr(column), run).first().n_distinct == 3


def test_ungrouped_outliers_are_clipped_and_nulls_are_preserved(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "x double"
    )
    clipped = flag_outliers(df, "x").select(outlier_treatments("x")["clip"]).collect()
    assert [row[0] for row in clipped] == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_drop_missing_supports_any_and_all(spark):
    df = spark.createDataFrame(
        [(1.0, ""), (math.inf, "a"), (math.nan, None)], "x double, text string"
    )
    assert [drop_missing(df, ["x", "text"], how).count() for how in ("any", "all")] == [
        1,
        2,
    ]


def test_panel_filters(spark):
    panel = make_panel(spark, {"a": [0, 1, -1, 3, 4, 5, 6], "b": [9]}, freq="D")
    weekdays_df = sort_panel(filter_business_days(select_series(panel, ["a"])))
    assert [row.ds for row in weekdays_df.collect()] == [
        day(offset) for offset in range(5)
    ]
    actual = {
        how: [row.y for row in handle_zeros(weekdays_df, how).collect()]
        for how in ("keep", "missing", "drop")
    }
    assert actual == {
        "keep": [0, 1, -1, 3, 4],
        "missing": [None, 1, -1, 3, 4],
        "drop": [1, 3, 4],
    }
    with pytest.raises(ValueError, match="Unknown way"):
        handle_zeros(panel, "ignore")


def test_series_with_incomplete_future_regressors_are_reported(spark, awkward_dir, run):
    regressors_df = future_regressor_frame(spark, awkward_dir, output_dir=run.path)
    reported_ids = {
        row.unique_id for row in (run / "incomplete_series").read_frame().collect()
    }
    assert (
        reported_ids
        == {row.unique_id for row in regressors_df.collect() if not row.series_complete}
        != set()
    )
