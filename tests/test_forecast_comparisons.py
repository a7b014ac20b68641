"""Test backtests, tuning, ensembles and forecast grains against values computed by hand or in plain Python."""

from datetime import date, datetime

import numpy as np
import pytest

from tallycast.forecasting.auto import AutoForecastModel
from tallycast.forecasting.frames import extend
from tallycast.forecasting.methods import BestOf
from tallycast.functions.dates import Frequency
from tallycast.jobs import statistical_forecasting as statistical
from tests.support import assert_same_rows, day, make_panel, run_sql, to_pandas

ORDER_LINE_SCHEMA = (
    "line_id long, unique_id string, ordered_at timestamp_ntz, quantity double"
)
FORECAST_ACTUAL_SCHEMA = (
    "unique_id string, ds date, model_name string, cutoff date, yhat double, y double"
)


def test_metrics_are_attributed_to_the_evaluated_method(spark):
    series = {
        "steps up": np.r_[np.zeros(66), np.full(18, 450.0)],
        "too short": [1.0, 2.0],
    }
    model = AutoForecastModel.fit(
        make_panel(spark, series, "D"), "ds", "y", "unique_id"
    )
    rows = {row.unique_id: row for row in model.evaluation_metrics().collect()}
    assert rows.keys() == series.keys() and (
        rows["too short"].evaluated_method,
        rows["too short"].mae,
    ) == (None, None)
    # With the last 14 days held out, SeasonalMedian wins the tie with LastValue and misses the entire level shift.
    assert (
        rows["steps up"].method,
        rows["steps up"].evaluated_method,
        rows["steps up"].mae,
    ) == (
        "LastValue",
        "SeasonalMedian",
        450,
    )


def test_saved_model_matches_full_history_forecast_without_storing_full_history(
    spark, run
):
    noise = np.random.default_rng(0).normal(size=(4, 403))
    seasonal = np.resize([9.0, 2, 0, 4, -3, -5, -7], 403)
    series = {
        "trend": np.arange(403) + seasonal + noise[0],
        "walk": noise[1].cumsum(),
        "flat": 50 + seasonal + noise[2],
    }
    panel = make_panel(spark, series | {"short": noise[3, :2]}, "D")
    AutoForecastModel.fit(panel, "ds", "y", "unique_id").save(run)
    model = AutoForecastModel.load(run)
    expected_df = BestOf(7, candidates=model.fitted.method.candidates).forecast(
        extend(panel, Frequency.DAILY, 45)
    )
    assert_same_rows(model.forecast(45), expected_df.select("unique_id", "ds", "yhat"))
    assert model.last_season.count() == 3 * 7 + 2


def test_monthly_forecast_ignores_incomplete_month(spark, tmp_path):
    def run_forecast(name: str, orders: list[tuple]):
        lines_df = spark.createDataFrame(
            [(line_id, *order) for line_id, order in enumerate(orders)],
            ORDER_LINE_SCHEMA,
        )
        lines_df.write.parquet(f"{tmp_path}/{name}/demand_lines.parquet")
        return statistical.monthly_ets_forecast(spark, f"{tmp_path}/{name}", months=2)

    orders = [
        ("steady", datetime(2024, month, 30 - 2 * (month == 2)), 100.0 + month)
        for month in range(1, 12)
    ]
    orders += [("lapsed", datetime(2024, 3, 1), 5.0)]
    expected = run_forecast("complete", orders).toArrow()
    assert_same_rows(
        run_forecast("unfinished", [*orders, ("steady", datetime(2024, 12, 20), 3.0)]),
        expected,
    )
    assert (
        sorted(expected["ds"].to_pylist())
        == [date(2024, 12, 1)] * 2 + [date(2025, 1, 1)] * 2
    )


def test_categories_are_forecast_directly_and_bottom_up(
    spark, awkward_dir, small_dir, run
):
    holdout_sql = """
        WITH lines AS (
            SELECT DISTINCT line_id, unique_id, category, ordered_at::DATE AS ds, quantity
            FROM demand_lines JOIN series_catalog USING (unique_id) WHERE isfinite(quantity) AND ds IS NOT NULL
        )
        SELECT sum(quantity) FILTER (ds > cutoff) AS y, count(DISTINCT unique_id) AS n_articles
        FROM (SELECT *, max(ds) OVER () - 14 AS cutoff, min(ds) OVER (PARTITION BY unique_id) AS first_ds FROM lines)
        WHERE first_ds <= cutoff"""
    for data_dir in (awkward_dir, small_dir):
        actual = to_pandas(
            statistical.category_forecast_comparison(
                spark, data_dir, output_dir=run.path
            )
        )
        (expected,) = run_sql(data_dir, holdout_sql).to_pylist()
        assert (actual.y.sum(), actual.n_articles.sum()) == pytest.approx(
            (expected["y"], 14 * expected["n_articles"])
        )
        assert to_pandas(
            (run / "article_forecasts").read_frame()
        ).yhat.sum() == pytest.approx(actual.yhat_summed.sum())
        single_article = actual[actual.n_articles == 1]
        np.testing.assert_allclose(
            single_article.yhat_direct, single_article.yhat_summed
        )
    pooled_mae = (
        to_pandas((run / "comparison").read_frame().filter("is_pooled"))
        .set_index("grain")
        .mae
    )
    assert pooled_mae["direct"] == pytest.approx(
        (actual.y - actual.yhat_direct).abs().mean()
    )
    assert pooled_mae.max() < 1.25 * pooled_mae["baseline"]
