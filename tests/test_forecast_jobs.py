"""Test forecasting jobs against brute-force references where results are exact, and by holdout accuracy otherwise."""

from functools import cache

import numpy as np
import pandas as pd
import pytest
from tallycast.jobs import statistical_forecasting as statistical
from tallycast.jobs.inputs_sql import BUSINESS_PANEL, DAILY_PANEL
from tallycast.jobs.series_features_sql import FUTURE_REGRESSOR_FRAME_SQL
from tests.support import collect_by_series, run_sql, to_pandas


@cache
def series_in(data_dir: str, week: int) -> dict[str, pd.DataFrame]:
    panel = run_sql(
        data_dir,
        f"WITH {BUSINESS_PANEL if week == 5 else DAILY_PANEL} FROM panel ORDER BY ds",
    ).to_pandas()
    return dict(list(panel.groupby("unique_id")))


def holdout_keys(
    data_dir: str, min_history: int, common_cutoff: bool = False, week: int = 5
) -> list[tuple]:
    series = series_in(data_dir, week)
    cutoff = np.busday_offset(
        max(rows.ds.max() for rows in series.values()), -14, roll="backward"
    ).item()
    keys = []
    for series_id, rows in series.items():
        holdout = rows[rows.ds > cutoff] if common_cutoff else rows.tail(14)
        if len(rows) - len(holdout) >= min_history:
            keys += [(series_id, day, y) for day, y in zip(holdout.ds, holdout.y)]
    return sorted(keys)


def get_forecast_keys(forecasts: pd.DataFrame) -> list[tuple]:
    assert np.isfinite(forecasts.yhat).all()
    return sorted(zip(forecasts.unique_id, forecasts.ds, forecasts.y))


def relative_mae_vs_last_week(
    forecasts: pd.DataFrame, data_dir: str, week: int = 5
) -> float:
    baseline_errors = []
    for series_id, holdout in forecasts.sort_values("ds").groupby("unique_id"):
        rows = series_in(data_dir, week)[series_id]
        baseline_errors += list(
            holdout.y
            - np.resize(rows.y[rows.ds < holdout.ds.min()].tail(week), len(holdout))
        )
    return (forecasts.y - forecasts.yhat).abs().mean() / np.abs(baseline_errors).mean()


def fit_min_norm_least_squares(features: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(features - features.mean(axis=0), rcond=1e-11) @ (
        y - y.mean()
    )


def check_orders(forecasts: pd.DataFrame) -> None:
    assert (np.stack(forecasts.model_order) <= [5, 2, 5, 2, 1, 2]).all()


def check_forms(forecasts: pd.DataFrame) -> None:
    assert forecasts.model_form.str.fullmatch("[AM],(N|A|Ad),[NAM]").all()
    for _, no_trend in (
        forecasts[forecasts.model_form.str.contains(",N,")]
        .sort_values("ds")
        .groupby("unique_id")
    ):
        np.testing.assert_allclose(no_trend.yhat[5:], no_trend.yhat[:-5])


def check_alpha(forecasts: pd.DataFrame) -> None:
    assert forecasts.alpha.between(0, 1).all()


def check_components(forecasts: pd.DataFrame) -> None:
    components = forecasts[["trend", "seasonal", "regressors", "autoregression"]]
    np.testing.assert_allclose(components.sum(axis=1), forecasts.yhat)


@pytest.mark.parametrize(
    ("job", "check_details"),
    [
        (statistical.sarimax_forecast, None),
        (statistical.auto_arima_forecast, check_orders),
        (statistical.auto_ets_forecast, check_forms),
        (statistical.theta_forecast, check_alpha),
        (statistical.ces_forecast, None),
        (statistical.additive_forecast, check_components),
    ],
)
def test_statistical_jobs_cover_every_series_and_beat_the_baseline(
    spark, awkward_dir, small_dir, job, check_details
):
    for data_dir in (awkward_dir, small_dir):
        forecasts = to_pandas(job(spark, data_dir))
        assert get_forecast_keys(forecasts) == holdout_keys(data_dir, min_history=5)
        for detail_col in forecasts.columns.difference(
            ["unique_id", "ds", "y", "yhat", "fallback"]
        ):
            assert forecasts[detail_col].isna().equals(forecasts.fallback)
        if check_details:
            check_details(forecasts[~forecasts.fallback])
    assert forecasts.fallback.mean() < 0.1
    assert relative_mae_vs_last_week(forecasts, small_dir) < 0.9


def test_ols_forecasts_match_pseudoinverse_solution(spark, awkward_dir, small_dir):
    for data_dir in (awkward_dir, small_dir):
        actual = collect_by_series(statistical.ols_forecast(spark, data_dir))
        assert set(actual) == {
            series_id
            for series_id, rows in series_in(data_dir, 5).items()
            if len(rows) >= 24
        }
        for series_id, forecast in actual.items():
            rows = series_in(data_dir, 5)[series_id]
            weekday_dummies = np.array([day.weekday() for day in rows.ds])[
                :, None
            ] == np.arange(1, 5)
            x = np.column_stack(
                [np.arange(len(rows)), weekday_dummies, rows.promo == 1]
            )
            y = rows.y.to_numpy()[:-14]
            expected = y.mean() + (
                x[-14:] - x[:-14].mean(axis=0)
            ) @ fit_min_norm_least_squares(x[:-14], y)
            np.testing.assert_allclose(forecast, expected, atol=1e-7)


def test_linear_feature_importance_matches_pseudoinverse_solution(spark, awkward_dir):
    actual = to_pandas(statistical.forecast_feature_importance(spark, awkward_dir))
    assert set(actual.unique_id) == {
        series_id
        for series_id, rows in series_in(awkward_dir, 7).items()
        if len(rows) >= 42
    }
    for series_id, importance in actual.groupby("unique_id"):
        rows = series_in(awkward_dir, 7)[series_id]
        days = pd.to_datetime(rows.ds).dt
        columns = {
            "weekend": days.weekday > 4,
            "december": days.month == 12,
            "promo": rows.promo == 1,
        }
        x = pd.DataFrame(
            columns | {"trend": range(len(rows)), "y_lag_7": rows.y.shift(7)}
        )[7:].astype(float)
        scaled = (
            (x / x.std())
            .loc[:, x.nunique() > 1]
            .reindex(columns=importance.feature, fill_value=0.0)
        )
        abs_coefs = np.abs(
            fit_min_norm_least_squares(scaled.to_numpy(), rows.y.to_numpy()[7:])
        )
        expected = abs_coefs / abs_coefs.sum() if abs_coefs.sum() > 1e-9 else np.nan
        np.testing.assert_allclose(importance.importance, expected, atol=1e-7)


def test_sarimax_order_tuning_selects_lowest_mae_and_writes_forecast(
    spark, awkward_dir, run
):
    trials = to_pandas(
        statistical.sarimax_order_tuning(spark, awkward_dir, output_dir=run.path)
    )
    eligible_ids = {
        series_id
        for series_id, rows in series_in(awkward_dir, 5).items()
        if len(rows) >= 70
    }
    assert len(trials) == 32 * len(eligible_ids)
    for series_id, rows in trials.sort_values(list(statistical.ORDER_GRID)).groupby(
        "unique_id"
    ):
        y = series_in(awkward_dir, 5)[series_id].y.to_numpy()
        naive_errors = [
            y[-offset:][:14] - np.resize(y[:-offset][-5:], 14)
            for offset in (42, 28, 14)
        ]
        assert rows.mae.iloc[0] == pytest.approx(np.abs(naive_errors).mean())
        assert rows.index[rows.is_best].tolist() == [rows.mae.idxmin()]
    assert set(collect_by_series((run / "forecast").read_frame())) == eligible_ids


def test_auto_forecast_beats_the_baseline_and_is_queryable_from_sql(
    spark, small_dir, run
):
    rows = to_pandas(
        statistical.auto_forecast_all_series(spark, small_dir, output_dir=run.path)
    )
    evaluation = rows[rows.phase == "evaluation"]
    forecast = rows[rows.phase == "forecast"]
    assert get_forecast_keys(evaluation) == holdout_keys(
        small_dir, min_history=28, week=7
    )
    assert relative_mae_vs_last_week(evaluation, small_dir, week=7) < 0.9
    assert forecast.y.isna().all() and np.isfinite(forecast.yhat).all()
    assert (
        spark.sql("SELECT * FROM demand_forecast").count()
        == len(forecast)
        == 14 * len(series_in(small_dir, 7))
    )
    metrics = to_pandas((run / "evaluation_metrics").read_frame())
    assert metrics.method.count() == len(series_in(small_dir, 7))
    assert (
        metrics.mae.count()
        == metrics.evaluated_method.count()
        == evaluation.unique_id.nunique()
    )


def test_auto_forecast_is_exact_for_constant_and_cyclic_series(spark, awkward_dir):
    mae_by_series = (
        to_pandas(statistical.auto_forecast_metrics(spark, awkward_dir))
        .set_index("unique_id")
        .mae
    )
    assert mae_by_series[["constant", "cycle", "zeros"]].tolist() == [0, 0, 0]


def test_auto_forecast_handles_single_series_and_returns_empty_for_unknown_id(
    spark, small_dir, run
):
    rows = to_pandas(
        statistical.auto_forecast_single_series(spark, small_dir, output_dir=run.path)
    )
    evaluation = rows[rows.phase == "evaluation"].assign(unique_id="flour_0000000")
    assert (
        len(rows) == 28 and relative_mae_vs_last_week(evaluation, small_dir, week=7) < 1
    )
    assert to_pandas(
        (run / "feature_importance").read_frame()
    ).importance.sum() == pytest.approx(1)
    assert (
        statistical.auto_forecast_single_series(
            spark, small_dir, unique_id="no such series"
        ).count()
        == 0
    )


def test_is_planned_flags_days_with_complete_future_regressors(spark, small_dir):
    forecasts = to_pandas(statistical.planned_regressor_forecast(spark, small_dir))
    assert (
        len(forecasts) == 14 * len(series_in(small_dir, 5))
        and np.isfinite(forecasts.yhat).all()
    )
    joined = forecasts.merge(run_sql(small_dir, FUTURE_REGRESSOR_FRAME_SQL).to_pandas())
    assert joined.is_planned.equals(joined.is_complete)
    relative_yhat = joined.yhat / joined.groupby("unique_id").yhat.transform("mean")
    assert relative_yhat[joined.promo == 1].mean() > 1.05


def test_out_of_time_accuracy_scores_only_days_with_actuals(spark, small_dir):
    metrics = to_pandas(statistical.out_of_time_accuracy(spark, small_dir)).set_index(
        "model_name"
    )
    is_latest = (
        "row_number() OVER (PARTITION BY unique_id, ds ORDER BY loaded_at DESC) = 1"
    )
    actuals = run_sql(
        small_dir, f"FROM later_demand QUALIFY {is_latest} AND isfinite(y)"
    ).to_pandas()
    end_dates = {
        series_id: rows.ds.max() for series_id, rows in series_in(small_dir, 5).items()
    }
    horizon_keys = {
        (series_id, day)
        for series_id, end in end_dates.items()
        for day in np.busday_offset(end, range(1, 15)).tolist()
    }
    assert set(metrics.n) == {
        len(horizon_keys.intersection(zip(actuals.unique_id, actuals.ds)))
    }
    assert metrics.mae["with_plans"] < metrics.mae["baseline"]


def test_every_article_gets_a_monthly_forecast(spark, awkward_dir):
    forecasts = to_pandas(
        statistical.monthly_ets_forecast(spark, awkward_dir, months=3)
    )
    assert (
        set(forecasts.groupby("unique_id").ds.nunique()) == {3}
        and np.isfinite(forecasts.yhat).all()
    )
    assert {day.day for day in forecasts.ds} == {1}


def test_statistical_methods_beat_the_baseline_in_every_window(spark, small_dir):
    metrics = to_pandas(statistical.statistical_backtest(spark, small_dir))
    metrics = metrics.pivot(index="window_no", columns="model_name")
    assert metrics.mae.idxmax(axis=1).tolist() == ["seasonal_naive"] * 3
    assert (metrics.n.nunique(axis=1) == 1).all() and metrics.n.shape == (3, 8)
    np.testing.assert_allclose(metrics.mae_sd.iloc[0], metrics.mae.std(ddof=0))
    assert (metrics.n_fallback < metrics.n / 10).all(axis=None)
