"""Jobs that generate and evaluate the baseline forecasts used to benchmark other models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting import baselines
from tallycast.forecasting.backtest import window_errors
from tallycast.forecasting.frames import (
    extend,
    hold_out_last,
    is_target,
    rolling_origins,
)
from tallycast.functions.accuracy import measures
from tallycast.functions.dates import Frequency
from tallycast.functions.reshape import explode_entries
from tallycast.jobs.inputs import Inputs
from tallycast.operators.panel import fill_zero, to_panel

DAILY = Frequency.DAILY
WEEK = DAILY.season_length


def seasonal_naive_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a weekly seasonal naive forecast on the last 14 days of daily shipped quantity per return flag.

    The `origin` forecast mode uses no holdout data, so it is the fair benchmark for other
    models. The `rolling` mode uses the actual from a week earlier, even if it is in the holdout.
    """
    shipments = to_panel(
        Inputs(spark, data_dir).table("lineitem"),
        "l_returnflag",
        "l_shipdate",
        "l_quantity",
    )
    modes = {
        "origin": baselines.last_season_repeated(WEEK),
        "rolling": baselines.one_season_earlier(WEEK),
    }
    return (
        hold_out_last(fill_zero(shipments, DAILY), DAILY, min_history=WEEK)
        .withColumns(modes)
        .filter(is_target())
        .select(
            "unique_id",
            "y",
            explode_entries(
                {mode: F.col(mode) for mode in modes}, "forecast_mode", "yhat"
            ),
        )
        .groupBy("unique_id", "forecast_mode")
        .agg(*measures("mae", "rmse", "mape"))
    )


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 days of each daily series with the naive, seasonal naive, mean and median baselines."""
    forecast_frame = extend(Inputs(spark, data_dir).panel(DAILY), DAILY)
    return baselines.forecast_baselines(forecast_frame, WEEK).select(
        "unique_id", "model_name", "ds", "yhat"
    )


def prior_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 days of each series from the same ISO week and weekday of the prior year."""
    return baselines.prior_year(Inputs(spark, data_dir).observations())


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four baselines on each series' last three 14-day windows; `mae_sd` measures their stability."""
    keys = ["unique_id", "window_no", "cutoff"]
    backtest_windows = rolling_origins(
        Inputs(spark, data_dir).panel(DAILY), DAILY, min_history=WEEK
    )
    forecasts = baselines.forecast_baselines(
        backtest_windows, WEEK, keys=keys
    ).withColumn("fallback", F.lit(False))
    errors = window_errors(forecasts, ["unique_id", "model_name"])
    return errors.select(
        "unique_id",
        "model_name",
        "window_no",
        "cutoff",
        "mae",
        "rmse",
        "mape",
        "mae_sd",
    )


def outlier_impact_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-series holdout MAE of weekday means with training outliers kept, removed, clipped or replaced."""
    holdout_frame = hold_out_last(
        Inputs(spark, data_dir).panel(DAILY), DAILY, min_history=WEEK
    )
    return baselines.outlier_impact(holdout_frame).select(
        "unique_id", "treatment", "n_outliers", "mae"
    )
