"""Jobs that build calendars, features, sliding windows and time-based splits for training forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting.frames import DEFAULT_HORIZON, label_test_periods
from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import finite, coalesce_false
from tallycast.jobs.inputs import REGRESSORS, Inputs
from tallycast.operators import time_features
from tallycast.operators.holidays import (
    HOLIDAY_FLAGS,
    MONTH_BOUNDARY_FLAGS,
    get_distinct_years,
)
from tallycast.operators.panel import PANEL_KEY, join_planned_regressors, future_periods
from tallycast.plans.execution import materialize
from tallycast.sources.storage import RunFolder


def _build_calendar_flags(inputs: Inputs) -> DataFrame:
    days = (
        inputs.demand_loads()
        .select(*PANEL_KEY)
        .union(inputs.table("future_regressors").select(*PANEL_KEY))
    )
    return inputs.calendar().with_day_flags(days.distinct(), get_distinct_years(days))


def holiday_calendar(
    spark: SparkSession, data_dir: str, *, first_year: int = 2024, last_year: int = 2027
) -> DataFrame:
    """Return the national and regional holidays for every catalog series, with their names and weekday."""
    return (
        Inputs(spark, data_dir)
        .calendar()
        .dates(first_year, last_year)
        .withColumn("weekday_no", F.weekday("ds"))
    )


def calendar_holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, seasonal and holiday features for historical and planned dates. All are known in advance."""
    days = time_features.with_calendar(_build_calendar_flags(Inputs(spark, data_dir)))
    return days.select(*PANEL_KEY, *time_features.CALENDAR_FEATURES, *HOLIDAY_FLAGS)


def month_edge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag historical and planned dates that are the month's first or last working day in the series' region."""
    return _build_calendar_flags(Inputs(spark, data_dir)).select(
        *PANEL_KEY, *MONTH_BOUNDARY_FLAGS
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags 1, 5, 10 and 20 and rolling means and standard deviations to the business-day series.

    All features use preceding rows only.
    """
    panel = Inputs(spark, data_dir).panel(Frequency.BUSINESS).select(*PANEL_KEY, "y")
    return time_features.with_rolling(time_features.with_lags(panel))


def future_regressor_frame(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each series' next 14 business days with their planned price and promotion, plus completeness flags.

    The `incomplete_series` table lists the series that cannot be forecast with regressors yet.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "future_regressor_frame", output_dir)
    future = future_periods(inputs.observations(), DEFAULT_HORIZON, Frequency.BUSINESS)
    planned = materialize(
        join_planned_regressors(
            future, inputs.plans().withColumn("price", finite("price")), REGRESSORS
        )
    )
    incomplete = (
        planned.filter(~F.col("is_complete"))
        .groupBy("unique_id")
        .agg(F.count("*").alias("n_incomplete_days"))
    )
    run.write_frames(incomplete_series=incomplete)
    return planned


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 28 past and 14 future business-day values, with the future days' promotion flags."""
    panel = Inputs(spark, data_dir).panel(Frequency.BUSINESS)
    flagged = panel.withColumn("promo", coalesce_false(F.col("promo") == 1).cast("int"))
    return time_features.sliding_windows(flagged, regressors=["promo"])


def scaled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, robust and min-max scaling to each 42-business-day window, fitted on its first 28 values."""
    return time_features.scale_windows(
        time_features.sliding_windows(Inputs(spark, data_dir).panel(Frequency.BUSINESS))
    )


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily row with its membership in the 14-, 30- and 60-day holdout sets and three backtest windows."""
    panel = Inputs(spark, data_dir).panel(Frequency.DAILY).select(*PANEL_KEY, "y")
    return label_test_periods(panel, Frequency.DAILY)
