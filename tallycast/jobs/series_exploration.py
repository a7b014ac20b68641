"""Jobs for exploratory analysis of the daily demand series before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting.decomposition import decompose, strengths
from tallycast.functions.dates import Frequency
from tallycast.jobs.inputs import Inputs
from tallycast.operators import outliers, series_profile
from tallycast.operators.holidays import get_distinct_years
from tallycast.operators.panel import PANEL_KEY, with_imputation_candidates, find_gaps
from tallycast.sources.storage import RunFolder


def series_exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile each series: date range, gaps, missing and zero values, distribution, trend and outliers.

    `overview.json` records the feed's row count, date range and number of series.
    """
    loads = Inputs(spark, data_dir).demand_loads()
    run = RunFolder.create(spark, "series_exploration_report", output_dir)
    run.report("overview", **series_profile.panel_overview(loads).first().asDict())
    return series_profile.explore_series(loads, "loaded_at")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each series and weekday."""
    return series_profile.weekday_boxes(Inputs(spark, data_dir).observations())


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' monthly means with the same month across all years and in the previous year."""
    return series_profile.year_over_year(Inputs(spark, data_dir).observations())


def series_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing days, business days and months within each series."""
    return find_gaps(Inputs(spark, data_dir).observations())


def gap_fill_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing days in each daily series, with one column per method: median, forward fill and zero fill."""
    return with_imputation_candidates(
        Inputs(spark, data_dir).observations(), Frequency.DAILY
    )


def series_outlier_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IQR and z-score outliers, and add columns with the IQR outliers removed, clipped or replaced."""
    treatments = outliers.outlier_treatments("y")
    return outliers.flag_series_outliers(Inputs(spark, data_dir).observations()).select(
        *PANEL_KEY,
        "y",
        "iqr_outlier",
        "z_outlier",
        treatments["remove"].alias("y_removed"),
        treatments["clip"].alias("y_clipped"),
        treatments["replace"].alias("y_replaced"),
    )


def outlier_event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each IQR outlier with the special events and holidays on its date; `explained` is true if any match."""
    inputs = Inputs(spark, data_dir)
    outlier_days = (
        outliers.flag_series_outliers(inputs.observations())
        .filter("iqr_outlier")
        .select(*PANEL_KEY, "y")
    )
    tagged = outliers.tag_events(outlier_days, inputs.table("special_events"))
    is_explained = F.col("is_holiday") | (F.col("n_events") > 0)
    flagged = inputs.calendar().with_day_flags(
        tagged, get_distinct_years(inputs.demand_loads())
    )
    return flagged.select(
        *tagged.columns, "is_holiday", is_explained.alias("explained")
    )


def season_period_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' seasonal period (5, 7 or 12 rows) from the autocorrelation of its first differences."""
    return series_profile.detect_period(Inputs(spark, data_dir).observations())


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' strongest level shift, requiring at least 28 observations on each side."""
    return series_profile.strongest_level_shift(Inputs(spark, data_dir).observations())


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each business-day series into trend, weekly seasonality and remainder (null if under 35 rows)."""
    return decompose(
        Inputs(spark, data_dir).panel(Frequency.BUSINESS),
        Frequency.BUSINESS.season_length,
    )


def component_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength of trend and weekly seasonality in each business-day series, from 0 to 1."""
    return strengths(stl_decompose(spark, data_dir))


def demand_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count, date range and number of series available for modelling."""
    return series_profile.panel_overview(Inputs(spark, data_dir).observations())
