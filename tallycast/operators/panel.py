"""Build and clean time series panels.

A panel has one row per series and period: `unique_id`, `ds`, `y` and any regressors. Raw feeds
can be arbitrarily skewed toward one series, so they are first aggregated by series and date.
After that, the number of periods bounds the size of each series, so per-series windows are safe.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.functions.dates import Frequency, is_business_day
from tallycast.functions.numeric import finite, is_finite
from tallycast.plans.execution import repartition_for_compute

PANEL_KEY = ("unique_id", "ds")


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy("unique_id").orderBy("ds")


def full_series_window() -> WindowSpec:
    """Return a window over all rows of a series, ordered so that sums are deterministic and sorts are reused."""
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def latest_rows(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Return the latest row per key by `stamp`, preserving null values. Tied rows must be exact duplicates."""
    latest_values = [
        F.max_by(name, stamp).alias(name)
        for name in df.columns
        if name not in (*keys, stamp)
    ]
    return (
        df.groupBy(*keys)
        .agg(*latest_values, F.max(stamp).alias(stamp))
        .select(*df.columns)
    )


def to_panel(
    df: DataFrame,
    series_col: str,
    time_col: str,
    target_col: str,
    freq: Frequency = Frequency.DAILY,
) -> DataFrame:
    """Sum the target per series and period, dropping rows that lack a series, time or finite target."""
    day = F.col(time_col).cast("date")
    return (
        df.filter(
            F.col(series_col).isNotNull()
            & day.isNotNull()
            & is_finite(target_col)
            & freq.covers(day)
        )
        .groupBy(
            F.col(series_col).cast("string").alias("unique_id"),
            freq.shift(day, 0).alias("ds"),
        )
        .agg(F.sum(F.col(target_col).cast("double")).alias("y"))
    )


def select_series(panel: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Filter the panel to the given series IDs."""
    return panel.filter(F.col("unique_id").isin(list(ids)))


def filter_business_days(panel: DataFrame) -> DataFrame:
    """Keep only rows dated Monday to Friday."""
    return panel.filter(is_business_day("ds"))


def handle_zeros(
    panel: DataFrame, how: Literal["keep", "missing", "drop"]
) -> DataFrame:
    """Keep zeros, replace them with nulls, or filter to rows whose `y` is finite and positive."""
    if how == "keep":
        return panel
    if how == "missing":
        return panel.withColumn("y", F.nullifzero("y"))
    if how == "drop":
        return panel.filter(finite("y") > 0)
    raise ValueError(f"Unknown way to handle zeros: {how!r}.")


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort by series and date for display. No operator requires sorted input."""
    return panel.orderBy(*PANEL_KEY)


def fill_forward(panel: DataFrame, freq: Frequency) -> DataFrame:
    """Forward-fill missing periods within each series and flag the inserted rows with `is_filled`."""
    period = freq.period("ds")
    return (
        repartition_for_compute(panel.filter(freq.covers("ds")), "unique_id")
        .withColumn(
            "_absent", F.zeroifnull(F.lead(period).over(series_window()) - period - 1)
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_absent", F.lit(1))))
        .withColumns(
            {
                "ds": freq.shift("ds", F.col("_offset")),
                "is_filled": F.col("_offset") > 0,
            }
        )
        .drop("_absent", "_offset")
    )


def fill_zero(
    panel: DataFrame, freq: Frequency, columns: Sequence[str] = ("y",)
) -> DataFrame:
    """Insert missing periods within each series, with `columns` set to 0."""
    zero_filled_cols = {
        name: F.when(F.col("is_filled"), 0).otherwise(F.col(name)) for name in columns
    }
    return fill_forward(panel, freq).withColumns(zero_filled_cols).drop("is_filled")


def fill_zero_until(
    panel: DataFrame, end_date: date | None, freq: Frequency
) -> DataFrame:
    """Zero-fill `y` for missing periods from the start of each series through `end_date`."""
    end_rows = panel.select(
        "unique_id", F.lit(end_date).cast("date").alias("ds"), F.lit(0.0).alias("y")
    )
    padded = (
        panel.select(*PANEL_KEY, "y")
        .unionByName(end_rows)
        .groupBy(*PANEL_KEY)
        .agg(F.sum("y").alias("y"))
    )
    return fill_zero(padded, freq)


def with_imputation_candidates(panel: DataFrame, freq: Frequency) -> DataFrame:
    """Insert missing periods with a null `y` and add the imputed columns `y_median`, `y_forward` and `y_zero`."""
    observed = F.when(~F.col("is_filled"), F.col("y"))
    return fill_forward(panel, freq).select(
        *PANEL_KEY,
        observed.alias("y"),
        F.coalesce(
            observed, F.percentile(observed, 0.5).over(full_series_window())
        ).alias("y_median"),
        F.col("y").alias("y_forward"),
        F.coalesce(observed, F.lit(0.0)).alias("y_zero"),
    )


def complete_grid(
    panel: DataFrame,
    series: DataFrame,
    start_date: date,
    end_date: date,
    freq: Frequency,
) -> DataFrame:
    """Zero-fill missing periods from `start_date` through `end_date` for every `unique_id` in `series`.

    Boundary rows are added at both ends of each series before filling, so only the sparse rows are shuffled.
    """
    boundary_rows = series.select(
        "unique_id",
        F.explode(F.lit([start_date, end_date])).alias("ds"),
        F.lit(0.0).alias("y"),
    )
    padded = repartition_for_compute(
        panel.select(*PANEL_KEY, "y").unionByName(boundary_rows), "unique_id"
    )
    return fill_zero(padded.groupBy(*PANEL_KEY).agg(F.sum("y").alias("y")), freq)


def find_gaps(
    panel: DataFrame, frequencies: Iterable[Frequency] = tuple(Frequency)
) -> DataFrame:
    """Return `freq`, `gap_start`, `gap_end` and `n_periods` for each run of missing periods within a series."""

    def get_preceding_gap(freq: Frequency) -> Column:
        period = F.when(freq.covers("ds"), freq.period("ds"))
        previous_period = F.max(period).over(
            series_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.struct(
            F.lit(freq.value).alias("freq"),
            freq.date(previous_period + 1).alias("gap_start"),
            freq.date(period - 1).alias("gap_end"),
            (period - previous_period - 1).alias("n_periods"),
        )

    return (
        panel.select(
            "unique_id", F.array(*map(get_preceding_gap, frequencies)).alias("gaps")
        )
        .select("unique_id", F.inline("gaps"))
        .filter(F.col("n_periods") > 0)
    )


def future_periods(panel: DataFrame, horizon: int, freq: Frequency) -> DataFrame:
    """Generate `horizon` periods after the last row of each series, with `step_no` starting at 1."""
    return (
        panel.groupBy("unique_id")
        .agg(F.max("ds").alias("last_ds"))
        .withColumn("step_no", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "unique_id", freq.shift("last_ds", F.col("step_no")).alias("ds"), "step_no"
        )
    )


def join_planned_regressors(
    future: DataFrame, plans: DataFrame, regressors: Sequence[str]
) -> DataFrame:
    """Join planned regressors to future periods, adding `is_complete` per row and `series_complete` per series."""
    is_complete = F.array_min(
        F.array(*[F.col(name).isNotNull() for name in regressors])
    )
    return (
        future.join(plans.select(*PANEL_KEY, *regressors), list(PANEL_KEY), "left")
        .withColumn("is_complete", is_complete)
        .withColumn("series_complete", F.min("is_complete").over(full_series_window()))
    )


def fill_regressors(panel: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Forward-fill missing regressors, falling back to the first finite value in the series and then to 0."""
    expanding_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    return panel.withColumns(
        {
            name: F.coalesce(
                F.last(finite(name), ignorenulls=True).over(expanding_window),
                F.first(finite(name), ignorenulls=True).over(full_series_window()),
                F.lit(0.0),
            )
            for name in regressors
        }
    )
