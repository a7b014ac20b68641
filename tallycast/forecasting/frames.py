"""Time-based train/test splits for gap-free panels.

Forecasters operate on a *frame*: a panel with `step_no`, the number of periods since the cutoff. Rows
with `step_no <= 0` are history. Later rows are the targets; their regressors are known, and their `y` is
either null or kept only for scoring. Holdouts, backtests and future forecasts differ only in how
the frame is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import Frequency
from tallycast.operators.panel import PANEL_KEY, full_series_window
from tallycast.sources.storage import Location

DEFAULT_HORIZON = 14
DEFAULT_WINDOWS = 3


class ForecastModel(Protocol):
    """A fitted forecaster."""

    def predict(self, frame: DataFrame) -> DataFrame:
        """At least `unique_id, ds, y, yhat`, for the target rows of the series it can forecast."""

    def save(self, location: Location) -> None: ...

    @classmethod
    def load(cls, location: Location) -> ForecastModel: ...


class Forecaster(Protocol):
    """A configured, unfitted forecasting method."""

    def fit(self, frame: DataFrame) -> ForecastModel:
        """Fit a model on the frame's history rows."""

    def forecast(self, frame: DataFrame) -> DataFrame:
        """Fit and predict in a single call."""


def is_history() -> Column:
    return F.col("step_no") <= 0


def is_target() -> Column:
    return F.col("step_no") > 0


def _with_age(panel: DataFrame, freq: Frequency) -> DataFrame:
    """Add `_age` (periods before the series' last row) and `_length` (the series' row count)."""
    period = freq.period("ds")
    return panel.withColumns(
        {
            "_age": F.max(period).over(full_series_window()) - period,
            "_length": F.count("*").over(full_series_window()),
        }
    )


def hold_out_last(
    panel: DataFrame,
    freq: Frequency,
    horizon: int = DEFAULT_HORIZON,
    min_history: int = 1,
) -> DataFrame:
    """Hold out the last `horizon` periods of each series. Drop series with fewer than `min_history` history rows."""
    return (
        _with_age(panel, freq)
        .filter(F.col("_length") - horizon >= min_history)
        .select(*panel.columns, (horizon - F.col("_age")).alias("step_no"))
    )


def hold_out_at_common_cutoff(
    panel: DataFrame,
    end_date: date | None,
    freq: Frequency,
    horizon: int = DEFAULT_HORIZON,
    windows_back: int = 0,
) -> DataFrame:
    """Hold out the same `horizon` periods for all series, ending `windows_back` horizons before `end_date`.

    Global models need a common cutoff to avoid leakage. With per-series cutoffs, one series'
    training data could overlap another's test period.
    """
    cutoff = freq.period(F.lit(end_date).cast("date")) - horizon * (windows_back + 1)
    return panel.withColumn("step_no", freq.period("ds") - cutoff).filter(
        F.col("step_no") <= horizon
    )


def extend(
    panel: DataFrame, freq: Frequency, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Append `horizon` target rows to each series, with nulls in the panel's non-key columns."""
    step = F.col("_ahead")
    return (
        _with_age(panel, freq)
        .withColumn(
            "_ahead",
            F.explode(
                F.sequence(F.lit(0), F.when(F.col("_age") == 0, horizon).otherwise(0))
            ),
        )
        .select(
            "unique_id",
            freq.shift("ds", step).alias("ds"),
            *[
                F.when(step == 0, F.col(name)).alias(name)
                for name in panel.columns
                if name not in PANEL_KEY
            ],
            (step - F.col("_age")).alias("step_no"),
        )
    )


def rolling_origins(
    panel: DataFrame,
    freq: Frequency,
    horizon: int = DEFAULT_HORIZON,
    n_windows: int = DEFAULT_WINDOWS,
    stride: int | None = None,
    min_history: int = 1,
) -> DataFrame:
    """Build a rolling-origin backtest frame, with its `cutoff`, for each series and `window_no`.

    Cutoffs are `stride` periods apart (default: `horizon`), and each window trains on all
    rows up to its cutoff. The last window ends at the end of the series.
    """
    cutoff_age = horizon + (n_windows - 1 - F.col("window_no")) * (stride or horizon)
    return (
        _with_age(panel, freq)
        .withColumn("window_no", F.explode(F.lit(list(range(n_windows)))))
        .withColumn("step_no", cutoff_age - F.col("_age"))
        .filter(
            (F.col("step_no") <= horizon)
            & (F.col("_length") - cutoff_age >= min_history)
        )
        .withColumn("cutoff", freq.shift("ds", -F.col("step_no")))
        .drop("_age", "_length")
    )


def label_test_periods(
    panel: DataFrame,
    freq: Frequency,
    test_sizes: Sequence[int] = (14, 30, 60),
    horizon: int = DEFAULT_HORIZON,
    n_windows: int = DEFAULT_WINDOWS,
) -> DataFrame:
    """Add `in_test_<size>` flags, plus the `window_no` and `cutoff` of the backtest window that tests each row."""
    age = F.col("_age")
    windows_back = F.floor(age / horizon).cast("int")
    cutoff_age = (windows_back + 1) * horizon
    in_backtest = (windows_back < n_windows) & (cutoff_age < F.col("_length"))
    return _with_age(panel, freq).select(
        *panel.columns,
        *[(age < size).alias(f"in_test_{size}") for size in test_sizes],
        F.when(in_backtest, n_windows - 1 - windows_back).alias("window_no"),
        F.when(in_backtest, freq.shift("ds", age - cutoff_age)).alias("cutoff"),
    )


def collect_recent_windows(
    frame: DataFrame,
    lookback: int,
    min_history: int,
    regressors: Sequence[str] = (),
    keys: Sequence[str] = ("unique_id",),
) -> DataFrame:
    """Collect each series with targets and enough history into one row, for models with a fixed `lookback`.

    `past` holds the most recent values and `targets` holds the `ds, y` of the target rows.
    `regressors` covers both, flattened in row-major order.
    """
    rows = F.sort_array(
        F.collect_list(
            F.struct("ds", "y", F.array(*regressors).cast("array<double>").alias("x"))
        )
    )
    n_past = F.col("n_past")
    return (
        frame.filter(F.col("step_no") > -max(lookback, min_history))
        .groupBy(*keys)
        .agg(rows.alias("rows"), F.count_if(is_history()).cast("int").alias("n_past"))
        .filter((n_past >= min_history) & (F.size("rows") > n_past))
        .select(
            *keys,
            F.slice("rows.y", 1, n_past).alias("past"),
            F.flatten("rows.x").alias("regressors"),
            F.slice("rows", n_past + 1, F.size("rows")).alias("targets"),
        )
    )


def explode_targets(
    windows: DataFrame, predictions: Column, keys: Sequence[str] = ("unique_id",)
) -> DataFrame:
    """Explode `collect_recent_windows` output into `ds, y, yhat` rows, given an array of one prediction per target."""
    return (
        windows.withColumn("_path", predictions)
        .select(*keys, "_path", F.posexplode("targets").alias("position", "target"))
        .select(
            *keys,
            "target.ds",
            "target.y",
            F.col("_path")[F.col("position")].alias("yhat"),
        )
    )
