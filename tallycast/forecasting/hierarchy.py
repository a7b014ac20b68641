"""Hierarchical forecasting: compare direct group-level forecasts with bottom-up forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting.backtest import fill_with_baseline, last_date
from tallycast.forecasting.baselines import forecast_baselines
from tallycast.forecasting.frames import (
    DEFAULT_HORIZON,
    Forecaster,
    hold_out_at_common_cutoff,
    is_history,
)
from tallycast.functions.dates import Frequency
from tallycast.operators.panel import PANEL_KEY, fill_zero_until, full_series_window
from tallycast.plans.execution import materialize, run_concurrently

# Round sums to this many decimals so that floating-point summation order cannot affect a fit.
DECIMALS = 8


def compare_grains(
    panel: DataFrame,
    groups: DataFrame,
    group_col: str,
    forecaster: Forecaster,
    freq: Frequency,
) -> tuple[DataFrame, DataFrame]:
    """Hold out the last periods of a sparse panel and return the group-level and series-level forecasts.

    `groups` has one row per `unique_id` with its `group_col` value; null counts as a group. Group-level rows
    contain `n_series`, `y`, a seasonal naive `baseline`, `yhat_direct` and `yhat_summed`. Missing periods are
    zero-filled, series without history are dropped, and series that cannot be fitted fall back to their mean.
    """
    panel = materialize(panel.withColumn("y", F.round("y", DECIMALS)))
    end_date = last_date(panel)
    group_lookup = groups.select(
        "unique_id", group_col, F.to_json(F.struct(group_col)).alias("group_id")
    )
    series_df = materialize(
        hold_out_at_common_cutoff(panel, end_date, freq)
        .withColumn("has_history", F.bool_or(is_history()).over(full_series_window()))
        .filter("has_history")
        .join(group_lookup, "unique_id")
        .select(*PANEL_KEY, "y", "group_id")
    )

    def build_dense_frame(sparse_df: DataFrame) -> DataFrame:
        """Zero-fill and split a panel. Call at the point of use, as missing periods may far outnumber observed ones."""
        return hold_out_at_common_cutoff(
            fill_zero_until(sparse_df, end_date, freq), end_date, freq
        )

    by_group = series_df.groupBy(F.col("group_id").alias("unique_id"), "ds")
    totals_df = materialize(
        build_dense_frame(
            by_group.agg(F.round(F.zeroifnull(F.sum("y")), DECIMALS).alias("y"))
        )
    )

    def forecast(sparse_df: DataFrame) -> DataFrame:
        forecasts = forecaster.forecast(build_dense_frame(sparse_df))
        is_modelled = (
            ~F.col("fallback") if "fallback" in forecasts.columns else F.lit(True)
        )
        modelled_df = materialize(
            forecasts.filter(is_modelled).select(*PANEL_KEY, "y", "yhat")
        )
        complete_ids = (
            modelled_df.groupBy("unique_id")
            .agg(F.count("yhat").alias("n"))
            .filter(F.col("n") == DEFAULT_HORIZON)
        )
        fallback_frame = build_dense_frame(
            sparse_df.join(complete_ids, "unique_id", "left_anti")
        )
        return materialize(
            modelled_df.join(complete_ids, "unique_id", "left_semi")
            .withColumn("fallback", F.lit(False))
            .unionByName(
                fill_with_baseline(
                    modelled_df, fallback_frame, "mean", freq.season_length
                ).drop("step_no")
            )
        )

    series_forecasts, direct_forecasts = run_concurrently(
        panel.sparkSession, lambda: forecast(series_df), lambda: forecast(totals_df)
    )
    series_forecasts = series_forecasts.join(group_lookup, "unique_id")
    bottom_up_forecasts = series_forecasts.groupBy(
        F.col("group_id").alias("unique_id"), group_col, "ds"
    ).agg(F.count("*").alias("n_series"), F.sum("yhat").alias("yhat_summed"))
    baseline_forecasts = forecast_baselines(
        totals_df, freq.season_length, ["seasonal_naive"]
    )
    comparison_df = (
        bottom_up_forecasts.join(
            direct_forecasts.withColumnRenamed("yhat", "yhat_direct"), list(PANEL_KEY)
        )
        .join(
            baseline_forecasts.select(
                *PANEL_KEY, F.zeroifnull("yhat").alias("baseline")
            ),
            list(PANEL_KEY),
        )
        .select(
            group_col, "ds", "n_series", "y", "baseline", "yhat_direct", "yhat_summed"
        )
    )
    return materialize(comparison_df), series_forecasts.select(
        group_col, *PANEL_KEY, "y", "yhat", "fallback"
    )
