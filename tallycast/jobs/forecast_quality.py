"""Jobs that evaluate and ensemble forecasts published by external systems."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.forecasting import evaluation
from tallycast.jobs.inputs import Inputs
from tallycast.operators.holidays import get_distinct_years
from tallycast.operators.panel import PANEL_KEY
from tallycast.plans.execution import materialize
from tallycast.sources.storage import RunFolder


def forecast_leaderboard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank all published models by MAE, and report their RMSE, MAPE and R-squared.

    Also writes the `side_by_side` table, with each day's actual and every model's forecast.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "forecast_leaderboard", output_dir)
    forecasts = inputs.published_forecasts().select(
        *PANEL_KEY, "model_name", "model_type", "yhat"
    )
    forecasts_with_actuals = materialize(
        evaluation.pair_with_actuals(forecasts, inputs.actuals())
    )
    run.write_frames(side_by_side=evaluation.side_by_side(forecasts_with_actuals))
    return evaluation.leaderboard(forecasts_with_actuals)


def forecast_baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published model's lift over the weekly seasonal naive baseline, per series."""
    inputs = Inputs(spark, data_dir)
    return evaluation.lift_over_last_week(
        inputs.published_forecasts(), inputs.actuals(days_before=7)
    )


def forecast_error_by_day_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and bias per model and day type (weekday, holiday, month start/end), flagging the best per type."""
    inputs = Inputs(spark, data_dir)
    forecasts_with_actuals = evaluation.pair_with_actuals(
        inputs.published_forecasts(), inputs.actuals()
    )
    flagged = inputs.calendar().with_day_flags(
        forecasts_with_actuals, get_distinct_years(inputs.table("forecast_log"))
    )
    return evaluation.errors_by_day_kind(flagged)


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble published forecasts per series and day by mean, median and inverse historical MAE weighting."""
    inputs = Inputs(spark, data_dir)
    return evaluation.combine_models(inputs.published_forecasts(), inputs.actuals())


def ensemble_member_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the mean, median and weighted ensembles against their member models on the same dates."""
    inputs = Inputs(spark, data_dir)
    forecasts = inputs.published_forecasts().select(
        *PANEL_KEY, "model_name", "cutoff", "yhat"
    )
    return evaluation.rank_ensembles(
        materialize(evaluation.pair_with_actuals(forecasts, inputs.actuals()))
    )
