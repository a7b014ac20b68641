"""Jobs that write results, forecasts and experiment records, and return the table as read back."""

from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting.baselines import forecast_baselines, latest_weekday_as_of
from tallycast.forecasting.evaluation import pair_with_actuals
from tallycast.forecasting.frames import extend
from tallycast.functions.accuracy import MEASURES
from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import finite
from tallycast.jobs.inputs import Inputs
from tallycast.operators.panel import PANEL_KEY, latest_rows, full_series_window
from tallycast.sources.forecast_table import ForecastTable, read_exports
from tallycast.sources.sinks import append_run_once, log_experiments, write_query_result
from tallycast.sources.storage import Location, RunFolder
from tallycast.sources.tables import load_table

ACCOUNT_REVENUE_QUERY = """
SELECT :write_no AS write_no,
       account_id,
       count(*) AS n_lines,
       sum(quantity * unit_price) FILTER (WHERE abs(quantity) < double('inf')) AS revenue,
       max(ordered_at) AS last_ordered_at
FROM (SELECT DISTINCT line_id, account_id, quantity, unit_price, ordered_at FROM {demand_lines})
WHERE account_id IS NOT NULL
GROUP BY account_id
"""
SCHEDULED_FORECAST_SCHEMA = "unique_id string, ds date, yhat double, model_name string, model_version string, run_date date"
N_APPENDS = 3
RUN_KEYS = ("model_name", "model_version", "cutoff")


def sql_result_write(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each account's order line count and revenue to a new table three times: append, overwrite, append.

    The final table contains the rows with `write_no` 2 and 3. `writes.json` records each write's mode and row count.
    """
    run = RunFolder.create(spark, "sql_result_write", output_dir)
    lines = Inputs(spark, data_dir).table("demand_lines")
    table = f"account_revenue_{run.run_id}"
    path = (run / "account_revenue").path
    writes = [
        write_query_result(
            spark,
            ACCOUNT_REVENUE_QUERY,
            table,
            overwrite,
            path,
            {"write_no": i},
            demand_lines=lines,
        )
        for i, overwrite in enumerate([False, True, False], start=1)
    ]
    run.report("writes", writes=[asdict(write) for write in writes])
    return load_table(spark, writes[-1].table)


def forecast_publish_append(
    spark: SparkSession,
    data_dir: str,
    *,
    created_at: datetime = datetime(2026, 12, 21, 18),
    output_dir: str | None = None,
) -> DataFrame:
    """Initialize a results table from the forecast log and append a seasonal naive forecast with run metadata.

    For each series with at least a week of history, the forecast repeats its last seven days over the next 14.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "forecast_publish_append", output_dir)
    table = ForecastTable(spark, (run / "forecasts").path)
    freq = Frequency.DAILY
    if not (run / "forecasts").exists():
        table.append(inputs.table("forecast_log"))
    forecast = (
        forecast_baselines(
            extend(inputs.panel(freq), freq), freq.season_length, ["seasonal_naive"]
        )
        .withColumn(
            "has_full_week",
            F.every(F.col("yhat").isNotNull()).over(full_series_window()),
        )
        .filter("has_full_week")
        .withColumn("cutoff", F.date_sub("ds", "step_no"))
    )
    append_result = table.publish(
        forecast,
        model_name="seasonal_naive",
        model_type="baseline",
        model_version="v1",
        created_at=created_at,
    )
    run.report("append", **asdict(append_result))
    return table.read()


def forecast_version_export(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str | None = None,
    model_version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the forecast log by model and version, export each version's current forecast as CSV, and read it back.

    A new table is populated in several appends. The `row_counts` table records each version's stored and
    exported row counts.
    """
    run = RunFolder.create(spark, "forecast_version_export", output_dir)
    if not (run / "forecasts").exists():
        forecast_log = Inputs(spark, data_dir).table("forecast_log")
        staging_dir = run.hidden_child("forecasts")
        for append_no in range(N_APPENDS):
            is_in_batch = (
                F.pmod(F.xxhash64("created_at"), F.lit(N_APPENDS)) == append_no
            )
            ForecastTable(spark, staging_dir.path).append(
                forecast_log.filter(is_in_batch)
            )
        staging_dir.move_to(run / "forecasts")
    ForecastTable(spark, (run / "forecasts").path).export(
        run / "exports", model_name, model_version
    )
    exports = read_exports(run / "exports")
    counts = F.sum("n_stored").alias("n_stored"), F.count("*").alias("n_exported")
    run.write_frames(
        row_counts=exports.groupBy("model_name", "model_version").agg(*counts)
    )
    return exports


def run_weekly_forecast(loads: DataFrame, table: Location, run_date: date) -> bool:
    """Scheduler entry point: append a forecast from the data available as of `run_date`, unless that run exists."""
    metadata_cols = {
        "model_name": F.lit("seasonal_naive"),
        "model_version": F.lit("v1"),
    }
    return append_run_once(
        table,
        run_date,
        lambda: latest_weekday_as_of(loads, run_date).withColumns(metadata_cols),
    )


def scheduled_forecast_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the weekly forecast for the four weeks up to the latest load.

    The backfill stops after two runs and restarts to simulate a retry after a failure. Completed runs
    are detected from the table alone and skipped.
    """
    loads = Inputs(spark, data_dir).demand_loads()
    table = RunFolder.create(spark, "scheduled_forecast_runs", output_dir) / "forecasts"
    table.make_folder()
    latest_load_date = loads.agg(F.max("loaded_at").cast("date")).first()[0]
    run_dates = (
        [latest_load_date - timedelta(weeks=weeks) for weeks in (3, 2, 1, 0)]
        if latest_load_date
        else []
    )
    for attempt_dates in (run_dates[:2], run_dates):
        for run_date in attempt_dates:
            run_weekly_forecast(loads, table, run_date)
    stored = spark.read.schema(SCHEDULED_FORECAST_SCHEMA).parquet(table.path)
    return stored.select("run_date", *PANEL_KEY, "yhat", "model_name", "model_version")


def experiment_log_append(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Log MAE, RMSE and MAPE for every forecast run not already in the experiment table.

    A run is identified by model name, version and cutoff. `n` counts the forecast-actual pairs used in each metric.
    """
    inputs = Inputs(spark, data_dir)
    table = (
        table or (RunFolder.create(spark, "experiment_log_append") / "experiments").path
    )
    forecasts = latest_rows(
        inputs.table("forecast_log"), [*RUN_KEYS, *PANEL_KEY], "created_at"
    )
    is_valid = (F.col("y") - finite("yhat")).isNotNull()
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            MEASURES[metric]("y", finite("yhat")).alias("metric_value"),
            F.count_if(condition).alias("n"),
        )
        for metric, condition in {
            "mae": is_valid,
            "rmse": is_valid,
            "mape": is_valid & (F.col("y") != 0),
        }.items()
    ]
    metrics = (
        pair_with_actuals(forecasts, inputs.actuals(), "left")
        .groupBy(*RUN_KEYS)
        .agg(F.array(*metric_structs).alias("entries"))
        .select(*RUN_KEYS, F.inline("entries"))
    )
    return load_table(spark, log_experiments(metrics, table, RUN_KEYS).table)
