"""Jobs that backfill a streaming query from a stored table, restart it halfway, and return its output table.

Rerunning a job with the same `output_dir` resumes an interrupted backfill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallycast.jobs.inputs import Inputs, churn_task
from tallycast.learning.boosting import BoostingSettings
from tallycast.learning.model import TabularModel
from tallycast.sources.model_store import ModelStore
from tallycast.sources.storage import RunFolder
from tallycast.streaming.arrivals import replay_as_stream
from tallycast.streaming.maintenance import (
    compute_accuracy_metrics,
    append_scores,
    daily_totals_table,
    error_sums_table,
    maintain_accuracy,
    maintain_daily_totals,
    maintain_panel,
    panel_table,
)

CURRENT_DEMAND_SCHEMA = "unique_id string, ds date, y double, price double, promo int, loaded_at timestamp_ntz"
SCORE_SCHEMA = "account_id bigint, model_version string, score double, prediction int"


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily quantity `y` and `n_lines` per series, handling late and duplicate order lines."""
    run = RunFolder.create(spark, "stream_daily_rollup", output_dir)
    lines = Inputs(spark, data_dir).table("demand_lines")
    table = daily_totals_table(run / "daily_totals")
    replay_as_stream(
        lines,
        run,
        lambda stream: maintain_daily_totals(stream, table, run / "checkpoint"),
    )
    return table.read()


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record per series and day from loads and restatements that may arrive out of order."""
    run = RunFolder.create(spark, "stream_panel_upsert", output_dir)
    table = panel_table(run / "current_demand", CURRENT_DEMAND_SCHEMA)
    replay_as_stream(
        Inputs(spark, data_dir).demand_loads(),
        run,
        lambda loads: maintain_panel(loads, table, run / "checkpoint"),
    )
    return table.read()


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update error metrics per published model and series as actuals arrive or are restated."""
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "stream_forecast_accuracy", output_dir)
    if not (run / "forecasts").exists():
        published_forecasts = inputs.published_forecasts().select(
            "unique_id", "ds", "model_name", "yhat"
        )
        (run / "forecasts").publish_frame(
            published_forecasts.orderBy("ds", "unique_id")
        )
    forecasts = (run / "forecasts").read_frame()
    table = error_sums_table(run / "error_sums")
    replay_as_stream(
        inputs.demand_loads(),
        run,
        lambda loads: maintain_accuracy(loads, forecasts, table, run / "checkpoint"),
    )
    return compute_accuracy_metrics(table.read())


def stream_account_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the churn classifier, then write each incoming account's `score` and `prediction` exactly once."""
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "stream_account_scoring", output_dir)
    labelled_accounts = inputs.labelled_accounts()
    store = ModelStore(run / "models")
    table = run / "scores"
    if not store.has("churn", "v1"):
        store.save(
            TabularModel.fit(
                labelled_accounts, churn_task(labelled_accounts), settings
            ),
            "churn",
            "v1",
        )

    def start_scoring_query(accounts: DataFrame) -> StreamingQuery:
        model = TabularModel.load(store.find("churn", "v1"))
        return append_scores(
            accounts, model, "account_id", "v1", table, run / "checkpoint"
        )

    replay_as_stream(inputs.table("account_features"), run, start_scoring_query)
    return spark.read.schema(SCORE_SCHEMA).parquet(table.path)
