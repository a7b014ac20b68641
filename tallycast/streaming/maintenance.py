"""Streaming queries whose output tables always match the batch result for the rows processed so far.

Each query tracks its progress in a `checkpoint` directory and resumes from it without losing or
duplicating rows. None uses a watermark, because late data must count however late it arrives.
The amount of data a batch writes is proportional to the size of the batch.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallycast.functions.numeric import finite, is_finite
from tallycast.learning.model import TabularModel
from tallycast.operators.panel import PANEL_KEY, latest_rows
from tallycast.operators.profiling import non_finite_to_null
from tallycast.plans.execution import materialize
from tallycast.sources.storage import Location
from tallycast.streaming.upserts import ChangeTable

DAILY_TOTAL_SCHEMA = "unique_id string, ds date, y double, n_lines bigint"
FORECAST_ERROR_SCHEMA = "unique_id string, ds date, model_name string, error double, loaded_at timestamp_ntz"
ERROR_SUM_SCHEMA = "unique_id string, ds date, model_name string, n bigint, signed double, size double, square double, batch bigint"
FORECAST_ERROR_KEY = [*PANEL_KEY, "model_name"]


def daily_totals_table(location: Location) -> ChangeTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*PANEL_KEY).agg(
            *[F.sum(name).alias(name) for name in ("y", "n_lines")]
        )

    return ChangeTable(location, DAILY_TOTAL_SCHEMA, sum_by_key)


def panel_table(location: Location, schema: str) -> ChangeTable:
    """Return a table that keeps the latest row by `loaded_at` for each series and date."""
    return ChangeTable(
        location, schema, partial(latest_rows, keys=PANEL_KEY, stamp="loaded_at")
    )


def error_sums_table(location: Location) -> ChangeTable:
    """Return a table of the latest error sums per series, month and model, for `compute_accuracy_metrics`."""
    return ChangeTable(
        location,
        ERROR_SUM_SCHEMA,
        partial(latest_rows, keys=FORECAST_ERROR_KEY, stamp="batch"),
    )


def _checkpointed_writer(stream: DataFrame, checkpoint: Location) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", (checkpoint / "progress").path
    )


def _collect_distinct_dates(batch_df: DataFrame, column: str) -> list[date]:
    """Collect a batch's distinct dates to the driver. The result size is bounded by the date range."""
    return [row[0] for row in batch_df.select(column).distinct().collect()]


def _deduplicate_across_batches(
    lines: DataFrame, batch_id: int, state_dir: Location
) -> DataFrame:
    """Return the distinct order lines not seen in earlier batches, and record them in the state table.

    Duplicates can arrive at any time, so the state can never expire and is kept in a table rather
    than in the state store. Duplicates share the same `received_on` date. The table is partitioned
    by month and its files are sorted by date, so a batch scans little more than its own dates.
    """
    lines = materialize(lines.distinct())
    received_dates = _collect_distinct_dates(lines, "received_on")
    partitions = {f"month={day:%Y-%m}" for day in received_dates}.intersection(
        state_dir.children()
    )
    state_columns = [
        "line_id",
        "received_on",
        F.lit(batch_id).cast("long").alias("batch"),
    ]
    state_df = state_dir.spark.read.schema(lines.select(state_columns).schema).parquet(
        *[(state_dir / partition).path for partition in partitions]
    )
    seen_lines = state_df.filter(
        (F.col("batch") < batch_id) & F.col("received_on").isin(received_dates)
    )
    new_lines = materialize(lines.join(seen_lines, "line_id", "left_anti"))
    new_state = new_lines.select(
        *state_columns, F.date_format("received_on", "yyyy-MM").alias("month")
    )
    sorted_state = new_state.hint("rebalance", "month").sortWithinPartitions(
        "month", "received_on"
    )
    sorted_state.write.partitionBy("month").parquet(state_dir.path, mode="append")
    return new_lines


def maintain_daily_totals(
    order_lines: DataFrame, table: ChangeTable, checkpoint: Location
) -> StreamingQuery:
    """Start a query that updates a `daily_totals_table` per series and order date, deduplicating on `line_id`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = _deduplicate_across_batches(
            batch_df, batch_id, checkpoint / "counted_lines"
        )
        table.append(
            new_lines.select(
                *PANEL_KEY, F.col("quantity").alias("y"), F.lit(1).alias("n_lines")
            ),
            batch_id,
        )

    is_valid = (
        F.col("unique_id").isNotNull()
        & F.col("ordered_at").isNotNull()
        & is_finite("quantity")
    )
    date_columns = F.col("received_at").cast("date").alias("received_on"), F.col(
        "ordered_at"
    ).cast("date").alias("ds")
    lines = order_lines.filter(is_valid).select(
        "line_id", "unique_id", "quantity", *date_columns
    )
    return _checkpointed_writer(lines, checkpoint).foreachBatch(upsert_batch).start()


def maintain_panel(
    updates: DataFrame, table: ChangeTable, checkpoint: Location
) -> StreamingQuery:
    """Start a query that upserts into a `panel_table`, replacing non-finite numbers with null."""
    cleaned = updates.select(
        *[non_finite_to_null(updates, name).alias(name) for name in updates.columns]
    )
    return _checkpointed_writer(cleaned, checkpoint).foreachBatch(table.append).start()


def compute_accuracy_metrics(error_sums: DataFrame) -> DataFrame:
    """Compute `n`, `mae`, `rmse` and `bias` per series and model from the `ERROR_SUM_SCHEMA` rows with `n > 0`."""
    n = F.sum("n")
    return (
        error_sums.filter(F.col("n") > 0)
        .groupBy("unique_id", "model_name")
        .agg(
            n.alias("n"),
            (F.sum("size") / n).alias("mae"),
            F.sqrt(F.sum("square") / n).alias("rmse"),
            (F.sum("signed") / n).alias("bias"),
        )
    )


def maintain_accuracy(
    actuals: DataFrame, forecasts: DataFrame, table: ChangeTable, checkpoint: Location
) -> StreamingQuery:
    """Start a query that updates an `error_sums_table` as actuals arrive, are restated or are retracted.

    `forecasts` is a static table of the current forecasts. The latest error for each forecast-actual
    pair is also stored. A batch reads only the forecasts for its dates and recomputes the sums only for
    the affected series and months, so a retracted error leaves no floating-point residue.
    """
    errors_table = ChangeTable(
        checkpoint / "pairs",
        FORECAST_ERROR_SCHEMA,
        partial(latest_rows, keys=FORECAST_ERROR_KEY, stamp="loaded_at"),
    )
    error = F.col("error")
    month = F.trunc("ds", "month")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_forecasts = forecasts.filter(
            F.col("ds").isin(_collect_distinct_dates(batch_df, "ds"))
        ).select(*FORECAST_ERROR_KEY, "yhat")
        joined = latest_rows(batch_df, PANEL_KEY, "loaded_at").join(
            batch_forecasts, list(PANEL_KEY)
        )
        errors = materialize(
            joined.select(
                *FORECAST_ERROR_KEY,
                (finite("y") - F.col("yhat")).alias("error"),
                "loaded_at",
            )
        )
        errors_table.append(errors, batch_id)
        affected_keys = errors.select("unique_id", month.alias("ds"))
        affected_dates = _collect_distinct_dates(
            affected_keys.select(
                F.explode(F.sequence("ds", F.last_day("ds"))).alias("day")
            ),
            "day",
        )
        error_sums = (
            errors_table.read(F.col("ds").isin(affected_dates))
            .withColumn("ds", month)
            .join(affected_keys, list(PANEL_KEY), "left_semi")
            .groupBy(*FORECAST_ERROR_KEY)
            .agg(
                F.count(error).alias("n"),
                F.sum(error).alias("signed"),
                F.sum(F.abs(error)).alias("size"),
                F.sum(error * error).alias("square"),
                F.lit(batch_id).cast("long").alias("batch"),
            )
        )
        table.append(error_sums, batch_id)

    return _checkpointed_writer(actuals, checkpoint).foreachBatch(upsert_batch).start()


def append_scores(
    stream: DataFrame,
    model: TabularModel,
    key: str,
    model_version: str,
    table: Location,
    checkpoint: Location,
) -> StreamingQuery:
    """Append each row's `score` and `prediction`, relying on the exactly-once guarantee of Spark's file sink."""
    scores = model.transform(stream).select(
        key, F.lit(model_version).alias("model_version"), "score", "prediction"
    )
    return _checkpointed_writer(scores, checkpoint).format("parquet").start(table.path)
