"""Jobs that ingest raw order lines, demand loads and CSV uploads into time series tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import finite, coalesce_false
from tallycast.jobs.inputs import Inputs
from tallycast.operators.panel import (
    PANEL_KEY,
    complete_grid,
    fill_forward,
    fill_zero,
    handle_zeros,
    latest_rows,
)
from tallycast.operators.series_profile import panel_overview, series_summary
from tallycast.plans.execution import materialize, run_concurrently
from tallycast.sources.sinks import write_table
from tallycast.sources.storage import RunFolder, output_root
from tallycast.sources.tables import (
    INTEGER,
    NUMBER,
    TEXT,
    TIME,
    load_table,
    load_timeseries,
    require_columns,
)
from tallycast.sources.uploads import land_uploads, read_uploads

ORDER_LINE_TYPES = {
    "line_id": INTEGER,
    "unique_id": TEXT,
    "ordered_at": TIME,
    "quantity": NUMBER,
}


def daily_table_build(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "data.daily_sales",
    output_dir: str | None = None,
) -> DataFrame:
    """Create or replace the daily sales table, with one row per catalog series and date, and return its summary.

    `y` is the total daily quantity, rounded to one decimal and clipped at 0. Lines missing a timestamp,
    a finite quantity or a catalog match are counted in `lines.json`.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "daily_table_build", output_dir)
    require_columns(inputs.table("demand_lines"), ORDER_LINE_TYPES)
    catalog = require_columns(inputs.table("series_catalog"), {"unique_id": TEXT})
    daily_totals = materialize(
        inputs.order_lines("unique_id", "ordered_at", "quantity")
        .withColumn("quantity", finite("quantity"))
        .groupBy("unique_id", F.col("ordered_at").cast("date").alias("ds"))
        .agg(
            F.sum("quantity").alias("total"),
            F.count("*").alias("n"),
            F.count("quantity").alias("n_finite"),
        )
        .join(
            catalog.select("unique_id", F.lit(True).alias("is_listed")),
            "unique_id",
            "left",
        )
    )
    is_valid = (
        coalesce_false(F.col("is_listed"))
        & F.col("ds").isNotNull()
        & (F.col("n_finite") > 0)
    )
    start_date, end_date, n_lines, n_valid = daily_totals.agg(
        F.min(F.when(is_valid, F.col("ds"))),
        F.max(F.when(is_valid, F.col("ds"))),
        F.zeroifnull(F.sum("n")),
        F.zeroifnull(F.sum(F.when(is_valid, F.col("n_finite")))),
    ).first()
    run.report("lines", n_lines=n_lines, n_unusable=n_lines - n_valid)

    # Round to 9 decimals first so that floating-point error in the sum cannot affect how ties are rounded.
    y = F.greatest(F.round(F.round("total", 9), 1), F.lit(0.0))
    sales = daily_totals.filter(is_valid).withColumn("y", y)
    grid = (
        complete_grid(sales, catalog, start_date, end_date, Frequency.DAILY)
        if n_valid
        else sales.select(*PANEL_KEY, "y")
    )
    write_result = write_table(
        grid, table, overwrite=True, path=(output_root(spark) / "tables" / table).path
    )
    return series_summary(load_table(spark, write_result.table))


def timeseries_load_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "daily_demand",
    unique_id: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one or all series for modelling, keeping positive business-day values and forward-filling gaps.

    Filled rows copy the previous row and have `is_filled` set. `overview.json` records the row
    count, date range and number of series.
    """
    raw_records = load_timeseries(
        spark, table and Inputs(spark, data_dir).path(table), unique_id
    )
    latest = (
        latest_rows(raw_records, PANEL_KEY, "loaded_at").drop("loaded_at")
        if "loaded_at" in raw_records.columns
        else raw_records
    )
    panel = fill_forward(handle_zeros(latest, "drop"), Frequency.BUSINESS)
    run = RunFolder.create(spark, "timeseries_load_clean", output_dir)
    run.report("overview", **panel_overview(panel).first().asDict())
    return panel


def csv_upload_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land the uploaded CSV files, and store their valid records as typed `file_id, unique_id, ds, y` rows.

    Invalid lines go to the table `quarantine` with their file and raw text. `lines.json` accounts
    for every input line, and the job fails if its counts don't add up.
    """
    uploads = Inputs(spark, data_dir).table("demand_uploads")
    run = RunFolder.create(spark, "csv_upload_ingest", output_dir)
    status = F.col("status")
    malformed_lines = land_uploads(uploads, run.vacate("landing").path)
    lines = read_uploads(spark, (run / "landing").path)
    valid_lines = lines.filter(status == "valid").select("file_id", *PANEL_KEY, "y")
    invalid_lines = (
        lines.filter(status == "invalid")
        .select(*malformed_lines.columns)
        .union(malformed_lines)
    )
    records_result, quarantine_result, n_blank, (n_lines, n_headers) = run_concurrently(
        spark,
        lambda: write_table(valid_lines, run.vacate("records").path),
        lambda: write_table(invalid_lines, run.vacate("quarantine").path),
        lines.filter(status == "blank").count,
        uploads.agg(F.count("*"), F.count_if(F.col("line_no") == 1)).first,
    )
    counts = {
        "n_valid": records_result.n_rows,
        "n_invalid": quarantine_result.n_rows,
        "n_skipped": n_headers + n_blank,
    }
    run.report("lines", n_lines=n_lines, **counts)
    if sum(counts.values()) != n_lines:
        raise RuntimeError(
            f"{n_lines} lines were uploaded, but the outcome is {counts}."
        )
    return load_table(spark, records_result.table)


def monthly_panel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into zero-filled monthly series: total quantity `y`, `n_lines` and distinct `n_accounts`."""
    monthly_totals = (
        Inputs(spark, data_dir)
        .quantities("ordered_at", "account_id")
        .dropna(subset="ordered_at")
        .groupBy("unique_id", F.trunc("ordered_at", "month").alias("ds"))
        .agg(
            F.sum("quantity").alias("y"),
            F.count("*").alias("n_lines"),
            F.count_distinct("account_id").alias("n_accounts"),
        )
    )
    return fill_zero(monthly_totals, Frequency.MONTHLY, ["y", "n_lines", "n_accounts"])
