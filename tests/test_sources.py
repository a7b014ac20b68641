import math
from dataclasses import dataclass
from datetime import date

import pytest

from tallycast.jobs.ingestion import (
    csv_upload_ingest,
    daily_table_build,
    timeseries_load_clean,
)
from tallycast.jobs.publishing import scheduled_forecast_runs, sql_result_write
from tallycast.sources.sample_data import generate_panel
from tallycast.sources.storage import Location
from tallycast.sources.tables import load_query, load_table, load_timeseries, read_csv
from tallycast.sources.uploads import land_uploads, read_uploads
from tests.support import assert_same_rows, physical_plan, run_sql


def test_load_timeseries_lowercases_columns_and_pushes_down_id_filter(spark, run):
    rows = [("o'brien", "2024-01-01", 1, 9.5), ("other", "2024-01-01", 2, 9.5)]
    (run / "sales").write_frame(
        spark.createDataFrame(rows, "UNIQUE_ID string, Ds string, Y int, Price double")
    )
    series_df = load_timeseries(spark, (run / "sales").path, "o'brien")
    assert series_df.first().asDict() == {
        "unique_id": "o'brien",
        "ds": date(2024, 1, 1),
        "y": 1.0,
        "price": 9.5,
    }
    assert "EqualTo(UNIQUE_ID,o'brien)" in physical_plan(series_df)
    assert load_timeseries(spark, (run / "sales").path, "").count() == 0
    assert load_table(spark, (run / "sales").path, limit=0).count() == 0


def test_load_raises_on_empty_table_name_or_invalid_schema(spark, tiny_dir):
    with pytest.raises(ValueError, match="No table is named"):
        timeseries_load_clean(spark, tiny_dir, table="")
    spark.sql("SELECT 'a' AS unique_id, 'text' AS y").createOrReplaceTempView(
        "unsuitable"
    )
    with pytest.raises(
        ValueError, match="'ds' is absent; 'y' has the unsuitable type string"
    ):
        load_timeseries(spark, "unsuitable")


def test_load_query_binds_parameters_to_prevent_sql_injection(spark):
    assert (
        load_query(spark, "SELECT :name", {"name": "x' OR '1'='1"}).first()[0]
        == "x' OR '1'='1"
    )


def test_read_csv_uses_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text('name,y\n"nuts, ""raw""",2\n')
    assert tuple(read_csv(spark, str(tmp_path)).first()) == ('nuts, "raw"', 2)
    assert read_csv(spark, str(tmp_path), "name string, y double").dtypes[1] == (
        "y",
        "double",
    )


def test_sql_result_write_reports_mode_and_row_count_per_write(spark, awkward_dir, run):
    n_accounts = sql_result_write(spark, awkward_dir, output_dir=run.path).count() // 2
    writes = [
        (write["mode"], write["n_rows"])
        for write in (run / "writes.json").read_json()["writes"]
    ]
    assert writes == [
        ("append", n_accounts),
        ("overwrite", n_accounts),
        ("append", n_accounts),
    ]


def test_scheduled_forecast_runs_are_idempotent(spark, awkward_dir, run):
    first_result = scheduled_forecast_runs(
        spark, awkward_dir, output_dir=run.path
    ).toArrow()
    assert_same_rows(
        scheduled_forecast_runs(spark, awkward_dir, output_dir=run.path), first_result
    )


def test_daily_table_build_is_idempotent_and_reports_invalid_lines(
    spark, awkward_dir, run
):
    first_result = daily_table_build(
        spark, awkward_dir, table="rebuilt.daily", output_dir=run.path
    ).toArrow()
    assert_same_rows(
        daily_table_build(
            spark, awkward_dir, table="rebuilt.daily", output_dir=run.path
        ),
        first_result,
    )
    valid_lines_sql = """SELECT DISTINCT line_id FROM demand_lines JOIN series_catalog USING (unique_id)
                WHERE isfinite(quantity) AND ordered_at IS NOT NULL"""
    report = (run / "lines.json").read_json()
    assert (
        report["n_lines"] - report["n_unusable"]
        == run_sql(awkward_dir, valid_lines_sql).num_rows
    )


def test_invalid_upload_lines_are_quarantined_unmodified(spark, awkward_dir, run):
    csv_upload_ingest(spark, awkward_dir, output_dir=run.path)
    quarantined = {
        row.raw_line
        for row in (run / "quarantine").read_frame().filter("file_id = 1").collect()
    }
    assert {
        "unique_id,ds,y",
        "\t",
        "d,2024-01-09,1\n",
        'stray"quote,2024-01-06,1',
        "a,2023-02-29,1",
    } <= quarantined
    assert not {"", "   ", "looks valid,2024-01-01,1"} & quarantined
    assert (run / "lines.json").read_json()["n_skipped"] == 5


def test_large_upload_is_written_in_chunks_and_read_across_input_splits(spark, run):
    lines = spark.range(1, 2001).selectExpr(
        "9L AS file_id", "id AS line_no", "concat('a,2024-01-01,', id) AS raw_line"
    )
    land_uploads(lines, run.path, lines_per_piece=700)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        parsed_rows = read_uploads(spark, run.path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        len((run / "file_id=9").children())
        == sum(row.status == "header" for row in parsed_rows)
        == 3
    )
    assert sorted(row.y for row in parsed_rows if row.status == "valid") == list(
        range(2, 2001)
    )


@dataclass
class Note:
    text: str

    def save(self, location: Location) -> None:
        (location / "note.json").write_json(self.text)


@pytest.mark.parametrize("noise_bound", [0, 10])
def test_generated_demand_matches_formula_within_noise_bound(spark, noise_bound):
    for row in generate_panel(
        spark.sql("SELECT 'a' AS unique_id"), [(80, noise_bound)]
    ).collect():
        day_offset = (row.ds - date(2022, 1, 1)).days
        expected = (
            80
            + 30 * math.sin(math.tau * day_offset / 365.25)
            + 15 * math.sin(math.tau * day_offset / 7)
        )
        expected += {6: -40, 0: 20}.get(row.ds.weekday(), 0) + 30 * (row.ds.month == 12)
        assert abs(row.y - expected) <= 0.0501 + noise_bound
