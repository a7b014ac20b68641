"""Helpers for comparing results and for building small inputs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallycast.learning.boosting import BoostingSettings

MONDAY = date(2024, 1, 1)
# Each tree level triggers a Spark job, so tests use fewer trees and a higher learning rate.
FAST_BOOSTING_SETTINGS = BoostingSettings(n_trees=15, learning_rate=0.25)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, rtol=1e-9, atol=tolerance
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return MONDAY + timedelta(days=offset)


def make_panel(
    spark: SparkSession, series: dict, freq: str = "B", **regressors: dict
) -> DataFrame:
    """Build a gap-free panel in random row order from values keyed by series ID. All series start on `MONDAY`."""
    series_frames = [
        pd.DataFrame(
            {
                "unique_id": series_id,
                "ds": pd.date_range(MONDAY, periods=len(values), freq=freq).date,
                "y": np.asarray(values, float),
                **{
                    column: np.asarray(values_by_id[series_id], float)
                    for column, values_by_id in regressors.items()
                },
            }
        )
        for series_id, values in series.items()
    ]
    shuffled = pd.concat(series_frames).sample(frac=1, random_state=0)
    return spark.createDataFrame(pa.Table.from_pandas(shuffled, preserve_index=False))


def collect_by_series(df: DataFrame, column: str = "yhat") -> dict[str, np.ndarray]:
    """Collect a column's values in date order, keyed by series ID."""
    rows = df.select("unique_id", "ds", column).toArrow().to_pandas().sort_values("ds")
    return {
        series_id: group[column].to_numpy()
        for series_id, group in rows.groupby("unique_id")
    }


@contextmanager
def cluster_like_plans(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()
