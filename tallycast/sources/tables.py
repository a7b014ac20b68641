"""Loaders for tables, SQL results and time series, with up-front schema validation."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TypeGroup = tuple[type[DataType], ...]

ANY: TypeGroup = (DataType,)
TEXT: TypeGroup = (StringType,)
NUMBER: TypeGroup = (NumericType,)
INTEGER: TypeGroup = (IntegralType,)
TIME: TypeGroup = (DateType, TimestampType, TimestampNTZType)


def require_columns(
    df: DataFrame, expected_types: Mapping[str, TypeGroup]
) -> DataFrame:
    """Validate the schema and return `df`, or raise one error listing every missing or mistyped column."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"'{name}' has the unsuitable type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"'{name}' is absent"
        )
        for name, allowed_types in expected_types.items()
        if not isinstance(actual_types.get(name), allowed_types)
    ]
    if errors:
        raise ValueError(
            f"The table does not fit: {'; '.join(errors)}. Its columns are {df.columns}."
        )
    return df


def load_query(
    spark: SparkSession,
    query: str,
    args: Mapping[str, Any] | None = None,
    **frames: DataFrame,
) -> DataFrame:
    """Run a SQL query, binding `:name` parameters from `args` and `{name}` placeholders from `frames`."""
    return spark.sql(query, args=dict(args or {}), **frames)


def is_path(table: str) -> bool:
    """Return whether a table reference is a Parquet path, meaning that it contains a slash."""
    return "/" in table


def load_table(spark: SparkSession, table: str, limit: int | None = None) -> DataFrame:
    """Read a catalog table or a Parquet path. `limit` caps the row count for previews."""
    if not table:
        raise ValueError("No table is named: give a catalog name or a Parquet path.")
    df = spark.read.parquet(table) if is_path(table) else spark.table(table)
    return df if limit is None else df.limit(limit)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files with a header. Without a schema, an extra pass infers the types."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        inferSchema=schema is None,
        mode="FAILFAST",
    )


def load_timeseries(
    spark: SparkSession, table: str, unique_id: str | None = None
) -> DataFrame:
    """Read a time series table with lowercased column names, optionally filtered to one series.

    The table requires `unique_id`, `ds` and `y`; additional columns are kept as regressors.
    """
    df = load_table(spark, table)
    df = df.toDF(*[name.lower() for name in df.columns])
    require_columns(df, {"unique_id": ANY, "ds": TIME + TEXT, "y": NUMBER})
    if unique_id is not None:
        df = df.filter(F.col("unique_id") == unique_id)
    return df.withColumns(
        {"ds": F.col("ds").cast("date"), "y": F.col("y").cast("double")}
    )
