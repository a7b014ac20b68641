"""Expressions for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_entries(
    columns: Mapping[str, Column],
    key_name: str,
    value_name: str,
    value_type: str = "double",
) -> Column:
    """Explode a mapping into one row per entry, with output columns `key_name` and `value_name`."""
    entries = [
        F.struct(F.lit(key).alias(key_name), column.cast(value_type).alias(value_name))
        for key, column in columns.items()
    ]
    return F.inline(
        F.array(*entries).cast(
            f"array<struct<{key_name}: string, {value_name}: {value_type}>>"
        )
    )
