"""Schema-based classification of columns as numeric or categorical."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


@dataclass(frozen=True)
class FeatureRoles:
    """The numeric and categorical feature columns of a DataFrame, each in schema order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, exclude: Collection[str] = ()) -> FeatureRoles:
        """Classify columns as numeric (including decimals) or else categorical. Pass keys and targets in `exclude`."""
        fields = [field for field in df.schema if field.name not in exclude]
        return cls(
            numeric=tuple(
                field.name
                for field in fields
                if isinstance(field.dataType, NumericType)
            ),
            categorical=tuple(
                field.name
                for field in fields
                if not isinstance(field.dataType, NumericType)
            ),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical
