"""Imputation, scaling and one-hot encoding, fitted on training data and applied unchanged to other data."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import as_column, finite
from tallycast.functions.reshape import explode_entries
from tallycast.operators.profiling import column_distributions, stack_categories
from tallycast.operators.roles import FeatureRoles
from tallycast.plans.execution import materialize, run_concurrently
from tallycast.plans.joins import join_lookup
from tallycast.plans.ordering import POSITION, with_position
from tallycast.sources.storage import Location

MAX_ONE_HOT_SLOTS = 10_000
MAX_COMPARED_SLOTS = 64  # Per-category comparisons avoid intermediate arrays, but too many bloat the generated code.

FillStrategy = Literal["median", "mean", "most_frequent"]


@dataclass(frozen=True)
class NumericScaler:
    """A column's fill value, and its mean and population standard deviation after imputation."""

    fill: float
    mean: float
    scale: float

    def impute(self, column: str) -> Column:
        return F.coalesce(finite(column), F.lit(self.fill))

    def standardise(self, column: str) -> Column:
        return (self.impute(column) - self.mean) / self.scale


def category_counts(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a `column_name, category, count` row for each distinct non-null value of each column."""
    return (
        stack_categories(train_df, columns)
        .dropna()
        .groupBy("column_name", "category")
        .count()
    )


def most_frequent(counts: DataFrame) -> dict:
    """Return each column's mode from the output of `category_counts`, breaking ties by the smallest value."""
    mode = F.min(F.struct(-F.col("count"), "category"))["category"]
    return dict(counts.groupBy("column_name").agg(mode).collect())


def fit_scalers(
    train_df: DataFrame, columns: Sequence[str], strategy: FillStrategy = "median"
) -> dict[str, NumericScaler]:
    """Fit a scaler for each column with at least one finite value. Constant columns get a scale of 1."""
    stats_df = column_distributions(train_df, columns).description()
    column_stats = {row.column_name: row for row in stats_df.collect() if row.n}
    if strategy == "most_frequent":
        counts_df = category_counts(train_df, columns)
        fill_values = most_frequent(
            counts_df.withColumn("category", F.col("category").cast("double"))
        )
    else:
        fill_values = {
            name: row[{"median": "q2", "mean": "mean_value"}[strategy]]
            for name, row in column_stats.items()
        }

    def build_scaler(name: str) -> NumericScaler:
        row = column_stats[name]
        missing_ratio = 1 - row.n / row.n_rows
        shift = fill_values[name] - row.mean_value
        observed_variance = (row.sd_value or 0.0) ** 2 * (row.n - 1) / row.n
        variance = (1 - missing_ratio) * (observed_variance + missing_ratio * shift**2)
        return NumericScaler(
            fill_values[name],
            row.mean_value + missing_ratio * shift,
            math.sqrt(variance) or 1.0,
        )

    return {name: build_scaler(name) for name in columns if name in column_stats}


@dataclass(frozen=True)
class Preprocessor:
    """Imputes and standardises numeric columns; imputes categorical columns with the mode and one-hot encodes them.

    Encoded features are named `num__<column>` and `cat__<column>_<value>`. Categories unseen in training
    are encoded as all zeros, and columns with no values in the training data are dropped.
    """

    scalers: dict[str, NumericScaler]
    modes: dict[str, str]
    categories: DataFrame
    max_slots: int = MAX_ONE_HOT_SLOTS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        roles: FeatureRoles,
        strategy: FillStrategy = "median",
        max_slots: int = MAX_ONE_HOT_SLOTS,
    ) -> Preprocessor:
        def fit_categories() -> tuple[DataFrame, dict[str, str]]:
            counts_df = materialize(category_counts(train_df, roles.categorical))
            return counts_df.drop("count"), most_frequent(counts_df)

        scalers, (categories_df, modes) = run_concurrently(
            train_df.sparkSession,
            lambda: fit_scalers(train_df, roles.numeric, strategy),
            fit_categories,
        )
        return cls(
            scalers,
            {name: modes[name] for name in roles.categorical if name in modes},
            categories_df,
            max_slots,
        )

    @property
    def columns(self) -> list[str]:
        """The input columns in use, in the same order as `vector`."""
        return [*self.scalers, *self.modes]

    def _imputed_category(self, column: str) -> Column:
        return F.coalesce(as_column(column).cast("string"), F.lit(self.modes[column]))

    @staticmethod
    def _slot_name() -> Column:
        return F.concat(F.lit("cat__"), "column_name", F.lit("_"), "category").alias(
            "feature"
        )

    def feature_names(self) -> DataFrame:
        """Return each encoded `feature` and its `position`: numeric first, then each column's sorted categories."""
        numeric_df = self.categories.sparkSession.range(1).select(
            explode_entries(
                {name: F.lit(f"num__{name}") for name in self.scalers},
                "column_name",
                "feature",
                "string",
            )
        )
        features_df = numeric_df.union(
            self.categories.select("column_name", self._slot_name())
        )
        column_position = F.array_position(
            F.lit(self.columns).cast("array<string>"), F.col("column_name")
        )
        ordered_df = with_position(features_df, [], [column_position, "feature"])
        return ordered_df.select(F.col(POSITION).alias("position"), "feature")

    def sparse_matrix(self, df: DataFrame, key: str) -> DataFrame:
        """Return `key, feature, feature_value` rows for each numeric feature and each non-zero one-hot feature.

        This long format supports any number of categories.
        """
        standardised = {
            f"num__{name}": scaler.standardise(name)
            for name, scaler in self.scalers.items()
        }
        imputed = {name: self._imputed_category(name) for name in self.modes}
        stacked_df = df.select(
            key, explode_entries(imputed, "column_name", "category", "string")
        )
        matched_df = join_lookup(
            stacked_df, self.categories, ["column_name", "category"], "left_semi"
        )
        one_hot_df = matched_df.select(
            key, self._slot_name(), F.lit(1.0).alias("feature_value")
        )
        return df.select(
            key, explode_entries(standardised, "feature", "feature_value")
        ).union(one_hot_df)

    @cached_property
    def slots(self) -> dict[str, list[str]]:
        """The sorted training categories of each categorical column. Raises if the total exceeds `max_slots`."""
        rows = self.categories.take(self.max_slots + 1)
        if len(rows) > self.max_slots:
            raise ValueError(
                f"The columns {list(self.modes)} have over {self.max_slots} values, too many for one-hot "
                "coding. Pass the many-valued ones through target_encode or ordinal_encode first."
            )
        return {
            name: sorted(row.category for row in rows if row.column_name == name)
            for name in self.modes
        }

    def vector(self) -> Column:
        """Build a feature array with one element per column: the standardised value or the category index.

        Category indices are zero-based, and unseen categories get the index after the last known one.
        """

        def index_category(column: str) -> Column:
            categories = self.slots[column]
            vocabulary = F.from_json(F.lit(json.dumps(categories)), "array<string>")
            return F.pmod(
                F.array_position(vocabulary, self._imputed_category(column)) - 1,
                len(categories) + 1,
            )

        standardised = [
            scaler.standardise(name) for name, scaler in self.scalers.items()
        ]
        return F.array(*standardised, *map(index_category, self.modes)).cast(
            "array<double>"
        )

    @property
    def encoded_names(self) -> list[str]:
        """The encoded feature names, in the same order as `feature_names`."""
        one_hot_names = [
            f"cat__{column}_{value}"
            for column, values in self.slots.items()
            for value in values
        ]
        return [*(f"num__{column}" for column in self.scalers), *one_hot_names]

    @property
    def width(self) -> int:
        """The length of `dense_array`. With no features it holds a single 0, because MLlib requires at least one."""
        return max(len(self.encoded_names), 1)

    def dense_array(self) -> Column:
        """Build a dense feature array with one element per encoded feature."""
        if 0 < sum(map(len, self.slots.values())) <= MAX_COMPARED_SLOTS:
            flags = [
                self._imputed_category(name) == value
                for name, values in self.slots.items()
                for value in values
            ]
            standardised = [
                scaler.standardise(name) for name, scaler in self.scalers.items()
            ]
            return F.array(*standardised, *[flag.cast("double") for flag in flags])
        indexed_features = self.vector()
        n_numeric = len(self.scalers)

        def one_hot_encode(position: int, size: int) -> Column:
            category_index = indexed_features[position].cast("int")
            return F.slice(
                F.array_insert(
                    F.array_repeat(F.lit(0.0), size), category_index + 1, 1.0
                ),
                1,
                size,
            )

        one_hot_arrays = [
            one_hot_encode(n_numeric + i, len(values))
            for i, values in enumerate(self.slots.values())
        ]
        numeric_array = F.array(
            *[indexed_features[position] for position in range(n_numeric)]
        ).cast("array<double>")
        return (
            F.concat(numeric_array, *one_hot_arrays)
            if self.columns
            else F.array(F.lit(0.0))
        )

    def ml_vector(self) -> Column:
        return array_to_vector(self.dense_array())

    def save(self, location: Location) -> None:
        location.write_frames(categories=self.categories)
        scalers = {name: asdict(scaler) for name, scaler in self.scalers.items()}
        stats = {"scalers": scalers, "modes": self.modes, "max_slots": self.max_slots}
        (location / "statistics.json").write_json(stats)

    @classmethod
    def load(cls, location: Location) -> Preprocessor:
        stats = (location / "statistics.json").read_json()
        scalers = {
            name: NumericScaler(**params) for name, params in stats["scalers"].items()
        }
        return cls(
            scalers,
            stats["modes"],
            (location / "categories").read_frame(),
            stats["max_slots"],
        )
