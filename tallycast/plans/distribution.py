"""Exact quantiles and box-plot statistics for groups of any size.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module computes
value counts first, range-partitions them, and derives quantiles from the cumulative counts,
so a skewed group is spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.numeric import (
    corrected_skewness,
    finite,
    iqr_fences,
    has_multiple_values,
)
from tallycast.plans.ordering import SLICE, with_slice_running_totals, slice_by_range

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def _quantile_rank(probability: Column | float) -> Column:
    return (F.col("total_count") - 1) * probability


def _contains_rank(rank: Column) -> Column:
    """Check whether the zero-based `rank` falls within the current value's rank range."""
    return (F.col("running_count") - F.col("count") <= rank) & (
        rank < F.col("running_count")
    )


def _quantile(probability: Column | float, interpolate: bool = True) -> Column:
    """Build an aggregate that linearly interpolates the two values around rank p(n - 1), or takes the lower one."""
    rank = _quantile_rank(probability)
    lower = F.max(F.when(_contains_rank(F.floor(rank)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(rank)), F.col("value")))
    return (
        lower + (upper - lower) * F.max(rank - F.floor(rank)) if interpolate else lower
    )


def _summary_aggregates() -> dict[str, Column]:
    value, count = F.col("value"), F.col("count")
    mean = F.try_divide(F.col("total_mass"), F.col("total_count"))
    n = F.zeroifnull(F.sum(count))
    deviation = value - mean
    sum_squares = F.when(
        has_multiple_values(value), F.sum(count * deviation * deviation)
    ).otherwise(0.0)
    sum_cubes = F.sum(count * deviation * deviation * deviation)
    return {
        "n_rows": F.zeroifnull(F.sum("rows")),
        "n": n,
        "n_distinct": F.count(value),
        "mean_value": F.when(has_multiple_values(value), F.max(mean)).otherwise(
            F.min(value)
        ),
        "sd_value": F.when(n > 1, F.sqrt(sum_squares / (n - 1))),
        "min_value": F.min(value),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        "max_value": F.max(value),
        "skewness": corrected_skewness(
            F.try_divide(F.sqrt(n) * sum_cubes, sum_squares**1.5),
            n,
            has_multiple_values(value),
        ),
    }


class Distribution:
    """The sorted value counts of a numeric column within each group.

    The input is scanned once, on construction. NaN and infinite values are treated as missing.
    """

    def __init__(self, df: DataFrame, value: Column | str, by: Sequence[str] = ()):
        self.by = list(by)
        counts_df = (
            df.groupBy(*by, finite(value).alias("value"))
            .agg(F.count("*").alias("rows"))
            .withColumn(
                "count", F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
            )
        )
        self._counts = slice_by_range(counts_df, by, ["value"])
        measures = {"count": F.col("count"), "mass": F.col("count") * F.col("value")}
        self._ranked = with_slice_running_totals(self._counts, by, ["value"], measures)

    def quantiles(
        self, probabilities: Sequence[float], interpolate: bool = True
    ) -> DataFrame:
        """Return one `quantile` per non-empty group and probability, with the probability's index as `quantile_no`."""
        exploded_probabilities = F.posexplode(
            F.lit([float(p) for p in probabilities])
        ).alias("quantile_no", "probability")
        rank = _quantile_rank(F.col("probability"))
        return (
            self._ranked.select("*", exploded_probabilities)
            .filter(_contains_rank(F.floor(rank)) | _contains_rank(F.ceil(rank)))
            .groupBy(*self.by, "quantile_no")
            .agg(_quantile(F.col("probability"), interpolate).alias("quantile"))
        )

    def description(self) -> DataFrame:
        """Return one row of summary statistics per group, including groups whose values are all missing.

        Counts: `n_rows`, `n` (non-missing values) and `n_distinct`. Location: `mean_value`, `min_value`, `q1`,
        `q2`, `q3` and `max_value`. Shape: `sd_value` (sample standard deviation) and bias-corrected `skewness`.
        """
        return self._ranked.groupBy(*self.by).agg(
            *[expr.alias(name) for name, expr in _summary_aggregates().items()]
        )

    def summary(self) -> DataFrame:
        """Return `description` plus `whisker_low`, `whisker_high` and `n_outliers`, computed in a second pass."""
        aggregates = _summary_aggregates()
        value = F.col("value")
        # Replicate each group's statistics per slice to salt the join back to its values.
        slice_stats_df = (
            self._ranked.groupBy(*self.by)
            .agg(
                F.collect_set(SLICE).alias("slices"),
                *[expr.alias(name) for name, expr in aggregates.items()],
            )
            .select(F.explode("slices").alias(SLICE), *aggregates)
        )
        is_inlier = value.between(*iqr_fences(F.col("q1"), F.col("q3")))
        return (
            self._counts.join(slice_stats_df, SLICE)
            .groupBy(*self.by)
            .agg(
                *[F.max(name).alias(name) for name in aggregates],
                F.min(F.when(is_inlier, value)).alias("whisker_low"),
                F.max(F.when(is_inlier, value)).alias("whisker_high"),
                F.zeroifnull(F.sum(F.when(~is_inlier, F.col("count")))).alias(
                    "n_outliers"
                ),
            )
        )
