"""Box-Cox and Yeo-Johnson transforms, fitted by maximum likelihood.

Both have the form (exp(p * s) - 1) / p, where s is the log-transformed value. For Box-Cox, s is ln(x) and
the exponent p is lambda. For Yeo-Johnson, s is ln(1 + |x|) with the sign of x, and p is lambda, or
lambda - 2 for negative values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.numeric import (
    as_column,
    finite,
    coalesce_false,
    safe_log,
    sample_skewness,
)
from tallycast.functions.reshape import explode_entries
from tallycast.operators.profiling import MAX_TOLERATED_SKEWNESS
from tallycast.plans.execution import map_concurrently

TransformFamily = Literal["box_cox", "yeo_johnson"]

# Lambda is a multiple of 0.001 from -5 to 5. The limit and search steps are in thousandths.
LAMBDA_LIMIT = 5000
SEARCH_STEPS = (250, 16, 1)


def _log_transform(family: TransformFamily, value: Column | str) -> Column:
    return (
        safe_log(value)
        if family == "box_cox"
        else F.signum(finite(value)) * F.log1p(F.abs(finite(value)))
    )


def _exponent(
    family: TransformFamily, lambda_value: Column, signed_value: Column
) -> Column:
    return (
        lambda_value
        if family == "box_cox"
        else F.when(signed_value < 0, lambda_value - 2).otherwise(lambda_value)
    )


def _power_transform_from_log(log_value: Column, exponent: Column) -> Column:
    return F.when(exponent == 0, log_value).otherwise(
        F.try_divide(F.expm1(exponent * log_value), exponent)
    )


def _find_best_lambda(
    train_df: DataFrame, column: str, family: TransformFamily
) -> float | None:
    """Grid-search for the lambda that maximises the profile likelihood; None with fewer than two distinct values.

    The log-likelihood is concave in lambda, so each pass narrows the grid around its best point.
    """
    log_df = train_df.select(_log_transform(family, column).alias("s")).dropna()
    log_value = F.col("s")
    lambda_value = F.col("thousandths") / 1000
    min_log, max_log, mean_log = log_df.agg(
        F.min(log_value), F.max(log_value), F.avg(log_value)
    ).first()
    if min_log == max_log:
        return None
    # When all values share one exponent, centring the log values cancels the Jacobian and avoids overflow.
    centre = mean_log if family == "box_cox" or min_log >= 0 or max_log < 0 else 0.0
    variance = F.var_pop(
        _power_transform_from_log(
            log_value - centre, _exponent(family, lambda_value, log_value)
        )
    )
    log_likelihood = lambda_value * (mean_log - centre) - safe_log(variance) / 2
    best_thousandths, search_radius = 0, LAMBDA_LIMIT
    for step in SEARCH_STEPS:
        low = max(best_thousandths - search_radius, -LAMBDA_LIMIT)
        high = min(best_thousandths + search_radius, LAMBDA_LIMIT)
        grid_df = log_df.withColumn(
            "thousandths", F.explode(F.sequence(F.lit(low), F.lit(high), F.lit(step)))
        )
        scores = (
            grid_df.groupBy("thousandths")
            .agg(log_likelihood.alias("likelihood"))
            .dropna()
            .collect()
        )
        if not scores:
            return None
        best_thousandths = max(
            scores, key=lambda row: (row.likelihood, -row.thousandths)
        ).thousandths
        search_radius = step
    return best_thousandths / 1000


@dataclass(frozen=True)
class PowerTransform:
    """A monotonic transform that makes a skewed column approximately normal, then standardises it."""

    family: TransformFamily
    lambda_value: float
    mean: float = 0.0
    scale: float = 1.0

    @classmethod
    def fit(
        cls, train_df: DataFrame, column: str, family: TransformFamily = "yeo_johnson"
    ) -> PowerTransform | None:
        """Fit the transform, or return None with fewer than two distinct values. Box-Cox uses only positive values."""
        lambda_value = _find_best_lambda(train_df, column, family)
        if lambda_value is None:
            return None
        unscaled = cls(family, lambda_value)
        mean, scale = train_df.agg(
            F.avg(unscaled.apply(column)), F.stddev_pop(unscaled.apply(column))
        ).first()
        return replace(unscaled, mean=mean, scale=scale or 1.0)

    def apply(self, value: Column | str) -> Column:
        """Return the transformed value, or null outside the transform's domain."""
        log_value = _log_transform(self.family, value)
        return (
            _power_transform_from_log(
                log_value, _exponent(self.family, F.lit(self.lambda_value), log_value)
            )
            - self.mean
        ) / self.scale

    def invert(self, transformed: Column | str) -> Column:
        """Apply the inverse transform, returning null if no value maps to `transformed`."""
        unscaled = as_column(transformed) * self.scale + self.mean
        exponent = _exponent(self.family, F.lit(self.lambda_value), unscaled)
        log_value = F.when(exponent == 0, unscaled).otherwise(
            F.try_divide(F.log1p(exponent * unscaled), exponent)
        )
        return (
            F.exp(log_value)
            if self.family == "box_cox"
            else F.signum(log_value) * F.expm1(F.abs(log_value))
        )


def compare_transforms(df: DataFrame, column: str) -> DataFrame:
    """Compare a column's skewness before and after log, Box-Cox and Yeo-Johnson, flagging one row as `recommended`.

    For mild skewness, recommend no transform. Otherwise, recommend the one with the lowest absolute
    skewness among those defined for every value.
    """
    families = ("box_cox", "yeo_johnson")
    best_lambdas = map_concurrently(
        df.sparkSession, lambda family: _find_best_lambda(df, column, family), families
    )
    lambdas = {
        family: 1.0 if value is None else value
        for family, value in zip(families, best_lambdas)
    }
    candidates = {
        "none": finite(column),
        "log": safe_log(column),
        **{
            family: PowerTransform(family, value).apply(column)
            for family, value in lambdas.items()
        },
    }
    stats = {
        name: F.struct(F.count(value), F.lit(lambdas.get(name)), sample_skewness(value))
        for name, value in candidates.items()
    }
    stats_schema = "struct<n: bigint, lambda_value: double, skewness: double>"
    abs_skewness = F.abs("skewness")
    ranking_window = Window.orderBy(
        (
            (F.col("transform_name") == "none")
            & ~coalesce_false(abs_skewness > MAX_TOLERATED_SKEWNESS)
        ).desc(),
        F.desc("n"),
        abs_skewness.asc_nulls_last(),
        "transform_name",
    )
    return (
        df.agg(*[expr.alias(name) for name, expr in stats.items()])
        .select(
            explode_entries(
                {name: F.col(name) for name in stats},
                "transform_name",
                "figures",
                stats_schema,
            )
        )
        .select("transform_name", "figures.*")
        .withColumn("recommended", F.row_number().over(ranking_window) == 1)
    )
