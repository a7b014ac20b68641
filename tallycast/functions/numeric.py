"""ANSI-safe numeric expressions that treat NaN and infinities as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

IQR_FACTOR = 1.5


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, quoting it so that dots and spaces are treated literally."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null input. Spark orders NaN above infinity."""
    number = as_column(value).cast("double")
    return (number > -math.inf) & (number < math.inf)


def finite(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def safe_log(value: Column | str) -> Column:
    """Return the natural logarithm of a finite, positive value, and null otherwise."""
    return F.log(finite(value))


def safe_sqrt(value: Column | str) -> Column:
    """Return the square root of a finite, non-negative value, and null otherwise."""
    return F.when(finite(value) >= 0, F.sqrt(finite(value)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is missing, the denominator is 0 or the result overflows."""
    return finite(F.try_divide(finite(numerator), finite(denominator)))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, or null if the total is 0."""
    return F.try_divide(100.0 * as_column(part), as_column(total))


def coalesce_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 otherwise."""
    return coalesce_false(condition).cast("double")


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: return whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(as_column(value)) < F.max(as_column(value))


def corrected_skewness(
    moment_skewness: Column, n: Column, has_variance: Column
) -> Column:
    """Apply the small-sample correction to m3 / m2^1.5. Return null if n < 3, and 0 for zero variance."""
    n = n.cast("double")
    return F.when(
        n >= 3,
        F.when(has_variance, moment_skewness * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(
            0.0
        ),
    )


def sample_skewness(value: Column | str) -> Column:
    """Aggregate: return the bias-corrected skewness."""
    value = as_column(value)
    return corrected_skewness(
        F.skewness(value), F.count(value), has_multiple_values(value)
    )


def pearson(col1: Column | str, col2: Column | str) -> Column:
    """Aggregate: return the Pearson correlation over pairwise-complete rows, or null if either input is constant."""
    col1 = as_column(col1)
    col2 = as_column(col2)
    x = F.when(col2.isNotNull(), col1)
    y = F.when(col1.isNotNull(), col2)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the value's zero-based bin index between `low` and `high`. The last bin includes `high`."""
    bin_index = F.least(
        F.floor(n_bins * (value - low) / (high - low)), F.lit(n_bins - 1)
    )
    return (
        F.when(value >= high, n_bins - 1).when(value.isNotNull(), bin_index).cast("int")
    )


def iqr_fences(
    q1: Column, q3: Column, factor: float = IQR_FACTOR
) -> tuple[Column, Column]:
    """Return Tukey's lower and upper fences. Values strictly outside them are outliers."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
