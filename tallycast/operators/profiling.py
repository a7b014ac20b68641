"""Column profiling for any DataFrame. Chart functions return the aggregated data to plot.

Columns are unpivoted into `column_name, value` rows and aggregated together, so a profile scans
its input a fixed number of times regardless of the column count.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, LongType

from tallycast.functions.numeric import (
    as_column,
    equal_width_bin,
    finite,
    coalesce_false,
    percent_of,
    has_multiple_values,
)
from tallycast.functions.reshape import explode_entries
from tallycast.operators.roles import FeatureRoles
from tallycast.plans.distribution import QUARTILES, Distribution
from tallycast.plans.execution import materialize
from tallycast.plans.joins import join_lookup

DEFAULT_BINS = 40
MAX_TOLERATED_SKEWNESS = 0.5
GRADE_LIMITS_PCT = {"good": 5, "moderate": 20}
SKETCH_LOG_SIZE = (
    14  # 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
)
QUANTILE_SKETCH_ACCURACY = 1000  # The rank error is at most n / 1000.
SUMMARY_STATISTICS = (
    "n",
    "mean_value",
    "sd_value",
    "min_value",
    *QUARTILES,
    "max_value",
    "skewness",
)


def non_finite_to_null(df: DataFrame, column: str) -> Column:
    """Replace NaN and infinite values with null. Empty strings are not treated as missing."""
    is_floating = isinstance(df.schema[column].dataType, (FloatType, DoubleType))
    return (
        finite(column) + 0.0 if is_floating else as_column(column)
    )  # Adding 0 normalises -0.0 to 0.0.


def stack_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `column_name, value` rows, with missing values as null."""
    return df.select(
        *id_columns,
        explode_entries(
            {name: finite(name) for name in columns}, "column_name", "value"
        ),
    )


def stack_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot columns into `column_name, category` rows, casting values to string."""
    values = {name: non_finite_to_null(df, name) for name in columns}
    return df.select(
        *id_columns, explode_entries(values, "column_name", "category", "string")
    )


def preview(df: DataFrame, order_by: Sequence[str] = (), n: int = 5) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, or arbitrary rows if no ordering is given."""
    return (df.orderBy(*map(as_column, order_by)) if order_by else df).limit(n)


def drop_missing(
    df: DataFrame, columns: Sequence[str], how: Literal["any", "all"] = "any"
) -> DataFrame:
    """Drop rows in which any, or all, of the columns are null, NaN or infinite."""
    n_present = sum(
        non_finite_to_null(df, name).isNotNull().cast("int") for name in columns
    )
    return df.filter(n_present >= {"any": len(columns), "all": 1}[how])


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact missing counts and approximate distinct counts for each column in a single pass."""

    def profile_column(name: str) -> Column:
        n_rows = F.count("*")
        n_present = F.count(as_column(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - n_present).alias("n_missing"),
            percent_of(n_rows - n_present, n_rows).alias("missing_pct"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(as_column(name), SKETCH_LOG_SIZE)
            ).alias("approx_distinct"),
        )

    values = {name: non_finite_to_null(df, name) for name in df.columns}
    hashed_df = df.select(
        *[
            F.when(value.isNotNull(), F.xxhash64(value)).alias(name)
            for name, value in values.items()
        ]
    )
    return hashed_df.agg(
        F.array(*map(profile_column, df.columns)).alias("columns")
    ).select(F.inline("columns"))


def _exact_counts_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact `n_rows`, `n` and `n_distinct` for columns of any type by casting them to string."""
    return (
        stack_categories(df, columns)
        .groupBy("column_name", "category")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(
                F.when(F.col("category").isNotNull(), F.col("count")).otherwise(0)
            ).alias("n"),
            F.count("category").alias("n_distinct"),
        )
    )


def _is_wider_than_double(data_type: DataType) -> bool:
    return isinstance(data_type, LongType) or (
        isinstance(data_type, DecimalType) and data_type.precision > 15
    )


def quality_report(
    df: DataFrame, keys: Collection[str] = (), numeric_summary: DataFrame | None = None
) -> DataFrame:
    """Report each column's role, exact missing, distinct and outlier counts, and a grade by missing-or-outlier rate.

    Pass the summary of the numeric `column_distributions` as `numeric_summary` to avoid recomputing it.
    """
    numeric_columns = FeatureRoles.of(df, exclude=keys).numeric
    if numeric_summary is None:
        numeric_summary = column_distributions(df, numeric_columns).summary()
    # Casting longs and high-precision decimals to double can merge distinct values, so count them as strings too.
    string_cast_columns = [
        field.name
        for field in df.schema
        if field.name not in numeric_columns or _is_wider_than_double(field.dataType)
    ]
    counts_df = (
        numeric_summary.unionByName(
            _exact_counts_as_strings(df, string_cast_columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            *[
                F.max(metric).alias(metric)
                for metric in ("n_rows", "n", "n_distinct", "n_outliers")
            ]
        )
    )
    name = F.col("column_name")
    role = (
        F.when(name.isin(list(keys)), "key")
        .when(name.isin(list(numeric_columns)), "numeric")
        .otherwise("categorical")
    )
    n_missing = F.col("n_rows") - F.col("n")
    n_flagged = n_missing + F.zeroifnull("n_outliers")
    grades = [
        F.when(100 * n_flagged < limit * F.col("n_rows"), grade)
        for grade, limit in GRADE_LIMITS_PCT.items()
    ]
    return counts_df.select(
        name,
        role.alias("column_role"),
        "n_rows",
        n_missing.alias("n_missing"),
        percent_of(n_missing, "n_rows").alias("missing_pct"),
        "n_distinct",
        "n_outliers",
        F.coalesce(*grades, F.lit("poor")).alias("grade"),
    )


def missing_combinations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], row_key: str
) -> DataFrame:
    """Return `n_rows` and `share` for each combination of `missing_columns` per group.

    Duplicate rows with the same `row_key` count once. Deduplication runs after each row is reduced
    to its missing-value pattern, so long strings are never shuffled.
    """
    missing_pattern = F.concat_ws(
        ",", *[F.when(non_finite_to_null(df, name).isNull(), name) for name in columns]
    )
    return (
        df.select(row_key, *by, missing_pattern.alias("missing_columns"))
        .distinct()
        .groupBy(*by, "missing_columns")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
        )
    )


def column_distributions(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Distribution:
    """Build the value distribution for each group and `column_name`."""
    return Distribution(stack_numbers(df, columns, by), "value", [*by, "column_name"])


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics per column and flag columns skewed enough to need a transform."""
    is_skewed = coalesce_false(F.abs("skewness") > MAX_TOLERATED_SKEWNESS)
    stats_df = column_distributions(df, columns, by).description()
    return stats_df.select(
        *by, "column_name", *SUMMARY_STATISTICS, is_skewed.alias("transform_advised")
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group."""
    return (
        Distribution(df, column, by)
        .summary()
        .select(*by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")
        .withColumn("outlier_pct", percent_of("n_outliers", "n"))
    )


def approximate_quartiles(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per group in one aggregation."""
    value = finite(value)
    approx_quartiles = F.percentile_approx(
        value, list(QUARTILES.values()), QUANTILE_SKETCH_ACCURACY
    )
    return df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.min(value).alias("min_value"),
        *[approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(value).alias("max_value"),
    )


def histogram(
    df: DataFrame, column: str, by: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count each group's finite values in equal-width bins, including empty bins.

    A group with a single distinct value gets a range of width 1 centred on it.
    """
    values_df = df.select(*by, finite(column).alias("value")).dropna(subset="value")
    padding = F.when(has_multiple_values("value"), 0.0).otherwise(0.5)
    ranges_df = materialize(
        values_df.groupBy(*by).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    return (
        join_lookup(values_df, ranges_df, by)
        .groupBy(
            *by,
            low,
            high,
            equal_width_bin(F.col("value"), low, high, bins).alias("bin_no"),
        )
        .count()
        .groupBy(*by, low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            *by,
            bin_no,
            (low + bin_no * (high - low) / bins).alias("bin_low"),
            (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
            F.zeroifnull(F.try_element_at("counts", bin_no)).alias("n"),
        )
    )


def column_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a `histogram` for each column, keyed by `column_name`."""
    return histogram(stack_numbers(df, columns), "value", ["column_name"], bins)


def qq_points(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute normal Q-Q plot points from each group's exact percentiles 1 to 99, with a least-squares fit."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    normal_quantiles = F.lit(
        [NormalDist().inv_cdf(probability) for probability in probabilities]
    )
    points_df = (
        Distribution(df, column, by)
        .quantiles(probabilities)
        .select(
            *by,
            (F.col("quantile_no") + 1).alias("percent_no"),
            F.col("quantile").alias("sample_quantile"),
            normal_quantiles[F.col("quantile_no")].alias("normal_quantile"),
        )
    )
    y = F.col("sample_quantile")
    x = F.col("normal_quantile")
    window = Window.partitionBy(*by)
    return points_df.withColumns(
        {
            "fitted": F.regr_intercept(y, x).over(window)
            + F.regr_slope(y, x).over(window) * x,
            "line_r2": F.when(
                F.min(y).over(window) < F.max(y).over(window),
                F.regr_r2(y, x).over(window),
            ),
        }
    )


def _share_of_all_rows(df: DataFrame) -> Column:
    return (F.col("n_rows") / df.select(F.count("*")).scalar()).alias("share")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `share` for every `category` of each column, treating null as a category."""
    counts_df = (
        stack_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.select("*", _share_of_all_rows(df))


def target_by_category(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return `value_counts` plus the target's count, mean, exact median and standard deviation per category."""
    stacked_df = stack_categories(df, columns, [finite(target).alias("target")])
    return (
        Distribution(stacked_df, "target", ["column_name", "category"])
        .description()
        .select(
            "column_name",
            "category",
            "n_rows",
            _share_of_all_rows(df),
            "n",
            "mean_value",
            F.col("q2").alias("median_value"),
            "sd_value",
        )
    )
