"""Correlations between numeric columns, and feature ranking against a class label.

Every ranking and broadcast in this module handles at most one row per input column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.numeric import (
    equal_width_bin,
    finite,
    coalesce_false,
    pearson,
    has_multiple_values,
)
from tallycast.operators.profiling import DEFAULT_BINS, stack_numbers


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over the `n` rows where both are finite.

    The upper triangle of the matrix is aggregated map-side in a single scan and then mirrored.
    """
    column_names = F.lit(list(columns)).cast("array<string>")
    index_a = F.col("first")
    index_b = F.col("first") + F.col("offset")
    upper_triangle = (
        df.select(F.array(*map(finite, columns)).cast("array<double>").alias("values"))
        .select("values", F.posexplode("values").alias("first", "x"))
        .select(
            "first",
            "x",
            F.posexplode(F.slice("values", index_a + 1, len(columns))).alias(
                "offset", "y"
            ),
        )
        .groupBy("first", "offset")
        .agg(F.regr_count("x", "y").alias("n"), pearson("x", "y").alias("correlation"))
    )
    symmetric_pairs = F.array_distinct(
        F.array(
            F.struct(
                column_names[index_a].alias("column_a"),
                column_names[index_b].alias("column_b"),
            ),
            F.struct(
                column_names[index_b].alias("column_a"),
                column_names[index_a].alias("column_b"),
            ),
        )
    )
    return upper_triangle.select(F.inline(symmetric_pairs), "n", "correlation")


def _stack_feature_target_pairs(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    pairs = stack_numbers(df, features, [finite(target).alias("target")])
    return pairs.dropna().withColumnRenamed("column_name", "feature")


def top_correlations(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Return the top `k` features by absolute correlation with the target, with feature and target ranges."""
    rank_order = [F.abs("correlation").desc(), "feature"]
    return (
        _stack_feature_target_pairs(df, features, target)
        .groupBy("feature")
        .agg(
            pearson("value", "target").alias("correlation"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("target").alias("min_target"),
            F.max("target").alias("max_target"),
        )
        .dropna(subset="correlation")
        .orderBy(*rank_order)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*rank_order)))
    )


def scatter_density(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    k: int = 3,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute 2D histograms of the `k` most correlated features against the target, omitting empty bins."""

    def assign_bin(name: str) -> Column:
        return equal_width_bin(
            F.col(name), F.col(f"min_{name}"), F.col(f"max_{name}"), bins
        )

    return (
        _stack_feature_target_pairs(df, features, target)
        .join(F.broadcast(top_correlations(df, features, target, k)), "feature")
        .withColumns(
            {"feature_bin": assign_bin("value"), "target_bin": assign_bin("target")}
        )
        .groupBy("feature", "rank_no", "correlation", "feature_bin", "target_bin")
        .agg(F.count("*").alias("n"))
    )


def rank_by_f_score(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Rank numeric features by one-way ANOVA F-score across classes and flag the top `k` as `selected`.

    The score is null if a feature occurs in fewer than two classes or is constant within every class.
    """
    class_size = F.col("size")
    class_mean = F.col("mean")
    window = Window.partitionBy("feature")
    class_stats = (
        stack_numbers(df, features, [F.col(target).alias("label")])
        .groupBy(F.col("column_name").alias("feature"), "label")
        .agg(
            F.count("value").alias("size"),
            F.avg("value").alias("mean"),
            F.when(has_multiple_values("value"), F.var_pop("value"))
            .otherwise(0.0)
            .alias("variance"),
        )
        .withColumn(
            "overall_mean",
            F.try_divide(
                F.sum(class_size * class_mean).over(window),
                F.sum(class_size).over(window),
            ),
        )
    )
    n = F.sum(class_size)
    n_classes = F.count(class_mean)
    mean_square_between = F.try_divide(
        F.sum(class_size * (class_mean - F.col("overall_mean")) ** 2), n_classes - 1
    )
    mean_square_within = F.try_divide(
        F.sum(class_size * F.col("variance")), n - n_classes
    )
    rank_no = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("f_score"), "feature")
    )
    return (
        class_stats.groupBy("feature")
        .agg(
            n.alias("n"),
            F.try_divide(mean_square_between, mean_square_within).alias("f_score"),
        )
        .withColumn("rank_no", F.when(F.col("f_score").isNotNull(), rank_no))
        .withColumn("selected", coalesce_false(F.col("rank_no") <= k))
    )
