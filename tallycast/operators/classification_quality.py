"""Evaluation metrics for classifiers.

Label metrics expect `actual` and `predicted` class columns. Ranking metrics expect a binary `actual`
(0 or 1) and a `score`. All groups in `by`, such as models or folds, are evaluated in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.operators.score_slices import area_sums
from tallycast.plans.joins import join_null_safe
from tallycast.plans.ordering import with_running_totals

CLASS_SCORES = ("precision_value", "recall_value", "f1_value")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _cell_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, "actual", "predicted").agg(F.count("*").alias("n"))


def confusion_matrix(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count `n` of every (actual, predicted) class pair per group, with 0 for unobserved pairs."""
    cell_counts = _cell_counts(scored, by)
    class_pairs = (
        cell_counts.groupBy(*by)
        .agg(
            F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
                "classes"
            )
        )
        .withColumn("actual", F.explode("classes"))
        .select(*by, "actual", F.explode("classes").alias("predicted"))
    )
    return join_null_safe(
        class_pairs, cell_counts, [*by, "actual", "predicted"], "left"
    ).fillna(0, "n")


def class_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `support`, `n_correct` and the `CLASS_SCORES` per class `label`. Undefined scores are 0."""
    n, zero = F.col("n"), F.lit(0)
    n_correct = F.when(F.col("actual") == F.col("predicted"), n).otherwise(zero)
    label_type = scored.schema["actual"].dataType.simpleString()
    counts_type = f"struct<label: {label_type}, support: bigint, n_predicted: bigint, n_correct: bigint>"
    label_counts = F.array(
        F.struct("actual", n, zero, n_correct).cast(counts_type),
        F.struct("predicted", zero, n, zero).cast(counts_type),
    )
    support = F.sum("support")
    n_predicted = F.sum("n_predicted")
    true_positives = F.sum("n_correct")
    return (
        _cell_counts(scored, by)
        .select(*by, F.inline(label_counts))
        .groupBy(*by, "label")
        .agg(
            support.alias("support"),
            true_positives.alias("n_correct"),
            _ratio_or_zero(true_positives, n_predicted).alias("precision_value"),
            _ratio_or_zero(true_positives, support).alias("recall_value"),
            _ratio_or_zero(2 * true_positives, support + n_predicted).alias("f1_value"),
        )
    )


def _weighted_by_support(metric: str) -> Column:
    return F.sum(F.col(metric) * F.col("support")) / F.sum("support")


def label_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n`, `accuracy` and `f1_weighted` per group."""
    return (
        class_scores(scored, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n"),
            (F.sum("n_correct") / F.sum("support")).alias("accuracy"),
            _weighted_by_support("f1_value").alias("f1_weighted"),
        )
    )


def classification_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return per-class, macro-average and weighted-average rows for each group, identified by `row_kind`."""
    group_window = Window.partitionBy(*by)
    row_kind = F.col("row_kind")
    class_label = F.when(row_kind == "class", F.col("label").cast("string")).otherwise(
        ""
    )
    return (
        class_scores(scored, by)
        .withColumn(
            "accuracy",
            F.sum("n_correct").over(group_window) / F.sum("support").over(group_window),
        )
        .withColumn("row_kind", F.explode(F.lit(["class", "macro", "weighted"])))
        .groupBy(*by, row_kind, class_label.alias("class_label"))
        .agg(
            F.sum("support").alias("support"),
            *[
                F.when(row_kind == "weighted", _weighted_by_support(metric))
                .otherwise(F.avg(metric))
                .alias(metric)
                for metric in CLASS_SCORES
            ],
            F.max("accuracy").alias("accuracy"),
        )
    )


def _threshold_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals by descending score and group totals."""
    score_counts = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("actual") == 1).alias("positives"),
        F.count_if(F.col("actual") == 0).alias("negatives"),
    )
    count_cols = {"positives": F.col("positives"), "negatives": F.col("negatives")}
    return with_running_totals(
        score_counts, by, [F.desc("threshold")], count_cols
    ).withColumnsRenamed({"running_positives": "tp", "running_negatives": "fp"})


def threshold_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    tp, fp = F.col("tp"), F.col("fp")
    return _threshold_counts(scored, by).select(
        *by,
        "threshold",
        tp,
        fp,
        F.try_divide(tp, F.col("total_positives")).alias("tpr"),
        F.try_divide(fp, F.col("total_negatives")).alias("fpr"),
        (tp / (tp + fp)).alias("precision_value"),
    )


def areas_under_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact `roc_auc`, counting tied pairs as 0.5, and `pr_auc` as step-wise average precision."""
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    n = n_positive + n_negative
    return (
        area_sums(scored, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            n_positive.alias("n_positive"),
            (n_positive / n).alias("positive_share"),
            F.try_divide(
                F.sum("ordered_pairs"), n_positive.cast("double") * n_negative
            ).alias("roc_auc"),
            F.try_divide(F.sum("precisions"), n_positive).alias("pr_auc"),
        )
    )
