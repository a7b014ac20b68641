"""Evaluation metrics for validation, hyperparameter search and permutation importance.

Inputs have `actual` and `predicted` columns. Binary classification inputs also have the positive-class
`score` and a 0/1 `is_positive` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions import accuracy
from tallycast.operators.classification_quality import areas_under_curves, label_metrics


@dataclass(frozen=True)
class Metric:
    """An evaluation metric. `measure(rows, by)` returns one row per group, with a column named after the metric."""

    name: str
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    higher_is_better: bool

    @classmethod
    def aggregate(
        cls, name: str, agg_fn: Callable[[], Column], higher_is_better: bool = False
    ) -> Metric:
        """Create a custom metric from a function that returns an aggregate expression."""
        return cls(
            name,
            lambda rows, by: rows.groupBy(*by).agg(agg_fn().alias(name)),
            higher_is_better,
        )

    def by_group(self, rows: DataFrame, by: Sequence[str]) -> dict[tuple, float]:
        """Collect the metric for a small number of groups, such as folds, omitting those where it is undefined."""
        scores = (
            self.measure(rows, by)
            .select(*by, self.name)
            .dropna(subset=self.name)
            .collect()
        )
        # Round so that floating-point noise from summation order cannot break a tie.
        return {tuple(group): float(f"{score:.12g}") for *group, score in scores}

    def loss(self, score: float | None) -> float:
        """Convert a score to a loss, where lower is better. A missing score maps to infinity."""
        if score is None:
            return math.inf
        return -score if self.higher_is_better else score


def _compute_auc_metrics(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return areas_under_curves(rows.withColumn("actual", F.col("is_positive")), by)


ACCURACY = Metric("accuracy", label_metrics, higher_is_better=True)
F1_WEIGHTED = Metric("f1_weighted", label_metrics, higher_is_better=True)
ROC_AUC = Metric("roc_auc", _compute_auc_metrics, higher_is_better=True)
PR_AUC = Metric("pr_auc", _compute_auc_metrics, higher_is_better=True)
MAE = Metric.aggregate("mae", partial(accuracy.mae, "actual", "predicted"))
RMSE = Metric.aggregate("rmse", partial(accuracy.rmse, "actual", "predicted"))
MAPE = Metric.aggregate("mape", partial(accuracy.mape, "actual", "predicted"))
R2 = Metric.aggregate(
    "r2", partial(accuracy.r2, "actual", "predicted"), higher_is_better=True
)
