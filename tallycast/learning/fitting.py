"""Train gradient-boosted trees or any other MLlib regressor or probabilistic classifier on encoded features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import finite
from tallycast.learning.boosting import BoostingSettings, first_trees
from tallycast.plans.execution import CacheBudget, map_concurrently, materialize
from tallycast.sources.storage import Location

ROWS_PER_TASK = 100_000
# During boosting, MLlib caches each row's binned features, residual and three latest predictions.
CACHED_BYTES_PER_ROW = 216
CACHED_BYTES_PER_VALUE = 4

_BOOSTING_CACHE = CacheBudget()

# Estimators must use MLlib's default column names.
Learner = BoostingSettings | Estimator


def configure(learner: Learner, overrides: Mapping[str, Any]) -> Learner:
    """Return a copy of the learner with the given fields or params overridden. Unknown names raise an error."""
    if isinstance(learner, BoostingSettings):
        return replace(learner, **overrides)
    return learner.copy(
        {learner.getParam(name): value for name, value in overrides.items()}
    )


def describe(learner: Learner) -> dict[str, Any]:
    if isinstance(learner, BoostingSettings):
        return asdict(learner)
    params = {
        param.name: value
        for param, value in learner.extractParamMap().items()
        if learner.isSet(param)
    }
    return {"estimator": type(learner).__name__, **params}


def drop_training_summary(model: Model) -> Model:
    """Drop the training summary so that the model can be serialised to tasks.

    The summary references the SparkSession, which is no longer serialisable once it has observed a query.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def group_by_shared_fit(learners: Sequence[Learner]) -> list[list[int]]:
    """Group the indices of learners that can share a fit: boosting settings that differ only in tree count."""
    groups: dict[Any, list[int]] = {}
    for index, learner in enumerate(learners):
        groups.setdefault(
            learner.recipe() if isinstance(learner, BoostingSettings) else index, []
        ).append(index)
    return list(groups.values())


@dataclass(frozen=True)
class Predictor:
    """A fitted MLlib model or a set of one-vs-rest models. `n_classes` is 0 for regression."""

    models: Sequence[Model]
    n_classes: int

    def _output(self) -> Column:
        if not self.n_classes:
            return F.array("prediction")
        # Pad with zeros, since the model omits classes above the highest label seen in training.
        probabilities = F.concat(
            vector_to_array(F.col("probability")),
            F.array_repeat(F.lit(0.0), self.n_classes),
        )
        is_binary = self.n_classes == 2 or len(self.models) > 1
        return (
            F.slice(probabilities, 2, 1)
            if is_binary
            else F.slice(probabilities, 1, self.n_classes)
        )

    def with_expected(
        self, df: DataFrame, features: Column, output_col: str = "expected"
    ) -> DataFrame:
        """Add an array column of predictions.

        It holds the predicted value (regression), the positive-class probability (binary) or all class
        probabilities (multiclass).
        """
        empty_outputs = F.array().cast("array<double>").alias("outputs")
        scored = df.drop(output_col).select(
            F.struct("*").alias("row"), features.alias("features"), empty_outputs
        )
        for model in self.models:
            scored = model.transform(scored).select(
                "row", "features", F.concat("outputs", self._output()).alias("outputs")
            )
        expected = F.col("outputs")
        if self.n_classes not in (0, 2):
            expected = F.transform(
                expected,
                lambda p: p
                / F.aggregate("outputs", F.lit(0.0), lambda acc, x: acc + x),
            )
        return scored.select("row.*", expected.alias(output_col))

    def first_trees(self, n_trees: int) -> Predictor:
        return Predictor(
            [first_trees(model, n_trees) for model in self.models], self.n_classes
        )

    def save(self, location: Location) -> None:
        PipelineModel(list(self.models)).save((location / "models").path)
        (location / "n_classes.json").write_json(self.n_classes)

    @classmethod
    def load(cls, location: Location) -> Predictor:
        return cls(
            PipelineModel.load((location / "models").path).stages,
            (location / "n_classes.json").read_json(),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data, partitioned and sorted by key alone so that fits are reproducible.

    Boosting scans `cached_bytes` of cached data for every level of every tree. A fit waits for others to
    release cache memory rather than spill their data, and its own, to disk.
    """

    rows: DataFrame
    n_classes: int
    cached_bytes: int

    @classmethod
    def prepare(
        cls, df: DataFrame, keys: Sequence[str], n_features: int, n_classes: int = 0
    ) -> TrainingSet:
        """Build a training set from `label`, `weight` and a `features` vector. Class labels are zero-based.

        Empty input is replaced with a single all-zero row, so models fitted on it predict a constant.
        """
        n_rows, n_valid = df.agg(
            F.count("*"), F.count(finite(F.col("label") * F.col("weight")))
        ).first()
        if n_valid < n_rows:
            raise ValueError(
                f"{n_rows - n_valid} training rows have no usable label or weight; filter them out."
            )
        defaults = {
            "features": array_to_vector(F.lit([0.0] * n_features)),
            "label": F.lit(0.0),
            "weight": F.lit(1.0),
        }
        sorted_df = df.repartition(
            1 + math.ceil(n_rows / ROWS_PER_TASK), *keys
        ).sortWithinPartitions(*keys)
        train_df = (
            sorted_df
            if n_rows
            else df.sparkSession.range(0, 1, numPartitions=1).withColumns(defaults)
        )
        cached_bytes = n_rows * (
            CACHED_BYTES_PER_ROW + CACHED_BYTES_PER_VALUE * n_features
        )
        return cls(materialize(train_df.select(*defaults)), n_classes, cached_bytes)

    def _fit(self, estimator: Estimator, label: Column) -> Model:
        params = (
            {estimator.getParam("weightCol"): "weight"}
            if estimator.hasParam("weightCol")
            else {}
        )
        return drop_training_summary(
            estimator.copy(params).fit(
                self.rows.withColumn("label", label.cast("double"))
            )
        )

    def _boost(self, estimator: Estimator, label: Column) -> Model:
        with _BOOSTING_CACHE.reserve(self.rows.sparkSession, self.cached_bytes):
            return self._fit(estimator, label)

    def fit_shared(self, learners: Sequence[Learner]) -> list[Predictor]:
        """Fit one group from `group_by_shared_fit` and return a predictor for each learner."""
        label = F.col("label")
        if not isinstance(learners[0], BoostingSettings):
            return [Predictor([self._fit(learners[0], label)], self.n_classes)]
        estimator = max(learners, key=lambda settings: settings.n_trees).estimator(
            classify=self.n_classes > 0
        )
        labels = (
            [label == class_index for class_index in range(self.n_classes)]
            if self.n_classes > 2
            else [label]
        )
        models = map_concurrently(
            self.rows.sparkSession,
            lambda target: self._boost(estimator, target),
            labels,
        )
        return [
            Predictor(models, self.n_classes).first_trees(settings.n_trees)
            for settings in learners
        ]

    def fit(self, learner: Learner) -> Predictor:
        return self.fit_shared([learner])[0]
