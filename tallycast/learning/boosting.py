"""Hyperparameters for gradient-boosted trees, which MLlib trains on partitioned data regardless of size."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from tallycast.functions.randomness import DEFAULT_SEED

UNLIMITED = -1

BoostedTrees = GBTRegressionModel | GBTClassificationModel


@dataclass(frozen=True)
class BoostingSettings:
    """Size and regularisation hyperparameters for a gradient-boosted model.

    MLlib grows trees level-wise, so `max_leaves` caps the depth at the minimum needed for that many
    leaves. MLlib has no L1 or L2 penalty; regularise with `min_gain` (per split) and `row_share` (the
    subsampling rate per tree) instead. Training runs one Spark job per level of each tree.
    """

    n_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 3
    max_leaves: int = 31
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    row_share: float = 1.0
    n_bins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        is_valid = (
            min(self.n_trees, self.min_leaf_rows) >= 1
            and min(self.max_leaves, self.n_bins) >= 2
            and (self.max_depth >= 1 or self.max_depth == UNLIMITED)
            and 0 < self.learning_rate <= 1
            and 0 < self.row_share <= 1
            and self.min_gain >= 0
        )
        if not is_valid:
            raise ValueError(f"A value is out of range in {self}.")

    @property
    def depth(self) -> int:
        required_depth = (self.max_leaves - 1).bit_length()
        return (
            required_depth
            if self.max_depth == UNLIMITED
            else min(required_depth, self.max_depth)
        )

    def recipe(self) -> BoostingSettings:
        """Return normalised per-tree settings, which are equal for models that differ only in tree count."""
        return replace(self, n_trees=1, max_depth=self.depth, max_leaves=2**self.depth)

    def estimator(self, classify: bool) -> GBTClassifier | GBTRegressor:
        return (GBTClassifier if classify else GBTRegressor)(
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            subsamplingRate=self.row_share,
            maxBins=self.n_bins,
            seed=self.seed,
        )


def first_trees(model: BoostedTrees, n_trees: int) -> BoostedTrees:
    """Return the ensemble truncated to its first `n_trees` trees."""
    if n_trees >= model.getNumTrees:
        return model
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees = java_model.trees()[:n_trees]
    weights = java_model.treeWeights()[:n_trees]
    if isinstance(model, GBTRegressionModel):
        constructor = jvm.org.apache.spark.ml.regression.GBTRegressionModel
        return GBTRegressionModel(
            constructor(model.uid, trees, weights, model.numFeatures)
        )
    constructor = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return GBTClassificationModel(
        constructor(model.uid, trees, weights, model.numFeatures, model.numClasses)
    )
