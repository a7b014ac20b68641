import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import from_matrix
from tallycast.learning.boosting import UNLIMITED, BoostingSettings
from tallycast.learning.fitting import (
    TrainingSet,
    Predictor,
    configure,
    group_by_shared_fit,
)

N_ROWS = 600


@pytest.fixture(scope="module")
def features() -> np.ndarray:
    """Return a feature matrix with two numeric columns, a constant column and a binary flag."""
    rng = np.random.default_rng(5)
    columns = [
        rng.integers(0, 20, N_ROWS),
        rng.integers(-5, 5, N_ROWS),
        np.ones(N_ROWS),
    ]
    return np.column_stack([*columns, rng.integers(0, 2, N_ROWS)]).astype(float)


@pytest.fixture(scope="module")
def target(features) -> np.ndarray:
    return (
        features[:, 0]
        + features[:, 1] ** 2 * features[:, 3]
        + np.random.default_rng(6).normal(size=N_ROWS)
    )


def make_feature_df(spark, features: np.ndarray, **columns: np.ndarray) -> DataFrame:
    table = pa.table(
        {"id": np.arange(len(features)), "features": from_matrix(features), **columns}
    )
    return spark.createDataFrame(table)


def prepare(spark, features, labels, n_classes=0, weights=1.0) -> TrainingSet:
    df = make_feature_df(
        spark,
        features,
        label=labels.astype(float),
        weight=np.full(len(labels), weights),
    )
    return TrainingSet.prepare(
        df.withColumn("features", array_to_vector(F.col("features"))),
        ["id"],
        4,
        n_classes,
    )


def predict(spark, predictor: Predictor, features: np.ndarray) -> np.ndarray:
    predictions_df = predictor.with_expected(
        make_feature_df(spark, features), array_to_vector(F.col("features"))
    )
    return np.array([row.expected for row in sorted(predictions_df.collect())])


@pytest.fixture(scope="module")
def examples(spark, features, target) -> TrainingSet:
    return prepare(spark, features, target)


def test_settings_map_to_mllib_params_and_reject_unknown_keys(spark):
    estimator = BoostingSettings().estimator(classify=False)
    assert (estimator.getMaxIter(), estimator.getStepSize(), estimator.getSeed()) == (
        500,
        0.05,
        42,
    )
    assert [
        BoostingSettings(max_depth=UNLIMITED, max_leaves=leaves).depth
        for leaves in (15, 31, 63)
    ] == [4, 5, 6]
    with pytest.raises(TypeError):
        configure(BoostingSettings(), {"l1_penalty": 1.0})


def test_non_finite_labels_raise_and_empty_training_set_predicts_zero(
    spark, features, target
):
    with pytest.raises(ValueError, match="2 training rows have no usable label"):
        prepare(spark, features, np.r_[np.nan, np.inf, target[2:]])
    assert not predict(
        spark,
        prepare(spark, features[:0], target[:0]).fit(BoostingSettings(2)),
        features,
    ).any()


@pytest.mark.parametrize("n_classes", [0, 2, 3])
def test_shared_fit_predictions_match_separate_fits(spark, features, target, n_classes):
    training_set = prepare(
        spark,
        features,
        np.digitize(target, [9, 16][: n_classes - 1]) if n_classes else target,
        n_classes,
    )
    settings = [
        BoostingSettings(3, max_depth=2),
        BoostingSettings(2, max_depth=UNLIMITED, max_leaves=4),
    ]
    assert group_by_shared_fit([*settings, BoostingSettings(3, 0.3, max_depth=2)]) == [
        [0, 1],
        [2],
    ]
    full_preds, truncated_preds = (
        predict(spark, predictor, features)
        for predictor in training_set.fit_shared(settings)
    )
    np.testing.assert_allclose(
        truncated_preds, predict(spark, training_set.fit(settings[1]), features)
    )
    assert not np.allclose(full_preds, truncated_preds)
    assert n_classes != 3 or np.allclose(full_preds.sum(axis=1), 1)


def test_sample_weights_shift_probabilities_towards_upweighted_class(spark, features):
    labels = np.arange(N_ROWS) % 10 == 0
    unweighted, balanced = (
        predict(
            spark,
            prepare(spark, features, labels, 2, weights).fit(
                BoostingSettings(12, 0.5, 1)
            ),
            features,
        ).mean()
        for weights in (1.0, np.where(labels, 9.0, 1.0))
    )
    assert (unweighted, balanced) == pytest.approx((0.1, 0.5), abs=0.05)
