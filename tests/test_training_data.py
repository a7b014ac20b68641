import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallycast.jobs import training_data
from tallycast.jobs.inputs_sql import ACCOUNT_NUMERIC_COLUMNS
from tallycast.operators.power_transforms import PowerTransform
from tallycast.operators.preprocessing import Preprocessor, fit_scalers
from tallycast.operators.roles import FeatureRoles
from tests.support import run_sql, to_pandas


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_random_split_has_exact_sizes_and_is_independent_of_id_and_target(
    spark, small_dir, run
):
    split_pdf = to_pandas(
        training_data.random_split_folds(spark, small_dir, output_dir=run.path)
    )
    assert (
        (split_pdf.split_name == "test").sum()
        == split_pdf.fold_no.isna().sum()
        == math.ceil(len(split_pdf) / 5)
    )
    assert np.ptp(split_pdf.fold_no.value_counts()) <= 1
    for column in ("delivery_id", "trip_cost"):
        is_below_median = split_pdf[column] < split_pdf[column].median()
        assert (
            is_below_median.groupby(split_pdf.fold_no, dropna=False)
            .mean()
            .between(0.4, 0.6)
            .all()
        )
    assert (run / "target_by_split").read_frame().count() == 2


def test_stratified_split_preserves_class_proportions(spark, data_dir):
    for _, class_pdf in to_pandas(
        training_data.stratified_split_folds(spark, data_dir)
    ).groupby("next_tier"):
        assert abs((class_pdf.split_name == "test").sum() - len(class_pdf) / 5) <= 0.5
        assert (
            np.ptp(np.bincount(class_pdf.fold_no.dropna().astype(int), minlength=5))
            <= 1
        )


def test_split_distribution_reports_train_and_test_counts(spark, awkward_dir):
    stats = to_pandas(
        training_data.split_distribution_compare(spark, awkward_dir)
    ).query("column_name == 'trip_cost'")
    assert stats.set_index("split_name").n["test"] == math.ceil(stats.n.sum() / 5)


def test_undersampling_retains_all_minority_class_rows(spark, data_dir, run):
    flagged_pdf = to_pandas(
        training_data.majority_undersample(spark, data_dir, output_dir=run.path)
    )
    n_minority = flagged_pdf.churned.value_counts().min()
    assert flagged_pdf.groupby("churned").kept.sum().tolist() == [
        n_minority,
        n_minority,
    ]
    balanced_df = (run / "balanced_accounts").read_frame()
    assert balanced_df.count() == 2 * n_minority and "segment" in balanced_df.columns


def test_class_weights_sum_to_equal_totals_per_class(spark, awkward_dir, run):
    training_data.class_balance_weights(spark, awkward_dir, output_dir=run.path)
    weighted_pdf = to_pandas((run / "weighted_next_tier").read_frame())
    weight_totals = weighted_pdf.groupby("next_tier").class_weight.sum()
    np.testing.assert_allclose(weight_totals, len(weighted_pdf) / len(weight_totals))


def test_smote_interpolates_between_nearest_neighbours(spark, data_dir):
    accounts = (
        run_sql(data_dir, "FROM account_features WHERE churned IN (0, 1)")
        .to_pandas()
        .set_index("account_id")
    )
    features = (
        accounts[list(ACCOUNT_NUMERIC_COLUMNS)]
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )
    features = features.fillna(features.median()).fillna(0)
    minority = (features / features.std(ddof=0)).loc[
        accounts.churned == 1, features.nunique() > 1
    ]
    samples = to_pandas(training_data.smote_oversample(spark, data_dir))
    assert sorted(samples.sample_no) == list(
        range(1, len(accounts) - 2 * len(minority) + 1)
    )
    assert (
        samples.gap.between(0, 1, inclusive="left").all()
        and np.ptp(samples.base_id.value_counts()) <= 1
    )
    for sample in samples.itertuples():
        distances = np.sqrt(
            ((minority - minority.loc[sample.base_id]) ** 2).sum(axis=1)
        ).drop(sample.base_id)
        assert distances[sample.neighbour_id] <= np.sort(distances)[4] + 1e-9
        base = features.loc[sample.base_id]
        neighbour = features.loc[sample.neighbour_id]
        np.testing.assert_allclose(
            sample.features, base + sample.gap * (neighbour - base)
        )


@pytest.fixture
def training(spark):
    rows = [
        (1, 1.0, "b"),
        (2, 2.0, "a"),
        (3, 2.0, "b"),
        (4, 11.0, "a"),
        (5, math.nan, None),
        (6, 4.0, "c"),
    ]
    return spark.createDataFrame(rows, "id int, x double, kind string")


@pytest.mark.parametrize(
    ("strategy", "fill"), [("median", 2.0), ("mean", 4.0), ("most_frequent", 2.0)]
)
def test_scaler_is_fitted_after_imputation(training, strategy, fill):
    scaler = fit_scalers(training, ["x"], strategy)["x"]
    imputed = np.array([1, 2, 2, 11, 4, fill])
    assert (scaler.fill, scaler.mean, scaler.scale) == pytest.approx(
        (fill, imputed.mean(), imputed.std())
    )


def test_reloaded_preprocessor_handles_missing_and_unseen_values(spark, training, run):
    Preprocessor.fit(training, FeatureRoles.of(training, ["id"])).save(run)
    preprocessor = Preprocessor.load(run)
    feature_names = [
        row.feature for row in sorted(preprocessor.feature_names().collect())
    ]
    assert feature_names == ["num__x", "cat__kind_a", "cat__kind_b", "cat__kind_c"]
    inference_df = spark.createDataFrame(
        [(None, "c"), (1.0, None), (1.0, "unseen")], "x double, kind string"
    )
    assert [
        row[0][1] for row in inference_df.select(preprocessor.vector()).collect()
    ] == [2, 0, 3]
    one_hot_vectors = [
        row[0][1:].tolist()
        for row in inference_df.select(preprocessor.ml_vector()).collect()
    ]
    assert one_hot_vectors == [[0, 0, 1], [1, 0, 0], [0, 0, 0]]


def test_high_cardinality_raises_for_vector_but_not_sparse_matrix(training):
    preprocessor = Preprocessor.fit(
        training, FeatureRoles.of(training, ["id"]), max_slots=2
    )
    assert preprocessor.sparse_matrix(training, "id").count() == 12
    with pytest.raises(ValueError, match="target_encode"):
        preprocessor.vector()


@pytest.mark.parametrize("lambda_value", [-0.7, 0.0, 0.5, 2.0, 2.6])
@pytest.mark.parametrize("family", ["box_cox", "yeo_johnson"])
def test_power_transforms_can_be_inverted(spark, family, lambda_value):
    values = (
        [0.2, 1.0, 350.0] if family == "box_cox" else [-40.0, -0.3, 0.0, 0.2, 350.0]
    )
    transform = PowerTransform(family, lambda_value, mean=1.5, scale=2.0)
    restored = (
        spark.range(1)
        .select(*[transform.invert(transform.apply(F.lit(value))) for value in values])
        .first()
    )
    assert list(restored) == pytest.approx(values, abs=1e-9)


def test_power_transform_fits_log_for_large_lognormal_values_and_skips_constant_column(
    spark,
):
    lognormal_df = spark.createDataFrame(
        pa.table({"x": 1e12 * np.random.default_rng(0).lognormal(size=5000)})
    )
    assert PowerTransform.fit(
        lognormal_df, "x", "box_cox"
    ).lambda_value == pytest.approx(0, abs=0.03)
    assert PowerTransform.fit(lognormal_df.withColumn("x", F.lit(3.0)), "x") is None
