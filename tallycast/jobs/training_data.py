"""Jobs that split, balance, encode and transform the account and delivery tables for model training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_finite, safe_log, safe_ratio, safe_sqrt
from tallycast.jobs.inputs import ACCOUNT_NON_FEATURES, Inputs
from tallycast.operators import encoders, imbalance
from tallycast.operators.correlation import rank_by_f_score
from tallycast.operators.power_transforms import PowerTransform, compare_transforms
from tallycast.operators.preprocessing import Preprocessor
from tallycast.operators.profiling import describe, drop_missing
from tallycast.operators.roles import FeatureRoles
from tallycast.operators.splits import train_test_split
from tallycast.plans.execution import (
    map_concurrently,
    materialize,
    run_concurrently,
    union_all,
)
from tallycast.sources.storage import RunFolder


def random_split_folds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Randomly split deliveries with a known cost into a 20% test set and five training folds.

    Also writes trip cost summary statistics per split to the `target_by_split` table.
    """
    costs = (
        Inputs(spark, data_dir).costed_deliveries().select("delivery_id", "trip_cost")
    )
    split = materialize(train_test_split(costs, "delivery_id"))
    run = RunFolder.create(spark, "random_split_folds", output_dir)
    run.write_frames(target_by_split=describe(split, ["trip_cost"], by=["split_name"]))
    return split


def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accounts with a known tier into a 20% test set and five training folds, stratified by tier."""
    tiers = (
        Inputs(spark, data_dir)
        .table("account_features")
        .select("account_id", "next_tier")
        .dropna()
    )
    return train_test_split(tiers, "account_id", stratify="next_tier")


def class_balance_weights(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, share and class weight for each churn and tier class.

    Also writes every labelled account with its class weight to the `weighted_<target>` tables.
    """
    accounts = Inputs(spark, data_dir).table("account_features")
    run = RunFolder.create(spark, "class_balance_weights", output_dir)

    def compute_and_write_weights(target: str) -> DataFrame:
        balance = imbalance.class_balance(accounts, target)
        (run / f"weighted_{target}").write_frame(
            imbalance.with_class_weight(accounts, target, balance)
        )
        label = F.col(target).cast("string").alias("class_label")
        return balance.select(
            F.lit(target).alias("target_name"),
            label,
            "n",
            "share",
            "weight",
            "imbalance_ratio",
        )

    return union_all(
        map_concurrently(spark, compute_and_write_weights, ["churned", "next_tier"])
    )


def majority_undersample(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Undersample labelled accounts to the size of the minority churn class, flagging sampled rows as `kept`.

    Also writes the sampled rows with all their columns to the `balanced_accounts` table.
    """
    flagged = materialize(
        imbalance.undersample(
            Inputs(spark, data_dir).labelled_accounts(), "account_id", "churned"
        )
    )
    run = RunFolder.create(spark, "majority_undersample", output_dir)
    run.write_frames(balanced_accounts=flagged.filter("kept").drop("kept"))
    return flagged.select("account_id", "churned", "kept")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic accounts for the minority churn class using SMOTE with five nearest neighbours."""
    accounts = Inputs(spark, data_dir).labelled_accounts()
    return imbalance.smote(
        accounts,
        "account_id",
        "churned",
        FeatureRoles.of(accounts, ACCOUNT_NON_FEATURES).numeric,
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive log, square root and ratio features for deliveries with a distance, weight and cost.

    A feature is null where its input is outside the function's domain.
    """
    deliveries = drop_missing(
        Inputs(spark, data_dir).table("deliveries"),
        ["distance_km", "weight_kg", "trip_cost"],
    )
    return deliveries.select(
        "delivery_id",
        safe_log("distance_km").alias("log_distance"),
        safe_log("trip_cost").alias("log_cost"),
        safe_sqrt("weight_kg").alias("sqrt_weight"),
        safe_sqrt("outside_temp").alias("sqrt_temp"),
        safe_ratio("weight_kg", "stop_count").alias("kg_per_stop"),
        safe_ratio("weight_kg", "distance_km").alias("kg_per_km"),
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute, standardise and one-hot encode all accounts into a long-format feature matrix.

    The `preprocessor` is fitted on the labelled accounts and saved for reuse, along with the `feature_names` table.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "feature_matrix", output_dir)
    accounts = inputs.table("account_features")
    preprocessor = Preprocessor.fit(
        inputs.labelled_accounts(), FeatureRoles.of(accounts, ACCOUNT_NON_FEATURES)
    )
    matrix, *_ = run_concurrently(
        spark,
        lambda: preprocessor.sparse_matrix(accounts, "account_id"),
        lambda: preprocessor.save(run / "preprocessor"),
        lambda: run.write_frames(feature_names=preprocessor.feature_names()),
    )
    return matrix


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode vehicle, depot and route, fitting on deliveries with a known cost; unseen values map to -1."""
    output_columns = {
        "vehicle": "vehicle_no",
        "depot": "depot_no",
        "route_code": "route_no",
    }
    deliveries = Inputs(spark, data_dir).table("deliveries")
    encoded = encoders.ordinal_encode(
        deliveries, "delivery_id", output_columns, is_training=is_finite("trip_cost")
    )
    return encoded.select("delivery_id", *output_columns.values())


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each delivery's route as its smoothed out-of-fold mean trip cost, using five folds."""
    fold_no = F.when(is_finite("trip_cost"), F.pmod("delivery_id", 5).cast("int"))
    deliveries = (
        Inputs(spark, data_dir).table("deliveries").withColumn("fold_no", fold_no)
    )
    encoded = encoders.target_encode(
        deliveries, "delivery_id", "route_code", "trip_cost", "route_encoded"
    )
    return encoded.select("delivery_id", "fold_no", "route_encoded")


def feature_selection_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric account features by ANOVA F-score against churn and select the top five."""
    accounts = Inputs(spark, data_dir).labelled_accounts()
    return rank_by_f_score(
        accounts,
        FeatureRoles.of(accounts, ACCOUNT_NON_FEATURES).numeric,
        "churned",
        k=5,
    )


def target_transform_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of raw, log, Box-Cox and Yeo-Johnson trip costs, and recommend which to use."""
    return compare_transforms(Inputs(spark, data_dir).table("deliveries"), "trip_cost")


def yeo_johnson_transform(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reduce the skew of all signed account balances with a Yeo-Johnson transform fitted on the labelled accounts.

    Also writes `transform.json` with the fields of the `PowerTransform`, which supports the inverse transform.
    """
    inputs = Inputs(spark, data_dir)
    run = RunFolder.create(spark, "yeo_johnson_transform", output_dir)
    transform = PowerTransform.fit(inputs.labelled_accounts(), "balance")
    run.report("transform", **(asdict(transform) if transform else {}))
    return inputs.table("account_features").select(
        "account_id",
        F.lit(transform and transform.lambda_value)
        .cast("double")
        .alias("lambda_value"),
        (transform.apply("balance") if transform else F.lit(None).cast("double")).alias(
            "transformed"
        ),
    )


def split_distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trip cost and each numeric feature in the train and test sets to detect an unrepresentative split."""
    deliveries = Inputs(spark, data_dir).costed_deliveries()
    columns = FeatureRoles.of(deliveries, exclude=["delivery_id"]).numeric
    return describe(
        train_test_split(deliveries, "delivery_id"), columns, by=["split_name"]
    )
