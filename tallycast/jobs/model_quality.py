"""Jobs that evaluate external classifiers and cost models, along with their constant baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numeric import is_finite
from tallycast.jobs.inputs import Inputs
from tallycast.learning.validation import (
    validate_constant_values,
    validate_majority_class,
)
from tallycast.operators import classification_quality, regression_quality
from tallycast.operators.panel import latest_rows
from tallycast.operators.profiling import histogram, qq_points
from tallycast.plans.execution import materialize, run_concurrently
from tallycast.sources.storage import RunFolder

MODEL_KEY = ["model_name"]


def _load_cost_predictions(inputs: Inputs) -> DataFrame:
    """Join each model's latest quote per delivery to the actual cost. Materialized because every caller reuses it."""
    quotes = latest_rows(
        inputs.table("cost_quotes"), ["delivery_id", *MODEL_KEY], "quoted_at"
    )
    quotes_with_actuals = quotes.filter(is_finite("predicted_cost")).join(
        inputs.costed_deliveries(), "delivery_id"
    )
    actual = F.col("trip_cost").alias("actual")
    predicted = F.col("predicted_cost").alias("predicted")
    return materialize(quotes_with_actuals.select(*MODEL_KEY, actual, predicted))


def _load_latest_scores(inputs: Inputs) -> DataFrame:
    return latest_rows(
        inputs.table("account_scores"), ["account_id", *MODEL_KEY], "scored_at"
    )


def _load_tier_predictions(inputs: Inputs) -> DataFrame:
    labelled_scores = _load_latest_scores(inputs).join(
        inputs.table("account_features"), "account_id"
    )
    return labelled_scores.select(
        *MODEL_KEY,
        F.col("next_tier").alias("actual"),
        F.col("predicted_tier").alias("predicted")
    ).dropna()


def _load_churn_scores(inputs: Inputs) -> DataFrame:
    labelled_scores = (
        _load_latest_scores(inputs)
        .filter(is_finite("churn_score"))
        .join(inputs.labelled_accounts(), "account_id")
    )
    return labelled_scores.select(
        *MODEL_KEY,
        F.col("churned").alias("actual"),
        F.col("churn_score").alias("score")
    )


def constant_baselines(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Compute out-of-fold scores for the majority-class churn baseline and the mean and median cost baselines."""
    inputs = Inputs(spark, data_dir)
    accounts = inputs.labelled_accounts().withColumn(
        "fold_no", F.pmod("account_id", n_folds).cast("int")
    )
    deliveries = inputs.costed_deliveries().withColumn(
        "fold_no", F.pmod("delivery_id", n_folds).cast("int")
    )
    majority_class_scores = validate_majority_class(accounts, "churned", n_folds)
    return majority_class_scores.union(
        validate_constant_values(deliveries, "trip_cost", n_folds)
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, *, n_features: int = 8
) -> DataFrame:
    """Compute each cost model's MAE, RMSE, MAPE, R-squared, adjusted R-squared and lift over the mean baseline."""
    return regression_quality.regression_report(
        _load_cost_predictions(Inputs(spark, data_dir)), MODEL_KEY, n_features
    )


def residual_diagnostics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarise the bias, dispersion, skewness and heteroscedasticity of each cost model's residuals.

    Also writes the `residual_histogram` and `residual_qq_points` tables.
    """
    predictions = _load_cost_predictions(Inputs(spark, data_dir))
    run = RunFolder.create(spark, "residual_diagnostics", output_dir)
    residuals = regression_quality.with_residual(predictions)
    run_concurrently(
        spark,
        lambda: run.write_frames(
            residual_histogram=histogram(residuals, "residual", MODEL_KEY)
        ),
        lambda: run.write_frames(
            residual_qq_points=qq_points(residuals, "residual", MODEL_KEY)
        ),
    )
    return regression_quality.residual_summary(predictions, MODEL_KEY)


def residuals_by_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual costs and residuals in 40 bins of each model's predictions to show where errors occur."""
    binned_residuals = regression_quality.residual_bands(
        _load_cost_predictions(Inputs(spark, data_dir)), MODEL_KEY
    )
    return binned_residuals.withColumnRenamed("mean_actual", "mean_cost")


def tier_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier classifier's confusion matrix, including zero-count cells."""
    matrix = classification_quality.confusion_matrix(
        _load_tier_predictions(Inputs(spark, data_dir)), MODEL_KEY
    )
    return matrix.withColumnsRenamed(
        {"actual": "actual_tier", "predicted": "predicted_tier"}
    )


def tier_precision_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's per-tier precision, recall and F1, their macro and weighted averages, and accuracy."""
    return classification_quality.classification_report(
        _load_tier_predictions(Inputs(spark, data_dir)), MODEL_KEY
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn classifier's full ROC and precision-recall curves, with one point per distinct score."""
    return classification_quality.threshold_curves(
        _load_churn_scores(Inputs(spark, data_dir)), MODEL_KEY
    )


def auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn classifier's exact ROC-AUC and PR-AUC, with the positive rate as the no-skill baseline."""
    return classification_quality.areas_under_curves(
        _load_churn_scores(Inputs(spark, data_dir)), MODEL_KEY
    )
