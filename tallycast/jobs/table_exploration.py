"""Jobs that profile the account, delivery and order-line tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.jobs.inputs import Inputs
from tallycast.operators import correlation, outliers, profiling
from tallycast.operators.roles import FeatureRoles
from tallycast.sources.storage import RunFolder
from tallycast.studies.exploration import explore_table

OPTIONAL_LINE_COLUMNS = (
    "account_id",
    "ordered_at",
    "quantity",
    "remark",
    "unique_id",
    "unit_price",
)


def _load_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureRoles]:
    deliveries = Inputs(spark, data_dir).table("deliveries")
    return deliveries, FeatureRoles.of(deliveries, exclude=["delivery_id"])


def table_exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each account column's role, quality grade, and missing, distinct and outlier counts."""
    run = RunFolder.create(spark, "table_exploration_report", output_dir)
    return explore_table(
        Inputs(spark, data_dir).table("account_features"), run, keys=["account_id"]
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing counts and approximate distinct counts for the raw order lines in a single scan."""
    return profiling.approximate_profile(Inputs(spark, data_dir).table("demand_lines"))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric delivery column and flag those skewed enough to transform."""
    deliveries, roles = _load_deliveries(spark, data_dir)
    return profiling.describe(deliveries, roles.numeric)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by channel and combination of missing columns to reveal systematically missing data."""
    lines = Inputs(spark, data_dir).table("demand_lines")
    patterns = profiling.missing_combinations(
        lines, OPTIONAL_LINE_COLUMNS, by=["channel"], row_key="line_id"
    )
    return patterns.withColumnRenamed("n_rows", "n_lines")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each numeric delivery column."""
    deliveries, roles = _load_deliveries(spark, data_dir)
    return profiling.column_histograms(deliveries, roles.numeric)


def quantity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of order quantity per series, regardless of its size."""
    return profiling.box_stats(
        Inputs(spark, data_dir).quantities(), "quantity", by=["unique_id"]
    )


def line_value_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of quantity times price per series within 0.1% rank error; count and range are exact."""
    lines = Inputs(spark, data_dir).quantities("unit_price").dropna(subset="unit_price")
    return profiling.approximate_quartiles(
        lines, F.col("quantity") * F.col("unit_price"), by=["unique_id"]
    )


def category_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and the trip cost mean, median and standard deviation for each vehicle, depot and route."""
    deliveries, roles = _load_deliveries(spark, data_dir)
    return profiling.target_by_category(
        deliveries, roles.categorical, "trip_cost"
    ).withColumnsRenamed(
        {
            "n": "n_cost",
            "mean_value": "mean_cost",
            "median_value": "median_cost",
            "sd_value": "sd_cost",
        }
    )


def target_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for trip cost at 99 percentiles, with the fitted line."""
    return profiling.qq_points(Inputs(spark, data_dir).table("deliveries"), "trip_cost")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of numeric account columns."""
    accounts = Inputs(spark, data_dir).table("account_features")
    return correlation.pairwise_correlations(
        accounts, FeatureRoles.of(accounts, exclude=["account_id"]).numeric
    )


def top_correlation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40x40 2D histogram against trip cost for each of the three features most correlated with it."""
    deliveries, roles = _load_deliveries(spark, data_dir)
    features = [name for name in roles.numeric if name != "trip_cost"]
    return correlation.scatter_density(
        deliveries, features, "trip_cost"
    ).withColumnRenamed("target_bin", "cost_bin")


def extreme_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest and five smallest order quantities per series."""
    lines = (
        Inputs(spark, data_dir)
        .table("demand_lines")
        .filter(F.col("unique_id").isNotNull())
    )
    return outliers.extreme_values(
        lines, "quantity", "line_id", by=["unique_id"], distinct=True
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each value in the account table's categorical columns."""
    accounts = Inputs(spark, data_dir).table("account_features")
    return profiling.value_counts(accounts, FeatureRoles.of(accounts).categorical)


def cost_outlier_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trip cost outliers per vehicle and return costs with outliers nulled, clipped or replaced by the median."""
    treatments = outliers.outlier_treatments("trip_cost")
    return outliers.flag_outliers(
        Inputs(spark, data_dir).costed_deliveries(), "trip_cost", by=["vehicle"]
    ).select(
        "delivery_id",
        "vehicle",
        "trip_cost",
        "iqr_outlier",
        "z_outlier",
        treatments["remove"].alias("cost_removed"),
        treatments["clip"].alias("cost_clipped"),
        treatments["replace"].alias("cost_replaced"),
    )
