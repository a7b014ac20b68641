"""The wholesaler's source tables and the cleaned views shared across jobs.

Most feeds are append-only: a later row supersedes an earlier one, even if its value is null. Views
therefore deduplicate to the latest row before validating values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import is_finite
from tallycast.learning.model import LearningTask
from tallycast.operators.holidays import HolidayCalendar
from tallycast.operators.panel import PANEL_KEY, fill_forward, latest_rows
from tallycast.sources.tables import load_table, load_timeseries

REGRESSORS = ("price", "promo")
CHURN_CLASSES = (0, 1)
ACCOUNT_NON_FEATURES = ("account_id", "churned", "next_tier")


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables, each stored as `<data_dir>/<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.path(name))

    def order_lines(self, *columns: str) -> DataFrame:
        """Return deduplicated order lines. Duplicates are exact copies, so only the selected columns are compared."""
        return self.table("demand_lines").select("line_id", *columns).distinct()

    def quantities(self, *columns: str) -> DataFrame:
        """Return deduplicated order lines with a non-null series ID and a finite quantity."""
        lines = self.order_lines("unique_id", "quantity", *columns)
        return lines.filter(F.col("unique_id").isNotNull() & is_finite("quantity"))

    def demand_loads(self, unique_id: str | None = None) -> DataFrame:
        """Return the raw daily demand feed, including restatements and duplicates."""
        return load_timeseries(self.spark, self.path("daily_demand"), unique_id)

    def observations(self, unique_id: str | None = None) -> DataFrame:
        """Return the latest record per series and date, dropping it if `y` is not finite."""
        latest = latest_rows(self.demand_loads(unique_id), PANEL_KEY, "loaded_at")
        return latest.filter(is_finite("y")).drop("loaded_at")

    def later_observations(self) -> DataFrame:
        """Return the cleaned observations after each series' end date. To avoid leakage, models must not use them."""
        return latest_rows(self.table("later_demand"), PANEL_KEY, "loaded_at").filter(
            is_finite("y")
        )

    def panel(self, freq: Frequency) -> DataFrame:
        """Return the observations at the given frequency, with gaps forward-filled."""
        return fill_forward(self.observations(), freq).drop("is_filled")

    def plans(self) -> DataFrame:
        """Return the latest planned regressor values per series and date."""
        return latest_rows(self.table("future_regressors"), PANEL_KEY, "loaded_at")

    def calendar(self) -> HolidayCalendar:
        return HolidayCalendar(
            self.table("series_catalog"), self.table("holiday_rules")
        )

    def published_forecasts(self) -> DataFrame:
        """Return the latest forecast per model, series and date, dropping it if `yhat` is not finite."""
        latest = latest_rows(
            self.table("forecast_log"), [*PANEL_KEY, "model_name"], "created_at"
        )
        return latest.filter(is_finite("yhat"))

    def actuals(self, days_before: int = 0) -> DataFrame:
        """Return observations in the forecast log's date range. Predicate pushdown avoids scanning other history."""
        date_range = self.table("forecast_log").agg(F.min("ds"), F.max("ds")).first()
        start_date, end_date = (F.lit(day).cast("date") for day in date_range)
        return self.observations().filter(
            F.col("ds").between(F.date_sub(start_date, days_before), end_date)
        )

    def labelled_accounts(self) -> DataFrame:
        """Return accounts with a valid churn label."""
        return self.table("account_features").filter(
            F.col("churned").isin(*CHURN_CLASSES)
        )

    def costed_deliveries(self) -> DataFrame:
        """Return deliveries with a finite trip cost."""
        return self.table("deliveries").filter(is_finite("trip_cost"))


def churn_task(accounts: DataFrame) -> LearningTask:
    """Build the churn classification task, excluding the `next_tier` label from the features."""
    return LearningTask.classification(
        accounts, "account_id", "churned", ["next_tier"], CHURN_CLASSES
    )


def cost_task(deliveries: DataFrame) -> LearningTask:
    """Build the trip cost regression task, excluding `route_code`, whose cardinality is too high to one-hot encode."""
    return LearningTask.regression(
        deliveries, "delivery_id", "trip_cost", ["route_code"]
    )
