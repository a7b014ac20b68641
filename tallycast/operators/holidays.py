"""Regional holiday calendars and the date features derived from them."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR

from dateutil.easter import easter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.dates import is_business_day, week_start
from tallycast.plans.execution import materialize, repartition_for_compute
from tallycast.plans.joins import join_lookup

HOLIDAY_FLAGS = ("is_holiday", "day_before_holiday", "is_short_week")
MONTH_BOUNDARY_FLAGS = ("is_first_bday_of_month", "is_last_bday_of_month")


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct calendar years in `ds`, in ascending order."""
    return sorted(
        row[0] for row in df.select(F.year("ds")).dropna().distinct().collect()
    )


def _region() -> Column:
    """Combine country and province into a null-safe join key."""
    return F.struct("country", "province").alias("region")


def _null_region() -> Column:
    return F.struct(
        *[F.lit(None).cast("string").alias(name) for name in ("country", "province")]
    )


def _day_flags(day: Column, holidays: Column) -> dict[str, Column]:
    weekdays = F.sequence(week_start(day), F.date_add(week_start(day), 4))
    month_days = F.sequence(F.trunc(day, "month"), F.last_day(day))
    working_days = F.array_except(F.filter(month_days, is_business_day), holidays)
    return {
        "is_holiday": F.array_contains(holidays, day),
        "day_before_holiday": F.array_contains(holidays, F.date_add(day, 1)),
        "is_short_week": F.arrays_overlap(holidays, weekdays),
        "is_first_bday_of_month": day.eqNullSafe(F.array_min(working_days)),
        "is_last_bday_of_month": day.eqNullSafe(F.array_max(working_days)),
    }


@dataclass(frozen=True)
class HolidayCalendar:
    """Holiday calendar for all series, computed once per region rather than once per series.

    `catalog` maps each `unique_id` to its `country` and `province`. `rules` has a `country`, a
    `province` (null for national holidays), a `holiday_name`, and either an `easter_offset` in
    days or a `month_no` and `day_no`. Series missing from the catalog have no holidays.
    """

    catalog: DataFrame
    rules: DataFrame

    def _regional_dates(self, years: Iterable[int]) -> DataFrame:
        """Return `region, holiday_name, ds` for the given years. Regions without holidays have a null `ds`."""
        regions = self.catalog.select(_region()).union(
            self.catalog.sparkSession.range(1).select(_null_region())
        )
        easter_dates = F.lit(
            [easter(year) for year in years if MINYEAR <= year <= MAXYEAR]
        ).cast("array<date>")
        fixed_date = F.format_string(
            "%04d-%d-%d", F.year("easter"), "month_no", "day_no"
        ).try_cast("date")
        holiday_dates = self.rules.withColumn(
            "easter", F.explode(easter_dates)
        ).withColumn(
            "ds", F.coalesce(F.date_add("easter", F.col("easter_offset")), fixed_date)
        )
        join_condition = (F.col("country") == F.col("region.country")) & (
            F.col("province").isNull() | (F.col("province") == F.col("region.province"))
        )
        return (
            regions.distinct()
            .join(holiday_dates, join_condition, "left")
            .select("region", "holiday_name", "ds")
        )

    def dates(self, first_year: int, last_year: int) -> DataFrame:
        """Return one row per catalog series and holiday date `ds`, with sorted, pipe-delimited `holiday_names`."""
        holidays = (
            self._regional_dates(range(first_year - 1, last_year + 2))
            .filter(F.year("ds").between(first_year, last_year))
            .groupBy("region", "ds")
            .agg(
                F.array_join(F.sort_array(F.collect_set("holiday_name")), "|").alias(
                    "holiday_names"
                )
            )
        )
        return join_lookup(
            self.catalog.select("unique_id", _region()),
            materialize(holidays),
            ["region"],
        ).drop("region")

    def day_table(self, years: Iterable[int]) -> DataFrame:
        """Compute `HOLIDAY_FLAGS` and `MONTH_BOUNDARY_FLAGS` for every `region` and date `ds` in the given years."""
        years = sorted(set(years))
        padded_years = sorted(
            {year + offset for year in years for offset in (-1, 0, 1)}
        )
        year_days = F.sequence(
            F.make_date("year", F.lit(1), F.lit(1)),
            F.make_date("year", F.lit(12), F.lit(31)),
        )
        return (
            repartition_for_compute(self._regional_dates(padded_years), "region")
            .groupBy("region")
            .agg(F.collect_set("ds").alias("holidays"))
            .withColumn("year", F.explode(F.lit(years).cast("array<int>")))
            .withColumn("ds", F.explode(year_days))
            .withColumns(_day_flags(F.col("ds"), F.col("holidays")))
            .drop("year", "holidays")
        )

    def with_day_flags(
        self, panel: DataFrame, years: Iterable[int] | None = None
    ) -> DataFrame:
        """Add `HOLIDAY_FLAGS` and `MONTH_BOUNDARY_FLAGS` from the calendar, regardless of gaps in the panel.

        `years` must cover the panel's dates. Passing it avoids evaluating the panel to find them.
        """
        day_flags = materialize(
            self.day_table(get_distinct_years(panel) if years is None else years)
        )
        joined = panel.join(
            self.catalog.select("unique_id", _region().alias("_region")),
            "unique_id",
            "left",
        )
        with_region = joined.withColumn(
            "_region", F.coalesce("_region", _null_region())
        )
        flagged = join_lookup(
            with_region,
            day_flags.withColumnRenamed("region", "_region"),
            ["_region", "ds"],
            "left",
        )
        return flagged.select(*panel.columns, *HOLIDAY_FLAGS, *MONTH_BOUNDARY_FLAGS)
