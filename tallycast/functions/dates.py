"""Period arithmetic for daily, business-day and monthly series."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.numeric import as_column

EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday (Monday = 0).


def is_business_day(day: Column | str) -> Column:
    """Return whether the date falls on Monday to Friday. Holidays are not excluded."""
    return F.weekday(day) < 5


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def same_day_of_prior_iso_year(day: Column | str) -> Column:
    """Return the date with the same ISO week and weekday in the prior year. Week 53 maps to 52 where needed."""
    day = as_column(day)
    back_52_weeks = F.date_sub(day, 52 * 7)
    back_53_weeks = F.date_sub(day, 53 * 7)
    return F.when(
        F.weekofyear(back_53_weeks) == F.least(F.weekofyear(day), F.lit(52)),
        back_53_weeks,
    ).otherwise(back_52_weeks)


class Frequency(Enum):
    """Time series frequency. Periods have consecutive indices, so gaps and offsets use integer arithmetic."""

    DAILY = "D"
    BUSINESS = "B"
    MONTHLY = "MS"

    @property
    def season_length(self) -> int:
        """Number of periods per seasonal cycle: a week, a business week or a year."""
        return {"D": 7, "B": 5, "MS": 12}[self.value]

    def covers(self, day: Column | str) -> Column:
        """Return whether the date belongs to a period. The business-day frequency excludes weekends."""
        return is_business_day(day) if self is Frequency.BUSINESS else F.lit(True)

    def period(self, day: Column | str) -> Column:
        """Return the index of the latest period that starts on or before the date."""
        if self is Frequency.DAILY:
            return F.unix_date(day)
        if self is Frequency.MONTHLY:
            return F.year(day) * 12 + F.month(day) - 1
        weeks = F.floor((F.unix_date(day) + EPOCH_WEEKDAY) / 7).cast("int")
        return weeks * 5 + F.least(F.weekday(day), F.lit(4))

    def date(self, period: Column | str) -> Column:
        """Return the start date for a period index."""
        period = as_column(period)
        if self is Frequency.DAILY:
            return F.date_from_unix_date(period)
        if self is Frequency.MONTHLY:
            return F.make_date(
                F.floor(period / 12).cast("int"), F.pmod(period, 12) + 1, F.lit(1)
            )
        return F.date_from_unix_date(
            F.floor(period / 5).cast("int") * 7 + F.pmod(period, 5) - EPOCH_WEEKDAY
        )

    def shift(self, day: Column | str, periods: Column | int) -> Column:
        """Shift the date by `periods` and return the start date of the resulting period."""
        return self.date(self.period(day) + periods)
