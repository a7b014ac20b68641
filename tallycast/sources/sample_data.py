"""Synthetic demand series for trying the forecasting workflow before real history exists."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import indicator
from tallycast.functions.randomness import DEFAULT_SEED, random_fraction, random_index
from tallycast.plans.execution import repartition_for_compute

# Sample demand parameters: date range, series profiles as (base level, noise bound), two sinusoidal
# seasonal components as (amplitude, period in days), and calendar effects.
SAMPLE_START = date(2022, 1, 1)
SAMPLE_DAYS = 900
DEMAND_PROFILES = ((150, 20), (80, 10), (200, 25), (120, 15))
SEASONAL_COMPONENTS = ((30, 365.25), (15, 7))
SUNDAY_EFFECT = -40
MONDAY_EFFECT = 20
DECEMBER_EFFECT = 30


def date_spine(
    spark: SparkSession, start: date, periods: int, freq: Frequency = Frequency.DAILY
) -> DataFrame:
    """Return consecutive periods as `period_no` and `ds`, beginning with the period containing `start`."""
    period_no = F.col("id").cast("int")
    return spark.range(periods).select(
        period_no.alias("period_no"), freq.shift(F.lit(start), period_no).alias("ds")
    )


def generate_panel(
    series: DataFrame,
    profiles: Sequence[tuple[float, float]] = DEMAND_PROFILES,
    start: date = SAMPLE_START,
    days: int = SAMPLE_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate non-negative daily demand, rounded to one decimal, using a random profile for each `unique_id`."""
    profile_array = F.array(*[F.lit(list(profile)) for profile in profiles])
    profile = profile_array[
        random_index(len(profiles), "unique_id", purpose="sample profile", seed=seed)
    ]
    day_no = F.col("day_no")
    uniform_noise = random_fraction(
        "unique_id", "day_no", purpose="sample noise", seed=seed
    )
    demand = (
        F.col("base_level")
        + sum(
            amplitude * F.sin(day_no * (math.tau / period))
            for amplitude, period in SEASONAL_COMPONENTS
        )
        + SUNDAY_EFFECT * indicator(F.weekday("ds") == 6)
        + MONDAY_EFFECT * indicator(F.weekday("ds") == 0)
        + DECEMBER_EFFECT * indicator(F.month("ds") == 12)
        + (2 * uniform_noise - 1) * F.col("noise_bound")
    )
    return (
        repartition_for_compute(series, "unique_id")
        .select(
            "unique_id", profile[0].alias("base_level"), profile[1].alias("noise_bound")
        )
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("ds", F.date_add(F.lit(start), day_no))
        .select(
            "unique_id", "ds", F.greatest(F.round(demand, 1), F.lit(0.0)).alias("y")
        )
    )
