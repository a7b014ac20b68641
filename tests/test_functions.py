import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.functions.accuracy import measures
from tallycast.functions.dates import Frequency, same_day_of_prior_iso_year
from tallycast.functions.numeric import (
    equal_width_bin,
    pearson,
    safe_log,
    safe_ratio,
    safe_sqrt,
    sample_skewness,
)
from tallycast.functions.randomness import random_fraction
from tallycast.sources.sample_data import date_spine


def test_business_day_shift_matches_numpy_across_unix_epoch(spark):
    days_df = date_spine(spark, date(1969, 12, 1), 70)
    for day, next_business_day in days_df.select(
        "ds", Frequency.BUSINESS.shift("ds", 1)
    ).collect():
        assert next_business_day == np.busday_offset(day, 1, roll="backward").item()


def test_monthly_date_spine_uses_month_start_dates(spark):
    months_df = date_spine(spark, date(2023, 11, 30), 4, Frequency.MONTHLY)
    assert [str(row.ds) for row in months_df.collect()] == [
        "2023-11-01",
        "2023-12-01",
        "2024-01-01",
        "2024-02-01",
    ]


def test_prior_iso_year_matches_standard_library(spark):
    days_df = date_spine(spark, date(2019, 12, 1), 3300)
    for day, prior_year_day in days_df.select(
        "ds", same_day_of_prior_iso_year("ds")
    ).collect():
        year, week, weekday = day.isocalendar()
        last_week = (date.fromisocalendar(year, 1, 1) - timedelta(1)).isocalendar().week
        assert prior_year_day == date.fromisocalendar(
            year - 1, min(week, last_week), weekday
        )


def test_safe_math_functions_return_null_for_out_of_domain_values(spark):
    df = spark.createDataFrame(
        [(4.0,), (0.0,), (-1.0,), (math.nan,), (math.inf,), (None,)], "x double"
    )
    results = df.select(
        safe_log("x"), safe_sqrt("x"), safe_ratio(F.lit(1.0), "x")
    ).collect()
    assert list(map(tuple, results)) == [
        (math.log(4), 2, 0.25),
        (None, 0, None),
        (None, None, -1),
        *[(None,) * 3] * 3,
    ]


def test_skewness_is_bias_corrected_and_correlation_with_constant_is_null(spark):
    df = spark.createDataFrame(
        [(x, 0.1) for x in (1.0, 2.0, 3.0, 10.0)], "x double, flat double"
    )
    skew, constant_skew, correlation = df.agg(
        sample_skewness("x"), sample_skewness("flat"), pearson("x", "flat")
    ).first()
    assert (skew, constant_skew, correlation) == (pytest.approx(1.763633), 0.0, None)


def test_last_bin_includes_the_maximum(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (10.0,), (None,)], "x double")
    bins = df.select(equal_width_bin(F.col("x"), F.lit(0.0), F.lit(10.0), 4)).collect()
    assert [row[0] for row in bins] == [0, 1, 3, None]


def test_undefined_error_metrics_are_null(spark):
    scored_df = spark.createDataFrame(
        [(0.0, 3.0), (0.0, -1.0)], "y double, yhat double"
    )
    assert tuple(scored_df.agg(*measures("mae", "bias", "mape", "r2")).first()) == (
        2.0,
        -1.0,
        None,
        None,
    )


def test_random_fraction_is_uniform_and_uncorrelated_across_purposes(spark):
    random_df = spark.range(20_000).select(
        *[random_fraction("id", purpose=name).alias(name) for name in "ab"]
    )
    mean, min_value, max_value, correlation = random_df.agg(
        F.avg("a"), F.min("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
