"""Per-series feature importance from linear regression coefficients."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting.methods import LeastSquares
from tallycast.functions.dates import Frequency, is_business_day
from tallycast.functions.numeric import indicator
from tallycast.functions.reshape import explode_entries
from tallycast.operators.panel import series_window, full_series_window

MIN_SEASONS = 6
MIN_TOTAL_EFFECT = 1e-9


def linear_importance(
    panel: DataFrame,
    freq: Frequency,
    extra_features: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each feature's share of the absolute standardised least-squares coefficients, per series.

    The features are the trend, weekend and December flags, the seasonal lag, and any `extra_features`.
    Series shorter than `MIN_SEASONS` seasons are dropped. `importance` is null when a series' absolute
    coefficients sum to less than `MIN_TOTAL_EFFECT`.
    """
    season_length = freq.season_length
    full_window = full_series_window()
    features = {
        "trend": freq.period("ds").cast("double"),
        "weekend": indicator(~is_business_day("ds")),
        "december": indicator(F.month("ds") == 12),
        f"y_lag_{season_length}": F.lag("y", season_length).over(series_window()),
        **(extra_features or {}),
    }
    standardised = {
        name: F.zeroifnull(
            F.try_divide(
                F.col(name) - F.avg(name).over(full_window),
                F.stddev_pop(name).over(full_window),
            )
        )
        for name in features
    }
    history = (
        panel.withColumns(
            {**features, "n_rows": F.count("*").over(full_window), "step_no": F.lit(0)}
        )
        .filter(
            (F.col("n_rows") >= MIN_SEASONS * season_length)
            & F.col(f"y_lag_{season_length}").isNotNull()
        )
        .withColumns(standardised)
    )
    abs_coefs = {
        name: F.abs(F.col("parameters")["coefficients"][idx])
        for idx, name in enumerate(features)
    }
    total = sum(abs_coefs.values())
    importances = {
        name: F.when(total >= MIN_TOTAL_EFFECT, abs_coef / total)
        for name, abs_coef in abs_coefs.items()
    }
    model = LeastSquares(season_length, tuple(features)).fit(history)
    return model.parameters.select(
        "unique_id", explode_entries(importances, "feature", "importance")
    )
