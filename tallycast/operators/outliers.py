"""Outlier detection, treatment and attribution to events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycast.functions.numeric import (
    as_column,
    finite,
    iqr_fences,
    is_finite,
    coalesce_false,
)
from tallycast.operators.panel import full_series_window
from tallycast.plans.distribution import QUARTILES, Distribution
from tallycast.plans.execution import materialize
from tallycast.plans.joins import join_lookup

Z_THRESHOLD = 3.0


def _is_iqr_outlier(value: Column) -> Column:
    return coalesce_false(~value.between(*iqr_fences(F.col("q1"), F.col("q3"))))


def _is_z_score_outlier(
    value: Column, mean: Column, stddev: Column, threshold: float
) -> Column:
    return coalesce_false((stddev > 0) & (F.abs(value - mean) > threshold * stddev))


def with_quartiles(
    panel: DataFrame, value: Column | str, window: WindowSpec
) -> DataFrame:
    """Add the exact `q1`, `q2` and `q3` over `window` and an `iqr_outlier` flag for each row.

    Each window partition must lie within one series. Use `flag_outliers` for groups of any size.
    """
    value = as_column(value)
    return (
        panel.withColumn(
            "_quartiles", F.percentile(value, list(QUARTILES.values())).over(window)
        )
        .withColumns(
            {name: F.col("_quartiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .withColumn("iqr_outlier", _is_iqr_outlier(value))
        .drop("_quartiles")
    )


def flag_series_outliers(
    panel: DataFrame, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add per-series quartiles and the `iqr_outlier` and `z_outlier` flags without reshuffling the panel."""
    y, window = F.col("y"), full_series_window()
    z_outlier = _is_z_score_outlier(
        y, F.avg(y).over(window), F.stddev_samp(y).over(window), z_threshold
    )
    return with_quartiles(panel, y, window).withColumn("z_outlier", z_outlier)


def flag_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add a column's quartiles and the `iqr_outlier` and `z_outlier` flags for groups of any size."""
    stats = (
        Distribution(df, column, by)
        .description()
        .select(*by, *QUARTILES, "mean_value", "sd_value")
    )
    if by:
        with_stats = join_lookup(df, materialize(stats), by)
    else:
        with_stats = df.withColumns(
            {
                name: F.lit(x).cast("double")
                for name, x in stats.first().asDict().items()
            }
        )
    value = finite(column)
    z_outlier = _is_z_score_outlier(
        value, F.col("mean_value"), F.col("sd_value"), z_threshold
    )
    flagged = with_stats.withColumns(
        {"iqr_outlier": _is_iqr_outlier(value), "z_outlier": z_outlier}
    )
    return flagged.drop("mean_value", "sd_value")


def outlier_treatments(value: Column | str) -> dict[str, Column]:
    """Return an expression per outlier policy: keep, set to null, clip to the IQR fences or replace with the median."""
    value = as_column(value)
    is_outlier = F.col("iqr_outlier")
    lower_fence, upper_fence = iqr_fences(F.col("q1"), F.col("q3"))
    return {
        "keep": value,
        "remove": F.when(~is_outlier, value),
        "clip": F.when(
            is_outlier, F.least(F.greatest(value, lower_fence), upper_fence)
        ).otherwise(value),
        "replace": F.when(is_outlier, F.col("q2")).otherwise(value),
    }


def extreme_values(
    df: DataFrame,
    column: str,
    key: str,
    by: Sequence[str] = (),
    k: int = 5,
    distinct: bool = False,
) -> DataFrame:
    """Return the `k` largest and smallest finite values per group, labeled with `side` and `rank_no`.

    Ties are broken by ascending key. Spark applies the rank limit before the shuffle, so a skewed group
    shuffles `k` rows per task. With `distinct`, rows with the same group, key and value count once. They share
    a rank and are deduplicated only after the limit, so no task holds more of the table than its own input split.
    """
    finite_rows = df.filter(is_finite(column)).select(*by, key, column)
    rank = F.dense_rank() if distinct else F.row_number()

    def select_top_k(side: str, order: Column) -> DataFrame:
        ranked = finite_rows.withColumn(
            "rank_no", rank.over(Window.partitionBy(*by).orderBy(order, key))
        )
        top_k = ranked.filter(F.col("rank_no") <= k).select(
            *by, F.lit(side).alias("side"), "rank_no", key, column
        )
        return top_k.distinct() if distinct else top_k

    return select_top_k("high", as_column(column).desc()).union(
        select_top_k("low", as_column(column).asc())
    )


def _build_event_intervals(events: DataFrame) -> DataFrame:
    """Build non-overlapping date intervals per series and event kind, with the number of active events in each.

    Aggregating starts and ends by day bounds each series to at most one row per kind and day,
    regardless of the number or duration of its events.
    """
    start_day = F.unix_date("start_date")
    end_day = F.unix_date(F.coalesce("end_date", "start_date"))
    boundaries = F.array(
        F.struct(start_day.alias("from_day"), F.lit(1).alias("change")),
        F.struct((end_day + 1).alias("from_day"), F.lit(-1).alias("change")),
    )
    window = Window.partitionBy("event_series", "event_kind").orderBy("from_day")
    return (
        events.filter(F.col("unique_id").isNotNull() & (start_day <= end_day))
        .select(
            F.col("unique_id").alias("event_series"), "event_kind", F.inline(boundaries)
        )
        .groupBy("event_series", "event_kind", "from_day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_open": F.sum("change").over(window),
                "until_day": F.lead("from_day").over(window),
            }
        )
        .filter(F.col("n_open") > 0)
    )


def tag_events(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add `n_events` and sorted, comma-separated `event_kinds` for the events active on each panel row.

    An event applies to its `unique_id` from `start_date` to `end_date` inclusive. A null `end_date` means
    a single-day event. Events that end before they start are ignored.
    """
    day = F.unix_date("ds")
    join_condition = (
        (F.col("unique_id") == F.col("event_series"))
        & (F.col("from_day") <= day)
        & (day < F.col("until_day"))
    )
    return (
        panel.join(_build_event_intervals(events), join_condition, "left")
        .groupBy(*panel.columns)
        .agg(
            F.zeroifnull(F.sum("n_open")).alias("n_events"),
            F.array_join(F.sort_array(F.collect_set("event_kind")), ",").alias(
                "event_kinds"
            ),
        )
    )
