"""Running totals and ranks over groups of any size.

A window partitioned by class or by model sends a whole group to one task. This module splits each
group into ordered slices instead. The window runs within each slice, and the totals of preceding
slices, which form a small table, are added as offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.randomness import DEFAULT_SEED, random_fraction
from tallycast.plans.execution import materialize, target_partition_count

# Helper columns, prefixed to avoid name collisions with the caller's columns.
SLICE = "_slice"
POSITION = "_position"
GROUP_SIZE = "_group_size"

SLICE_ROW_BITS = 18


def _slice_key(by: Sequence[str], slice_no: Column) -> Column:
    return F.struct(*by, slice_no.alias("slice_no"))


def slice_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Split each group into slices of at most 2^`SLICE_ROW_BITS` sorted rows, identified by the `SLICE` column.

    Sorting samples the data to choose partition boundaries, so the result is checkpointed: every
    consumer and every retry must see the same slices.
    """
    slice_no = F.shiftright(F.monotonically_increasing_id(), SLICE_ROW_BITS)
    return materialize(
        df.orderBy(*by, *order_by).withColumn(SLICE, _slice_key(by, slice_no))
    )


def with_slice_running_totals(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` (including the current row) and the group's `total_<name>` to a sliced DataFrame."""
    slice_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*[F.col(SLICE)[key] for key in by])
    preceding_window = group_window.orderBy(F.col(SLICE)["slice_no"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(SLICE)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            SLICE,
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ],
        )
    )
    slice_cumsums = {
        f"running_{name}": F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    group_cumsums = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
        for name in measures
    }
    return (
        sliced_df.withColumns(slice_cumsums)
        .join(offsets_df, SLICE)
        .withColumns(group_cumsums)
        .drop(*[f"_before_{name}" for name in measures])
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each measure. `order_by` must be unique within a group."""
    return with_slice_running_totals(
        slice_by_range(df, by, order_by), by, order_by, measures
    ).drop(SLICE)


def _with_slice_positions(
    sliced_df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return (
        with_slice_running_totals(sliced_df, by, order_by, {"_rows": F.lit(1)})
        .withColumns(
            {POSITION: F.col("running__rows") - 1, GROUP_SIZE: F.col("total__rows")}
        )
        .drop(SLICE, "running__rows", "total__rows")
    )


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `POSITION` within its group, and the `GROUP_SIZE`."""
    return _with_slice_positions(slice_by_range(df, by, order_by), by, order_by)


def with_random_position(
    df: DataFrame,
    row_key: str,
    by: Sequence[str] = (),
    *,
    purpose: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `POSITION` and `GROUP_SIZE` for a seeded random permutation of each group. `row_key` must be unique.

    The random values are uniform, so equal-width ranges give balanced slices without sampling for boundaries.
    """
    random_value = random_fraction(row_key, purpose=purpose, seed=seed)
    sliced_df = df.withColumn(
        SLICE,
        _slice_key(
            by, F.floor(random_value * 4 * target_partition_count(df.sparkSession))
        ),
    )
    return _with_slice_positions(sliced_df, by, [random_value, row_key])
