"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.plans.execution import materialize

MAX_BROADCAST_ROWS = 200_000
HOT_KEYS = 1_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Larger DataFrames are shuffled as usual, so use `join_lookup` if the join keys may be skewed.
    """
    checkpointed_df = materialize(df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match each other as they do in `groupBy`."""
    prefix = "_group_"
    while any(name.lower().startswith(prefix) for name in rows.columns):
        prefix += "_"
    aliases = {key: prefix + key for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(right_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `join_null_safe` against a checkpointed lookup table with few rows per key, handling key skew in `rows`.

    A table of up to `MAX_BROADCAST_ROWS` is broadcast. For a larger one, the keys of `rows` are counted
    map-side and only the entries for the `HOT_KEYS` most frequent are broadcast. Rows with hot keys are never
    shuffled, even if unmatched, so no key sends more than 1 / `HOT_KEYS` of the rows to a single task.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, F.broadcast(lookup_df), keys, how)
    key_counts_df = rows.groupBy(F.struct(*keys).alias("key")).count()
    hot_keys_df = F.broadcast(
        materialize(
            key_counts_df.orderBy(F.desc("count"), "key")
            .limit(HOT_KEYS)
            .select("key.*")
        )
    )
    hot_lookup_df = F.broadcast(
        join_null_safe(lookup_df, hot_keys_df, keys, "left_semi")
    )
    hot_df, cold_df = (
        join_null_safe(rows, hot_keys_df, keys, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return join_null_safe(hot_df, hot_lookup_df, keys, how).union(
        join_null_safe(cold_df, lookup_df, keys, how)
    )


def join_skewed_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_key: str,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Add `value_col` from a lookup table that is too large to broadcast, joining on skewed keys.

    `lookup_df` has one row per key, with the key's frequency in `rows` stored in `n_rows`. The `hot_keys`
    most frequent entries are broadcast, and the remaining keys use a shuffle join. Rows with hot keys pass
    through that join with a salted key that matches nothing, so no key sends more than 1 / `hot_keys` of
    the rows to a single task.
    """
    keyed_lookup_df = lookup_df.select(
        F.struct(*keys).alias("_key"), value_col, "n_rows"
    )
    hot_lookup_df = (
        keyed_lookup_df.orderBy(F.desc("n_rows"), "_key")
        .limit(hot_keys)
        .select("_key", F.struct(value_col).alias("_hot"))
    )
    unsalted_key = F.struct("_key", F.lit(None).cast("long").alias("salt"))
    salted_key = F.struct(
        "_key", F.when(F.col("_hot").isNotNull(), F.xxhash64(row_key)).alias("salt")
    )
    return (
        rows.withColumn("_key", F.struct(*keys))
        .join(F.broadcast(hot_lookup_df), "_key", "left")
        .withColumn("_key", salted_key)
        .join(
            keyed_lookup_df.select(unsalted_key.alias("_key"), value_col),
            "_key",
            "left",
        )
        .withColumn(value_col, F.coalesce(F.col("_hot")[value_col], F.col(value_col)))
        .drop("_key", "_hot")
    )
