"""Shared DataFrame utilities for the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.plans.execution import materialize, get_checkpoint_dir

ROW_KEY = ["id_hash", "text_hash"]
HOT_KEYS = 10_000
ARROW_BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `ARROW_BATCH_BYTES`, unless a limit was configured at startup."""
    if not spark.sparkContext.getConf().contains(_BATCH_SETTING):
        spark.conf.set(_BATCH_SETTING, ARROW_BATCH_BYTES)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row, however often its result is referenced.

    `func` must be deterministic. The UDF is marked nondeterministic only to stop the optimizer from
    inlining the call into every downstream filter and projection.
    """
    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark delete its shuffle files immediately.

    Otherwise the files remain until a later garbage collection, so a multi-stage job would need
    enough disk space for all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    was_enabled = conf.get(_CLEANUP_SETTING) == "true"
    conf.set(_CLEANUP_SETTING, True)
    try:
        return materialize(df.select("*"))
    finally:
        if not was_enabled:
            conf.set(_CLEANUP_SETTING, False)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as a temporary Parquet table in the shared directory and delete it on exit."""
    spark = df.sparkSession
    path = new_shared_path(spark, "scratch")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _key_parts(id_column: str, text_column: str) -> list[Column]:
    row_id = F.col(id_column)
    text = F.col(text_column)
    return [F.xxhash64(row_id), F.xxhash64(row_id.isNull(), text.isNull(), text)]


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which distinguish rows even when ids are null or duplicated."""
    return [
        part.alias(name)
        for part, name in zip(_key_parts(id_column, text_column), ROW_KEY)
    ]


def join_on_row_key(
    df: DataFrame,
    results: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Left join `results`, which must be unique on `ROW_KEY`. Its columns are null for unmatched rows."""
    base_df = df.drop(*[name for name in results.columns if name not in ROW_KEY])
    keys = [f"{name}_{uuid.uuid4().hex}" for name in ROW_KEY]
    join_conditions = [
        part == F.col(key)
        for part, key in zip(_key_parts(id_column, text_column), keys)
    ]
    return base_df.join(
        results.withColumnsRenamed(dict(zip(ROW_KEY, keys))), join_conditions, "left"
    ).drop(*keys)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Inner join skewed data to a lookup table with one row per key and key frequencies in `count_column`.

    The `HOT_KEYS` most frequent keys use a broadcast join, so their rows are never shuffled and no key
    sends more than 1 / `HOT_KEYS` of the rows to one task. Both sides are read twice and should be checkpointed.
    """
    keys = list(keys)
    hot_keys_df = F.broadcast(
        materialize(lookup_df.orderBy(F.desc(count_column), *keys).limit(HOT_KEYS))
    )
    return df.join(hot_keys_df, keys).unionByName(
        df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys)
    )
