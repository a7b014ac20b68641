"""Checkpointing and parallelism."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; its checkpoints then go inside its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or f"{get_warehouse_dir(spark)}/checkpoints")
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def target_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilise the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before compute-heavy work.

    The partition count is explicit because adaptive query execution coalesces partitions by size,
    and would put a few megabytes that take minutes to process into one task.
    """
    return df.repartition(target_partition_count(df.sparkSession), *keys)


def threads_for(n_long_actions: int) -> int:
    """Return the default thread count, increased if a small final wave of long actions would underuse the cluster."""
    n_waves = max(math.ceil(n_long_actions / MAX_CONCURRENT_ACTIONS - 0.5), 1)
    return max(math.ceil(n_long_actions / n_waves), MAX_CONCURRENT_ACTIONS)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    n_threads: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def cache_capacity(spark: SparkSession) -> float:
    """Return the total executor storage memory, in bytes, that is immune to eviction by sorts and joins."""
    sc = spark.sparkContext
    memory_status = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        sc._jsc.sc().getExecutorMemoryStatus()
    )
    max_memory = {address: memory._1() for address, memory in memory_status.items()}
    # The driver caches data only in local mode, where it is the sole executor.
    driver_memory = max_memory.pop(
        sc._jsc.env().blockManager().blockManagerId().hostPort(), 0
    )
    return (sum(max_memory.values()) or driver_memory) * float(
        sc.getConf().get("spark.memory.storageFraction", "0.5")
    )


class CacheBudget:
    """Limits concurrent actions so that their cached data fits in memory. One action is always allowed to run."""

    def __init__(self) -> None:
        self._reserved = 0
        self._released = Condition()

    @contextmanager
    def reserve(self, spark: SparkSession, n_bytes: int) -> Iterator[None]:
        with self._released:
            self._released.wait_for(
                lambda: not self._reserved
                or self._reserved + n_bytes <= cache_capacity(spark)
            )
            self._reserved += n_bytes
        try:
            yield
        finally:
            with self._released:
                self._reserved -= n_bytes
                self._released.notify_all()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
