"""Streaming file source for a landing directory, and replay of a stored table through that source."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallycast.sources.storage import Location


def read_landing_stream(landing_dir: Location, schema: StructType | str) -> DataFrame:
    """Stream Parquet files with the given schema from the landing directory and its subdirectories."""
    landing_dir.make_folder()
    return (
        landing_dir.spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir.path)
    )


def replay_as_stream(
    df: DataFrame,
    folder: Location,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 4,
) -> None:
    """Replay a stored table through a streaming query in several batches, restarting the query halfway.

    This backfills the query's tables and exercises checkpoint recovery. Rows are assigned round-robin,
    so versions and duplicates of a row arrive in arbitrary order and in different batches. Calling this
    again with the same `folder` resumes with the pending batches.
    """
    pending_dir = folder / "waiting"
    landing_dir = folder / "landing"
    if not pending_dir.exists():
        pending_dir.publish_frame(
            df.withColumn("batch", F.pmod(F.monotonically_increasing_id(), n_batches)),
            ["batch"],
        )
    batches = [name for name in pending_dir.children() if name.startswith("batch=")]
    for run_batches in (batches[: len(batches) // 2], batches[len(batches) // 2 :]):
        query = start_query(read_landing_stream(landing_dir, df.schema))
        try:
            query.processAllAvailable()
            for batch in run_batches:
                (pending_dir / batch).move_to(landing_dir / batch)
                query.processAllAvailable()
        finally:
            query.stop()
