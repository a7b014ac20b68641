"""File system utilities for any storage Spark is configured for, and per-run output directories."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallycast.plans.execution import map_concurrently, get_warehouse_dir

log = logging.getLogger(__name__)

OUTPUT_DIR_CONFIG_KEY = "spark.tallycast.output.dir"


@dataclass(frozen=True)
class Location:
    """A path on HDFS, an object store or a mounted disk. `location / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist. This is atomic if the file system's rename is atomic."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def write_json(self, document: Any) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(document, default=str, ensure_ascii=False).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def hidden_child(self, prefix: str) -> Location:
        """Return a unique hidden path in this directory, which Spark's readers ignore."""
        return self / f".{prefix}-{uuid.uuid4().hex}"

    def vacate(self, name: str) -> Location:
        """Return the child path `name` for writing, first moving any existing data to a hidden backup."""
        if (self / name).exists():
            (self / name).move_to(self.hidden_child(f"replaced-{name}"))
        return self / name

    def _split(self) -> tuple[Location, str]:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return Location(self.spark, parent), name

    def write_frame(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame as a Parquet table, replacing any existing one, and read it back."""
        parent, name = self._split()
        df.write.parquet(parent.vacate(name).path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def publish_frame(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a new Parquet table to a staging directory, then move it to this path once it is complete."""
        parent, name = self._split()
        staging_dir = parent.hidden_child(name)
        df.write.partitionBy(*partition_by).parquet(staging_dir.path)
        staging_dir.move_to(self)

    def read_frame(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def write_frames(self, **frames: DataFrame) -> None:
        """Write each DataFrame as Parquet to a subdirectory named after its keyword, replacing any existing table."""
        map_concurrently(
            self.spark,
            lambda name: frames[name].write.parquet(self.vacate(name).path),
            frames,
        )


def output_root(spark: SparkSession) -> Location:
    """Return the root for persistent outputs, set by `OUTPUT_DIR_CONFIG_KEY` or else under the warehouse directory."""
    return Location(
        spark,
        spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None)
        or f"{get_warehouse_dir(spark)}/tallycast",
    )


@dataclass(frozen=True)
class RunFolder(Location):
    """Output directory for the artifacts of one job run: auxiliary tables, reports and models."""

    run_id: str

    @classmethod
    def create(
        cls, spark: SparkSession, job_name: str, path: str | None = None
    ) -> RunFolder:
        """Return a run folder at `path`, defaulting to a unique directory under `output_root`."""
        run_id = uuid.uuid4().hex[:12]
        path = path or (output_root(spark) / f"{job_name}-{run_id}").path
        log.info("Outputs of %s go to %s", job_name, path)
        return cls(spark, path, run_id)

    def part(self, name: str) -> RunFolder:
        """Return a subdirectory that shares this run's ID."""
        return RunFolder(self.spark, (self / name).path, self.run_id)

    def report(self, name: str, /, **metrics: Any) -> None:
        """Log the metrics and write them to `<name>.json`."""
        log.info("%s: %s", name, metrics)
        (self / f"{name}.json").write_json(metrics)
