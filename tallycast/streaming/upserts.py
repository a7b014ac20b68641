"""Merge-on-read upserts on plain Parquet: each micro-batch appends its changes, and readers merge them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tallycast.sources.storage import Location


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table that applies `merge`, such as a sum or latest row per key, to all appended changes.

    `merge` must return the same result when part of its input is already merged. A batch writes only its own
    changes. Every `compact_every` batches, compaction writes a snapshot that supersedes all earlier parts.
    Files are never rewritten or deleted, so readers never see a partial batch; parts older than the latest
    snapshot can be cleaned up.
    """

    location: Location
    columns: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 100

    def _parts(self) -> list[str]:
        """Return the paths of the latest snapshot and later changes. A batch's snapshot sorts after its changes."""
        names = [name for name in self.location.children() if name[0].isdigit()]
        snapshot_index = max(
            (index for index, name in enumerate(names) if name.endswith("-snapshot")),
            default=0,
        )
        return [(self.location / name).path for name in names[snapshot_index:]]

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Return the current rows. `predicate` may filter on key columns and is pushed down to the file scan."""
        return self.merge(
            self.location.spark.read.schema(self.columns)
            .parquet(*self._parts())
            .filter(predicate)
        )

    def _publish(self, name: str, df: DataFrame) -> None:
        # Sort by date so that reads of a few dates can skip most row groups.
        (self.location / name).publish_frame(df.sortWithinPartitions("ds"))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes idempotently, so a replayed batch is not written twice."""
        name = f"{batch_id:012}-changes"
        if not (self.location / name).exists():
            self._publish(name, self.merge(changes))
        if len(self._parts()) > self.compact_every:
            self._publish(f"{batch_id:012}-snapshot", self.read())
