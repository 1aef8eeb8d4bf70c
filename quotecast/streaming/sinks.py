"""Parquet sinks with exactly-once micro-batch writes.

Each batch is written to the partition `batch=<batch_id>`. A batch replayed after a restart
overwrites its own partition, so writes are idempotent. Every `snapshot_every`-th batch is a
snapshot that also compacts the batches since the previous one. Readers skip compacted batches,
so they can be deleted. Snapshots are recorded in a commit log, which lets readers find the latest
batch without listing every partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast import filesystem
from quotecast.sources.commits import CommitLog
from quotecast.sources.stores import is_saved, save_table

_BATCH_COL = "batch"


@dataclass(frozen=True)
class AppendTable:
    """Append-only table holding every row written by a stream."""

    spark: SparkSession
    path: str
    schema: StructType
    snapshot_every: int = field(default=50, kw_only=True)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, compacting the preceding batches when a snapshot is due."""
        rows = rows.select(*self.schema.names)
        is_snapshot = batch_id > 0 and batch_id % self.snapshot_every == 0
        if is_snapshot:
            rows = self._compacted(rows, batch_id).select(*self.schema.names)
        save_table(rows, self._partition(batch_id))
        if is_snapshot:
            CommitLog(self.spark, self.path).publish({"snapshot": batch_id})

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is fully written, in which case readers may have seen it."""
        return is_saved(self.spark, self._partition(batch_id))

    def read(self) -> DataFrame:
        """Return the rows of all complete batches."""
        batch_ids = self._complete_batches()
        snapshot_id = self._last_snapshot(batch_ids)
        active_ids = [
            *batch_ids[: snapshot_id : self.snapshot_every],
            *batch_ids[snapshot_id:],
        ]
        return self._scan(active_ids).drop(_BATCH_COL)

    def _compacted(self, rows: DataFrame, batch_id: int) -> DataFrame:
        previous_df = self._scan(range(batch_id - self.snapshot_every + 1, batch_id))
        return previous_df.drop(_BATCH_COL).unionByName(rows).hint("rebalance")

    def _last_snapshot(self, numbers: Sequence[int]) -> int:
        return max(numbers[-1:], default=0) // self.snapshot_every * self.snapshot_every

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COL}={batch_id}"

    def _complete_batches(self) -> range:
        """Return the IDs of all fully written batches. Only the last batch can be incomplete.

        The search starts at the last recorded snapshot. Partitions are listed only if there is none.
        """
        if commit := CommitLog(self.spark, self.path).latest():
            start = commit["snapshot"]
        else:
            partition_names = filesystem.matching_names(
                self.spark, f"{self.path}/{_BATCH_COL}=*"
            )
            start = max(
                (int(name.partition("=")[2]) for name in partition_names), default=0
            )
        return range(
            next(batch_id for batch_id in count(start) if not self.has(batch_id))
        )

    def _scan(self, numbers: Sequence[int]) -> DataFrame:
        read_schema = StructType(list(self.schema)).add(_BATCH_COL, "long")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        if numbers:
            return reader.parquet(*map(self._partition, numbers))
        return self.spark.createDataFrame([], read_schema)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """Table holding the latest row per `key` written by a stream in update mode.

    Each batch writes only the changed rows, so its cost scales with batch size, not table size.
    A snapshot contains the full table, so readers start from the latest one.
    """

    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the table as of the last complete batch."""
        batch_ids = self._complete_batches()
        active_ids = batch_ids[self._last_snapshot(batch_ids) :]
        versions_df = self._scan(active_ids)
        return (
            self._newest(versions_df)
            if len(active_ids) > 1
            else versions_df.drop(_BATCH_COL)
        )

    def _compacted(self, rows: DataFrame, batch_id: int) -> DataFrame:
        previous_df = self._scan(range(batch_id - self.snapshot_every, batch_id))
        return self._newest(
            previous_df.unionByName(rows.withColumn(_BATCH_COL, F.lit(batch_id)))
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        return versions_df.groupBy(*self.key).agg(
            *(F.max_by(name, _BATCH_COL).alias(name) for name in value_cols)
        )
