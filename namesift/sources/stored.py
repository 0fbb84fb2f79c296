"""Parquet tables with idempotent, restart-safe batch writes for batch and streaming jobs.

Each batch has its own directory and is committed only once its `_SUCCESS` marker exists. Rewriting
a batch overwrites that directory, so a replay after a restart neither loses nor duplicates rows.
Each table supports a single writer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesift.operators.rows import latest_per_key
from namesift.sources.tables import literal_path
from namesift.workspace import hadoop_path

COMPACTION_SETTING = "spark.namesift.batchesPerSnapshot"
DEFAULT_BATCHES_PER_SNAPSHOT = 32
EXPIRY_SETTING = "spark.namesift.expireSuperseded"

# Compact only once changes reach this fraction of the snapshot size, to bound write amplification.
MIN_CHANGED_FRACTION = 0.25


class BatchTable:
    """A Parquet table stored as individually readable batches under `path/batch=<number>`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._written: set[int] = set()

    def folder(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.path}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as one batch, overwriting any earlier attempt. Other batches are unaffected."""
        writer = df.select(self.schema.names).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.folder(batch_id))
        self._written.add(batch_id)

    def write_several(
        self, df: DataFrame, batch_col: Column, batch_ids: Sequence[int]
    ) -> None:
        """Write several batches in one pass, partitioned by `batch_col`. Each must be non-empty."""
        writer = df.select(
            *self.schema.names, batch_col.alias("batch")
        ).write.partitionBy("batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        for batch_id in batch_ids:
            file_system, marker = hadoop_path(
                self.spark, f"{self.folder(batch_id)}/_SUCCESS"
            )
            file_system.create(marker).close()

    def finished(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        pattern = f"{literal_path(self.path)}/batch=*/_SUCCESS"
        file_system, marker_glob = hadoop_path(self.spark, pattern)
        batch_dirs = (
            status.getPath().getParent()
            for status in file_system.globStatus(marker_glob) or ()
        )
        return sorted(
            int(batch_dir.getName().removeprefix("batch=")) for batch_dir in batch_dirs
        )

    def size(self, batch_id: int) -> int:
        """Return the size of a committed batch in bytes."""
        file_system, batch_dir = hadoop_path(self.spark, self.folder(batch_id))
        return file_system.getContentSummary(batch_dir).getLength()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = map(
            self.folder, self.finished() if batch_ids is None else batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(
            *map(literal_path, batch_dirs)
        )

    def read_newest(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.finished()[-1:])

    def remove_own_batches(self, before: int) -> None:
        """Delete batches with IDs below `before`, but only those written by this instance."""
        for batch_id in sorted(
            written_id for written_id in self._written if written_id < before
        ):
            file_system, batch_dir = hadoop_path(self.spark, self.folder(batch_id))
            file_system.delete(batch_dir, True)
            self._written.remove(batch_id)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    A batch writes only the changed rows; reads merge them with the latest snapshot. Conflicts
    resolve to the version with the higher `precedence` values, with ties going to the later batch.
    Deleted rows are kept as tombstones, so a stale change cannot restore them. Keys must not be
    null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        storage_schema = f"{schema}, is_deleted boolean, changed_in bigint"
        self.snapshots = BatchTable(spark, f"{path}/snapshots", storage_schema)
        self.changes = BatchTable(spark, f"{path}/changes", storage_schema)
        self.keys = list(keys)
        self.precedence = list(precedence)
        # The writer lists the table once, then tracks snapshot and change batch sizes in memory.
        self._snapshot_bytes = 0
        self._pending_bytes: dict[int, int] | None = None

    def exists(self) -> bool:
        """Return whether `create` has completed."""
        return bool(self.snapshots.finished())

    def create(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, before any change batches."""
        metadata_columns = {
            "is_deleted": F.lit(False),
            "changed_in": F.lit(-1).cast("long"),
        }
        self.snapshots.write(df.withColumns(metadata_columns), 0)
        self._pending_bytes = None

    def next_batch(self) -> int:
        """Return the ID to use for the next change batch."""
        return (
            max(
                self.changes.finished()
                + [n - 1 for n in self.snapshots.finished()]
                + [-1]
            )
            + 1
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes` (one row per key), deleting keys whose optional `is_deleted` is true."""
        # Only earlier batches are compacted, so this one can still be replayed.
        self.compact_if_due(batch_id)
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", F.lit(False))
        self.changes.write(
            changes.withColumn("changed_in", F.lit(batch_id).cast("long")), batch_id
        )
        self._pending_bytes[batch_id] = self.changes.size(batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch."""
        return (
            self.versions(before)
            .filter(~F.col("is_deleted"))
            .drop("is_deleted", "changed_in")
        )

    def versions(self, before: float = math.inf) -> DataFrame:
        """Return the resolved version of every key, including tombstones."""
        snapshot_ids, pending_ids = self._layers(before)
        if not pending_ids:
            return self.snapshots.read(snapshot_ids)
        changes = candidates = self.changes.read(pending_ids)
        snapshot = self.snapshots.read(snapshot_ids)
        # A snapshot row can outrank a later change only if it has a non-null precedence value.
        snapshot_may_win = bool(snapshot_ids and self.precedence)
        if snapshot_may_win:
            with_precedence = snapshot.dropna(how="all", subset=self.precedence)
            candidates = changes.unionByName(
                with_precedence.join(changes, self.keys, "left_semi")
            )
        if snapshot_may_win or len(pending_ids) > 1:
            candidates = latest_per_key(
                candidates, self.keys, [*self.precedence, "changed_in"]
            )
        if not snapshot_ids:
            return candidates
        return candidates.unionByName(snapshot.join(changes, self.keys, "left_anti"))

    def compact(self, before: int) -> None:
        """Compact the changes older than batch `before` into a new snapshot.

        If `EXPIRY_SETTING` is true, also delete the superseded directories written by this
        instance. Any reader still using them will fail.
        """
        if not self._layers(before)[1]:
            return
        self.snapshots.write(self.versions(before), before)
        self._snapshot_bytes, self._pending_bytes = self.snapshots.size(before), {}
        if self.changes.spark.conf.get(EXPIRY_SETTING, "false").lower() == "true":
            self.snapshots.remove_own_batches(before)
            self.changes.remove_own_batches(before)

    def compact_if_due(self, before: int) -> None:
        """Compact once pending changes reach both the batch count and size thresholds.

        Many pending batches slow down reads, but small changes do not justify a snapshot rewrite.
        """
        if self._pending_bytes is None:
            snapshot_ids, pending_ids = self._layers(before)
            self._snapshot_bytes = sum(map(self.snapshots.size, snapshot_ids))
            self._pending_bytes = {
                batch_id: self.changes.size(batch_id) for batch_id in pending_ids
            }
        min_batches = self.changes.spark.conf.get(
            COMPACTION_SETTING, str(DEFAULT_BATCHES_PER_SNAPSHOT)
        )
        meets_min_size = (
            sum(self._pending_bytes.values())
            >= MIN_CHANGED_FRACTION * self._snapshot_bytes
        )
        if len(self._pending_bytes) >= int(min_batches) and meets_min_size:
            self.compact(before)

    def superseded_folders(self) -> list[str]:
        """List directories superseded by the latest snapshot, deletable once no reader uses them."""
        snapshot_ids = self.snapshots.finished()
        latest_id = max(snapshot_ids, default=0)
        return [self.snapshots.folder(n) for n in snapshot_ids if n < latest_id] + [
            self.changes.folder(n) for n in self.changes.finished() if n < latest_id
        ]

    def _layers(self, before: float) -> tuple[list[int], list[int]]:
        """Return the ID of the base snapshot, if any, and the IDs of the change batches to merge.

        Snapshot `n` includes the changes from all batches before `n`.
        """
        snapshot_ids = [n for n in self.snapshots.finished() if n <= before][-1:]
        start_id = snapshot_ids[0] if snapshot_ids else 0
        return snapshot_ids, [
            n for n in self.changes.finished() if start_id <= n < before
        ]
