"""Base class for streaming jobs, covering the output path, checkpoints and two trigger modes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from namesift.sources.tables import read_tables, stream_table
from namesift.workspace import default_settings, is_local_mode

# Per-record state is too large for the executor heap, so store it on disk in RocksDB.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # An executor may host hundreds of stores, so share one memory limit and skip disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Prevents session settings from leaking between jobs started from different threads.
_START_LOCK = threading.Lock()

Writers = Iterator[tuple[str, DataStreamWriter]]


class StreamJob(ABC):
    """A resumable streaming job that stores its output and checkpoints under `path`."""

    # Input tables passed to `writers`: streaming DataFrames first, then static ones.
    streamed_tables: tuple[str, ...] = ("name_records",)
    static_tables: tuple[str, ...] = ()

    # Default Spark settings for the job's queries. Values set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, *inputs: DataFrame) -> Writers:
        """Yield (query name, unstarted writer) pairs. A query may read earlier queries' output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def open_inputs(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open the job's input tables in `data_dir`. Other sources with these columns also work."""
        streams = [
            stream_table(self.spark, data_dir, table, files_per_batch)
            for table in self.streamed_tables
        ]
        return streams + read_tables(self.spark, data_dir, *self.static_tables)

    def catch_up(self, *inputs: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        for name, writer in self.writers(*inputs):
            query = self._start(name, writer.trigger(availableNow=True))
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self

    def start(
        self, *inputs: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Start and return the queries, which trigger at the given interval until stopped."""
        return [
            self._start(name, writer.trigger(processingTime=every))
            for name, writer in self.writers(*inputs)
        ]

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        settings = dict(self.settings)
        if is_local_mode(self.spark):
            # Each partition commits state every batch, so the default of 200 only suits a cluster.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        # A query copies the session settings on start, so they can be restored afterwards.
        with _START_LOCK, default_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoints/{name}"
            ).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block so that multiple actions update state only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
