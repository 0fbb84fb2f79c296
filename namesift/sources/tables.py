"""Batch and streaming table readers."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namesift.sources.schemas import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size, so that a restart reprocesses at most one batch.
MAX_BATCH_BYTES = 2**40


def load_table(
    spark: SparkSession, *, table: str | None = None, path: str | None = None
) -> DataFrame:
    """Read a catalog table or a Parquet path using its stored schema."""
    if (table is None) == (path is None):
        raise ValueError("give either a catalog table or a Parquet path")
    return spark.read.table(table) if path is None else spark.read.parquet(path)


def literal_path(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory within `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables with their declared schemas, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet path as a streaming file source with the given schema."""
    # By default Spark skips files a week older than the newest one, which would lose late files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` as a stream."""
    # The streaming file source rejects single-file paths, so use a glob that matches a file or a
    # directory. A glob can silently match nothing, so validate the path with a batch read first.
    read_table(spark, data_dir, table_name)
    pattern = table_path(data_dir, "{" + table_name + "}")
    return stream_files(spark, pattern, TABLE_SCHEMAS[table_name], files_per_batch)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
