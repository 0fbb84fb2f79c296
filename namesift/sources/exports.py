"""Write and read the Parquet exports of an audit."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from namesift.functions.names import FEATURE_TYPES
from namesift.operators.scoring import high_priority
from namesift.sources.tables import literal_path
from namesift.validation import require_columns, require_no_input_overlap

# Names of the two exports within the output directory.
ANALYSIS_FOLDER = "name_anomaly_analysis.parquet"
HIGH_PRIORITY_FOLDER = "high_priority_anomalies.parquet"

Result = TypeVar("Result")


def save(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` as unpartitioned Parquet and return a DataFrame that reads from `path`."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def save_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save independent tables concurrently, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(save, df, f"{folder}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark actions to a thread pool in order and wait for all their results.

    This keeps the cluster busy while an action waits for straggler tasks.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def export_analysis(
    features: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write every row with its features but no score, so that any profile can be applied later."""
    require_columns(features, FEATURE_TYPES)
    require_no_input_overlap(features, path)
    return save(features, path, mode)


def export_high_priority(
    scored: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write the scored rows in the HIGH category for follow-up."""
    require_no_input_overlap(scored, path)
    return save(high_priority(scored), path, mode)


def load_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported analysis and validate the presence and type of every feature column."""
    analysis = spark.read.parquet(literal_path(path))
    require_columns(analysis, FEATURE_TYPES, table=path)
    return analysis
