"""SparkSession setup for the CLI and tests. The library accepts any session except Spark Connect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on `cores` local threads, or on the `spark-submit` master if omitted."""
    conf = {
        "spark.ui.enabled": "false",
        # Checkpoints contain copies of names, so have Spark delete them once they are unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every Column operation triples plan-building time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Faster to write than the legacy INT96 default, and enables data skipping on timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if cores is not None:
        conf["spark.master"] = f"local[{cores}]"
        conf["spark.sql.shuffle.partitions"] = str(cores)
        # Name checks are CPU-bound, so even a file of a few megabytes is worth splitting.
        conf["spark.sql.files.openCostInBytes"] = str(2**19)
        # Matching allocates many short-lived strings, which ParallelGC collects fastest.
        conf["spark.driver.extraJavaOptions"] = "-XX:+UseParallelGC"
        conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(settings or {})
    return SparkSession.builder.appName("namesift").config(map=conf).getOrCreate()
