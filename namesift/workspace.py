"""Helpers for the shared directory that stores checkpoints and default job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor must be able to reach.

    Where the setting is missing, a checkpoint folder set in code is used. Only a session on a
    single machine falls back to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="namesift-"))
    return spark.sparkContext.getCheckpointDir()


def unique_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(jvm_path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` to a reliable checkpoint, which survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a multi-step job needs disk space for
    its largest step rather than for all steps combined.
    """
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures this setting on creation, so create a new one with select("*").
        return df.select("*").checkpoint()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
