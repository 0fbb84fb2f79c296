"""Schema and path validation that runs before a job starts."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from namesift.workspace import hadoop_path


class InputError(ValueError):
    """Raised when a job is given an invalid column or path."""


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table: str = "the input"
) -> None:
    """Raise `InputError` unless `df` has each column with the given SQL type."""
    actual_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
    for column, expected in expected_types.items():
        actual = actual_types.get(column.lower())
        if actual is None:
            raise InputError(
                f"column {column!r} is missing from {table}, which has {df.columns}"
            )
        if actual != expected:
            raise InputError(
                f"column {column!r} of {table} must be {expected}, not {actual}"
            )


def require_string_columns(
    df: DataFrame, *columns: str, table: str = "the input"
) -> None:
    """Raise `InputError` unless each column exists and has string type."""
    require_columns(df, dict.fromkeys(columns, "string"), table)


def require_non_glob_path(path: str) -> None:
    """Raise `InputError` if Spark would interpret the path as a glob pattern.

    Given a glob, even an escaped one, Spark reads a file sink's output without its commit log.
    """
    if set(path) & set("*?[]{}\\"):
        raise InputError(f"the path {path} must not hold any of * ? [ ] {{ }} \\")


def require_no_input_overlap(df: DataFrame, output: str) -> None:
    """Raise `InputError` if `df` has input files under `output`, as writing would destroy them."""
    jvm = df.sparkSession._jvm
    pattern_cls = jvm.java.util.regex.Pattern
    authority = urlsplit(str(output)).netloc
    authority_regex = (
        f"//{pattern_cls.quote(authority)}" if authority else "(?://[^/]*)?"
    )
    output_dir = (
        hadoop_path(df.sparkSession, str(output))[1].toUri().getRawPath().rstrip("/")
    )
    is_under_output = pattern_cls.compile(
        f"^[^/]*{authority_regex}{pattern_cls.quote(output_dir)}(?:/|$)"
    ).asPredicate()
    # There may be millions of input paths, so match them in the JVM, where Spark already has them.
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    input_files = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
        input_files
    )
    if jvm.java.util.ArrayList(input_files).removeIf(is_under_output):
        raise InputError(f"the output folder {output} must lie apart from the input")
