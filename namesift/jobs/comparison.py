"""Audit and compare name columns across multiple tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.operators.profile import column_overview
from namesift.sources.exports import run_concurrently
from namesift.sources.tables import load_table
from namesift.validation import InputError, require_string_columns


@dataclass(frozen=True)
class AuditTarget:
    """Name columns to audit, read from Parquet at `path` if set, else from catalog table `name`."""

    name: str
    columns: Sequence[str]
    path: str | None = None


def compare_name_columns(
    spark: SparkSession, targets: Sequence[AuditTarget]
) -> DataFrame:
    """Return a name quality summary with one row per table and column.

    All columns are validated before any is scanned, and the scans then run as a single query.
    """

    def load_and_validate(target: AuditTarget) -> DataFrame:
        df = load_table(
            spark, table=None if target.path else target.name, path=target.path
        )
        require_string_columns(df, *target.columns, table=target.name)
        return df

    tables = run_concurrently(
        spark, *(partial(load_and_validate, target) for target in targets)
    )
    overviews = [
        column_overview(df, column).select(
            F.lit(target.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for target, df in zip(targets, tables, strict=True)
        for column in target.columns
    ]
    if not overviews:
        raise InputError("name at least one column to audit")
    return reduce(DataFrame.unionByName, overviews)
