"""End-to-end audit of first, middle and last name columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import as_column, comparable_columns, null_as_false
from namesift.functions.parts import NAME_PARTS, middle_pattern_counts, name_has_space
from namesift.operators.distributions import (
    length_density,
    length_histogram,
    value_length_counts,
)
from namesift.operators.listings import preview
from namesift.operators.outliers import length_outliers, length_statistics
from namesift.operators.parts import (
    unpivot_middle_pattern_counts,
    names_with_spaces,
    part_features,
)
from namesift.sources.exports import save_all
from namesift.sources.tables import load_table, create_small_df
from namesift.validation import require_no_input_overlap, require_string_columns

PREVIEW_COLUMNS = (
    *NAME_PARTS,
    "first_name_length",
    "name_has_space",
    "is_middle_initial",
)


@dataclass(frozen=True)
class PartsAuditResult:
    """The audit's output tables. Each reads from the output folder, not from the input."""

    report: DataFrame
    input_schema: DataFrame
    input_preview: DataFrame
    feature_preview: DataFrame
    length_outliers: DataFrame
    names_with_spaces: DataFrame
    middle_name_patterns: DataFrame
    length_histogram: DataFrame
    length_density: DataFrame


def audit_name_parts(
    spark: SparkSession,
    *,
    output: str,
    table: str | None = None,
    path: str | None = None,
    first: str = "first_name",
    middle: str = "middle_name",
    last: str = "last_name",
) -> PartsAuditResult:
    """Audit lengths, outliers, spaces and middle-name patterns of a catalog table or Parquet path.

    The results use the column names `first_name`, `middle_name` and `last_name`, regardless of the
    input names. The last three tables hold pre-aggregated chart data. Each folder under `output` is
    fully overwritten, so the job is safe to rerun after a failure at any point.
    """
    source = load_table(spark, table=table, path=path)
    name_columns = (first, middle, last)
    require_string_columns(source, *name_columns, table=table or path)
    require_no_input_overlap(source, output)
    people = _select_name_parts(source, name_columns)
    # Sort rows with both names first, breaking ties by row hash for a deterministic order.
    preview_order = [
        ~has_first_and_last_name(first, last),
        F.xxhash64(*comparable_columns(source)),
    ]

    space_row_count = F.count_if(name_has_space(*NAME_PARTS)).alias("space_rows")
    metrics = people.agg(
        *length_statistics(), space_row_count, *middle_pattern_counts("middle_name")
    )
    saved = save_all(
        {
            "statistics": metrics,
            "input_schema": create_small_df(
                spark, source.dtypes, "column_name string, type string"
            ),
            "first_rows": preview(source, n=10, order_by=preview_order),
            "names_with_spaces": names_with_spaces(people),
            "length_histogram": length_histogram(
                value_length_counts(people, "first_name")
            ),
        },
        output,
    )
    # The remaining outputs derive from the saved tables, so only the outliers rescan the input.
    statistics = saved.pop("statistics")
    preview_rows = saved.pop("first_rows")
    preview_features = part_features(_select_name_parts(preview_rows, name_columns))
    saved |= save_all(
        {
            "input_preview": preview(preview_rows, n=5, order_by=preview_order),
            "feature_preview": preview_features.select(*PREVIEW_COLUMNS),
            "length_outliers": length_outliers(people, bounds=statistics),
            "middle_name_patterns": unpivot_middle_pattern_counts(statistics),
            "length_density": length_density(
                saved["length_histogram"].filter(F.col("n") > 0)
            ),
        },
        output,
    )
    return PartsAuditResult(
        report=_build_report(statistics, saved["length_outliers"]), **saved
    )


def has_first_and_last_name(
    first: str = "first_name", last: str = "last_name"
) -> Column:
    """Return whether both columns contain at least one letter."""
    return null_as_false(
        as_column(first).rlike(r"\p{L}") & as_column(last).rlike(r"\p{L}")
    )


def _select_name_parts(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    return source.select(*map(as_column, columns)).toDF(*NAME_PARTS)


def _build_report(statistics: DataFrame, outliers: DataFrame) -> DataFrame:
    metrics = statistics.withColumn(
        "outlier_pairs", outliers.agg(F.count("*")).scalar()
    )
    renames = {
        "initial_n": "middle_initial",
        "full_n": "middle_full",
        "missing_n": "middle_missing",
    }
    return metrics.withColumnsRenamed(renames).unpivot([], None, "metric", "value")
