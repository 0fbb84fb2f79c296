"""Add name feature columns to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.names import feature_columns, name_trimmed
from namesift.validation import require_string_columns


def name_features(df: DataFrame, column: str = "name") -> DataFrame:
    """Append the 15 features of a free-form name column, keeping every row and column.

    Spark prunes any feature columns that are not used downstream.
    """
    require_string_columns(df, column)
    return df.withColumns(dict(feature_columns(column)))


def non_empty_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Filter out null, empty and blank names, and add `name_trimmed` and `name_length`."""
    require_string_columns(df, column)
    non_empty = df.withColumn("name_trimmed", name_trimmed(column)).filter(
        F.col("name_trimmed") != ""
    )
    return non_empty.withColumn("name_length", F.length("name_trimmed"))
