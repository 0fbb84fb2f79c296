"""Outlier detection for name lengths, based on each column's mean and standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import any_true, as_column, null_as_false
from namesift.functions.moments import DEFAULT_NUM_STDDEVS, mean, moments, stddev
from namesift.functions.parts import (
    FIRST_AND_LAST,
    NAME_PARTS,
    full_name,
    name_has_space,
)
from namesift.functions.scores import SUSPECT_SCORE
from namesift.operators.joins import Lookup
from namesift.operators.parts import part_lengths
from namesift.operators.scoring import score_names
from namesift.validation import require_string_columns


def length_statistics(
    columns: Sequence[str] = FIRST_AND_LAST, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> list[Column]:
    """Build `<column>_avg`, `<column>_stddev` and `<column>_bound` aggregates of raw lengths."""
    aggregates = []
    for column in columns:
        length_moments = moments(F.length(as_column(column)))
        length_avg = mean(length_moments)
        length_stddev = stddev(length_moments)
        aggregates += [
            length_avg.alias(f"{column}_avg"),
            length_stddev.alias(f"{column}_stddev"),
            (length_avg + length_stddev * num_stddevs).alias(f"{column}_bound"),
        ]
    return aggregates


def outlier_bounds(
    df: DataFrame,
    columns: Sequence[str] = FIRST_AND_LAST,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean, sample stddev and upper bound of each column's lengths, ignoring nulls."""
    require_string_columns(df, *columns)
    return df.groupBy(*by).agg(*length_statistics(columns, num_stddevs))


def part_length_stats(
    df: DataFrame, columns: Sequence[str] = FIRST_AND_LAST
) -> DataFrame:
    """Return one row with the mean and sample standard deviation of each column's lengths."""
    return outlier_bounds(df, columns).drop(*_bound_names(columns))


def length_outliers(
    df: DataFrame,
    columns: Sequence[str] = FIRST_AND_LAST,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct value combinations, with lengths, where any length exceeds its bound.

    Pass a precomputed `outlier_bounds` result as `bounds` to avoid an extra scan.
    """
    if bounds is None:
        bounds = outlier_bounds(df, columns, num_stddevs)
    outliers = _with_bounds(df, bounds, columns).filter(_any_exceeds_bound(columns))
    return part_lengths(outliers.select(*map(as_column, columns)).distinct(), columns)


def grouped_length_outliers(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = FIRST_AND_LAST,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Return the rows that exceed a length bound of their group, with their lengths and bounds.

    Null keys form their own group.
    """
    bounds = outlier_bounds(df, columns, num_stddevs, by).select(
        *by, *_bound_names(columns)
    )
    df_with_bounds = Lookup(bounds, by, null_is_key=True).attach(df, "inner")
    return part_lengths(df_with_bounds.filter(_any_exceeds_bound(columns)), columns)


def two_sided_length_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str] = NAME_PARTS,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Return one row per unusually long or short value, with its column, `side` and `z_score`."""
    length_stats = outlier_bounds(df, columns).select(F.struct("*")).scalar()
    column_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            as_column(column).alias("name"),
            F.length(as_column(column)).alias("name_length"),
            F.col("_norms")[f"{column}_avg"].alias("mean"),
            F.col("_norms")[f"{column}_stddev"].alias("stddev"),
        )
        for column in columns
    )
    unpivoted = df.withColumn("_norms", length_stats).select(
        key, F.inline(F.array(*column_structs))
    )
    deviation = F.col("name_length") - F.col("mean")
    return unpivoted.filter(F.abs(deviation) > F.col("stddev") * num_stddevs).select(
        key,
        "column_name",
        "name",
        "name_length",
        F.when(deviation > 0, "long").otherwise("short").alias("side"),
        (deviation / F.col("stddev")).alias("z_score"),
    )


def person_audit(people: DataFrame) -> DataFrame:
    """Score each person's full name and flag spaces and length outliers in the name parts."""
    people_with_bounds = _with_bounds(people, outlier_bounds(people), FIRST_AND_LAST)
    people_with_flags = people_with_bounds.select(
        "person_id",
        full_name(*NAME_PARTS).alias("full_name"),
        name_has_space(*NAME_PARTS).alias("name_has_space"),
        null_as_false(_any_exceeds_bound(FIRST_AND_LAST)).alias("is_length_outlier"),
    )
    is_suspect = F.col("anomaly_score") >= SUSPECT_SCORE
    return score_names(people_with_flags, "full_name").select(
        "person_id",
        "full_name",
        "anomaly_score",
        "anomaly_category",
        "name_has_space",
        "is_length_outlier",
        null_as_false(
            is_suspect | F.col("name_has_space") | F.col("is_length_outlier")
        ).alias("needs_review"),
    )


def _bound_names(columns: Sequence[str]) -> list[str]:
    return [f"{column}_bound" for column in columns]


def _with_bounds(df: DataFrame, bounds: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the bounds from a single-row DataFrame to every row using a scalar subquery."""
    bound_names = _bound_names(columns)
    bounds_struct = bounds.select(F.struct(*map(as_column, bound_names))).scalar()
    bound_cols = {name: F.col("_bounds")[name] for name in bound_names}
    return (
        df.withColumn("_bounds", bounds_struct).withColumns(bound_cols).drop("_bounds")
    )


def _any_exceeds_bound(columns: Sequence[str]) -> Column:
    return any_true(F.length(as_column(c)) > as_column(f"{c}_bound") for c in columns)
