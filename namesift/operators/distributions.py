"""Distributions of name lengths: histogram, density curve and quantiles.

All distributions are computed from row counts per length. The size of that table per group is
bounded by the maximum name length, regardless of the number of names, so downstream window
partitions stay small and the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column
from namesift.functions.moments import moments, stddev
from namesift.validation import require_string_columns

# Densities below this are rounding noise in a kernel's tail and are reported as 0.
NEGLIGIBLE_DENSITY = 1e-9

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def length_counts(
    df: DataFrame, length: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` for each non-null `length` within each group."""
    lengths = df.select(*by, as_column(length).alias("length")).filter(
        F.col("length").isNotNull()
    )
    return lengths.groupBy(*by, "length").agg(F.count("*").alias("n"))


def value_length_counts(df: DataFrame, column: str) -> DataFrame:
    """Compute `length_counts` for the raw values of a string column."""
    require_string_columns(df, column)
    return length_counts(df, F.length(as_column(column)))


def length_histogram(counts: DataFrame) -> DataFrame:
    """Zero-fill the missing bins of `length_counts` between the minimum and maximum length."""
    length_range = F.explode(F.sequence(F.min("length"), F.max("length"))).alias(
        "length"
    )
    empty_bins = (
        counts.filter(F.col("n") > 0).select(length_range).withColumn("n", F.lit(0))
    )
    bins = counts.unionByName(empty_bins).groupBy("length").agg(F.sum("n").alias("n"))
    return _sort_chart_data(bins, "length")


def length_density(
    counts: DataFrame, points: int = 200, bandwidth: float | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of `length_counts`, scaled to the histogram.

    The bandwidth defaults to Scott's rule. The result is empty if there are fewer than two distinct
    lengths.
    """
    if points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError(
            "a density curve needs at least two points and a positive bandwidth"
        )
    sums = moments("length", weight="n")
    kernel_width = (
        stddev(sums) * F.pow(sums["n"], -0.2)
        if bandwidth is None
        else F.lit(float(bandwidth))
    )
    extent = F.struct(
        F.min("length").alias("low"),
        F.max("length").alias("high"),
        kernel_width.alias("h"),
    )
    kernels = counts.withColumn("extent", counts.agg(extent).scalar()).select(
        "*", "extent.*"
    )

    low = F.col("low")
    high = F.col("high")
    h = F.col("h")
    grid = (
        kernels.filter(high > low)
        .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn(
            "x", low + (high - low).cast("double") * F.col("grid_index") / (points - 1)
        )
    )
    distance = (F.col("x") - F.col("length")) / h
    density = F.sum(
        F.col("n") * F.exp(distance * distance * -0.5) / (h * math.sqrt(math.tau))
    )
    smoothed = F.when(density >= NEGLIGIBLE_DENSITY, density).otherwise(0.0)
    return _sort_chart_data(
        grid.groupBy("grid_index", "x").agg(smoothed.alias("smoothed_count")), "x"
    )


def _sort_chart_data(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort in a single partition to preserve order on write. This is safe because the size of chart
    data does not depend on the input row count."""
    return df.coalesce(1).sortWithinPartitions(sort_col)


def length_percentiles(
    counts: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Return the nearest-rank `name_length` for each group and `percentile`."""
    exploded = _with_cumulative_counts(counts, by).withColumn(
        "percentile", F.explode(F.lit(list(percentiles)))
    )
    return exploded.groupBy(*by, "percentile").agg(
        F.sum("n").alias("n"), _percentile(F.col("percentile")).alias("name_length")
    )


def length_fences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's quartiles, 99th percentile and row counts outside Tukey's fences."""
    group_window = Window.partitionBy(*by)
    quantiles = {
        f"p{p}": _percentile(F.lit(p)).over(group_window) for p in (25, 50, 75, 99)
    }
    margin = (F.col("p75") - F.col("p25")) * IQR_MULTIPLIER
    length, n = F.col("length"), F.col("n")
    return (
        _with_cumulative_counts(counts, by)
        .withColumns(quantiles)
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            *(F.min(name).alias(name) for name in quantiles),
            F.sum(F.when(length < F.col("p25") - margin, n).otherwise(0)).alias(
                "short_n"
            ),
            F.sum(F.when(length > F.col("p75") + margin, n).otherwise(0)).alias(
                "long_n"
            ),
        )
    )


def script_length_fences(features: DataFrame) -> DataFrame:
    """Compute `length_fences` per script, since Han names are much shorter than Latin ones."""
    script = (
        F.when(F.col("has_chinese"), "chinese")
        .when(F.col("has_arabic"), "arabic")
        .when(F.col("has_cyrillic"), "cyrillic")
        .otherwise("other")
    )
    non_empty = features.filter(~F.col("is_empty")).withColumn("script", script)
    return length_fences(
        length_counts(non_empty, "name_length", ["script"]), ["script"]
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    row_count = F.sum("n")
    return counts.withColumns(
        {
            "covered": row_count.over(group_window.orderBy("length")),
            "group_n": row_count.over(group_window),
        }
    )


def _percentile(percentage: Column) -> Column:
    meets_threshold = F.col("covered") * 100 >= F.col("group_n") * percentage
    return F.min(F.when(meets_threshold, F.col("length")))
