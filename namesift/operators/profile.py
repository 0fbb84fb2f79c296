"""Data quality profiling for name columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import sum_columns, percent, uniform_hash
from namesift.functions.scores import category_counts
from namesift.operators.features import name_features
from namesift.operators.joins import with_source
from namesift.operators.rows import append_zero_count_row
from namesift.operators.scoring import score_features

# Each metric counts the rows in which its feature is true or greater than zero.
METRIC_FEATURES = {
    "null_count": "is_null",
    "empty_count": "is_empty",
    "chinese_count": "has_chinese",
    "arabic_count": "has_arabic",
    "cyrillic_count": "has_cyrillic",
    "with_periods": "period_count",
    "with_hyphens": "hyphen_count",
    "with_apostrophes": "apostrophe_count",
    "with_titles": "has_title",
    "with_digits": "has_digits",
    "with_special": "has_special_chars",
    "with_accents": "has_accents",
    "purely_alpha": "is_purely_alphabetic",
}
ALL_METRICS = tuple(METRIC_FEATURES)
MISSING_METRICS = ("null_count", "empty_count")
SCRIPT_METRICS = ("chinese_count", "arabic_count", "cyrillic_count")
PUNCTUATION_METRICS = (
    "with_periods",
    "with_hyphens",
    "with_apostrophes",
    "with_titles",
)
UNUSUAL_CHARACTER_METRICS = (
    "with_digits",
    "with_special",
    "with_accents",
    "purely_alpha",
)

# Bit i of a metric bitmask represents the i-th metric in alphabetical order.
PATTERN_BITS = tuple(sorted(ALL_METRICS))


def metric_condition(metric: str) -> Column:
    """Return a metric's predicate over the name features; rows where it is null are not counted."""
    return F.col(METRIC_FEATURES[metric]).cast("boolean")


def metric_counts(metrics: Sequence[str] = ALL_METRICS) -> list[Column]:
    """Build aggregates that compute `total_records` and every metric count in a single pass."""
    counts = (F.count_if(metric_condition(metric)).alias(metric) for metric in metrics)
    return [F.count("*").alias("total_records"), *counts]


def unpivot_metric_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot `metric_counts` to a row per metric: `by`, `metric`, `n`, `total_records`, `pct`."""
    metrics = [column for column in counts.columns if column in METRIC_FEATURES]
    unpivoted = counts.unpivot([*by, "total_records"], metrics, "metric", "n")
    pct = percent("n", "total_records").alias("pct")
    return unpivoted.select(*by, "metric", "n", "total_records", pct)


def length_summary() -> list[Column]:
    """Build `min_length`, `max_length` and `avg_length` aggregates over non-empty names."""
    length = F.when(~F.col("is_empty"), F.col("name_length"))
    return [
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.avg(length).alias("avg_length"),
    ]


def total_records(df: DataFrame) -> DataFrame:
    """Count all rows, including those with null or blank names."""
    return df.agg(F.count("*").alias("total_records"))


def quality_profile(
    features: DataFrame, metrics: Sequence[str] = ALL_METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's count and percentage, overall or per group. Metrics can overlap."""
    return unpivot_metric_counts(features.groupBy(*by).agg(*metric_counts(metrics)), by)


def name_length_stats(features: DataFrame) -> DataFrame:
    """Return one row with the minimum, maximum and mean length of non-empty names."""
    return features.agg(*length_summary())


def quality_profile_by_source(features: DataFrame, sources: DataFrame) -> DataFrame:
    """Profile each source and add the table-wide percentage as `overall_pct`."""
    counts = features.groupBy("source_id").agg(*metric_counts())
    # Roll up the per-source counts for the overall figures, so Spark scans the names only once.
    total = F.sum("total_records")
    overall_pcts = F.array(*(percent(F.sum(metric), total) for metric in ALL_METRICS))
    overall_pct_map = counts.agg(
        F.map_from_arrays(F.lit(list(ALL_METRICS)), overall_pcts)
    ).scalar()
    profile = unpivot_metric_counts(
        with_source(counts, sources, "source_code"), ["source_id", "source_code"]
    )
    return profile.withColumn("overall_pct", overall_pct_map[F.col("metric")])


def column_profiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile several name columns and union the results, labelled by `column_name`."""
    profiles = (
        quality_profile(name_features(df, column)).select(
            F.lit(column).alias("column_name"), "metric", "n", "pct"
        )
        for column in columns
    )
    return reduce(DataFrame.unionByName, profiles)


def column_overview(df: DataFrame, column: str) -> DataFrame:
    """Summarize a name column in one row: row count, missing values, mean length and severity."""
    _, _, avg_length = length_summary()
    return score_features(name_features(df, column)).agg(
        F.count("*").alias("total_records"),
        F.count_if("is_null").alias("null_n"),
        F.count_if("is_empty").alias("empty_n"),
        avg_length,
        *category_counts(),
    )


def sample_file_rows(
    df: DataFrame, root: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample each row of a table read from the Parquet path `root` with probability `fraction`.

    Rows are selected by a hash of their file's path relative to `root`, its size and the row index.
    Unlike `DataFrame.sample`, the result does not depend on file splits or the table's location.
    Duplicate rows are still sampled independently.
    """
    table_dir = quote(PurePosixPath(root).name, safe="=")
    relative_path = F.substring_index(
        F.concat("_metadata.file_path", F.lit("/")), f"/{table_dir}/", -1
    )
    row_key = (relative_path, "_metadata.file_size", "_metadata.row_index")
    return df.filter(uniform_hash(F.lit(seed), *row_key) < fraction)


def sampled_quality_profile(sample: DataFrame, column: str = "name") -> DataFrame:
    """Estimate a table's quality profile from a sample of its rows."""
    profile = quality_profile(name_features(sample, column))
    sample_size = F.col("total_records").alias("sample_n")
    hits = F.col("n").alias("hits")
    return profile.select("metric", sample_size, hits, "pct")


def metric_bitmask_counts(features: DataFrame) -> DataFrame:
    """Return the row count `n` per metric combination (bitmask `bits`); at most 2^13 rows."""
    bitmask = sum_columns(
        F.when(metric_condition(m), 1 << i).otherwise(0)
        for i, m in enumerate(PATTERN_BITS)
    )
    return features.groupBy(bitmask.alias("bits")).agg(F.count("*").alias("n"))


def flag_overlap(features: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for every pair of metrics."""
    metrics = F.lit(list(PATTERN_BITS))
    pairs = (
        append_zero_count_row(metric_bitmask_counts(features))
        .select("*", F.posexplode(metrics).alias("a", "metric_a"))
        .select("*", F.posexplode(metrics).alias("b", "metric_b"))
        .filter(F.col("a") < F.col("b"))
    )
    n = F.col("n")
    has_a = F.getbit("bits", "a")
    has_b = F.getbit("bits", "b")
    a_n = F.sum(n * has_a)
    b_n = F.sum(n * has_b)
    both_n = F.sum(n * has_a * has_b)
    lift = F.try_divide(both_n.cast("double") * F.sum(n), a_n.cast("double") * b_n)
    return pairs.groupBy("metric_a", "metric_b").agg(
        a_n.alias("a_n"), b_n.alias("b_n"), both_n.alias("both_n"), lift.alias("lift")
    )
