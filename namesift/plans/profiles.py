"""Data quality profiles with counts and percentages for each metric."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from namesift.functions.parts import NAME_PARTS
from namesift.operators import profile
from namesift.operators.features import name_features
from namesift.plans import sql
from namesift.sources.tables import read_table, table_path


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in `name_records`."""
    return profile.total_records(read_table(spark, data_dir, "name_records"))


TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM name_records"


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages for all 13 quality metrics in a single scan."""
    return profile.quality_profile(_features(spark, data_dir))


QUALITY_PROFILE_SQL = f"SELECT * FROM {sql.quality_profile_sql(sql.ROWS_WITH_FEATURES)}"
_SECTION_SQL = f"SELECT metric, n, pct FROM ({QUALITY_PROFILE_SQL}) WHERE metric IN"


def null_empty_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for null and empty names. The empty count includes nulls."""
    return _profile_for_metrics(spark, data_dir, profile.MISSING_METRICS)


NULL_EMPTY_STATS_SQL = f"{_SECTION_SQL} ('null_count', 'empty_count')"


def script_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for Han, Arabic and Cyrillic names."""
    return _profile_for_metrics(spark, data_dir, profile.SCRIPT_METRICS)


SCRIPT_STATS_SQL = f"{_SECTION_SQL} ('chinese_count', 'arabic_count', 'cyrillic_count')"


def punctuation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for periods, hyphens, apostrophes and titles."""
    return _profile_for_metrics(spark, data_dir, profile.PUNCTUATION_METRICS)


PUNCTUATION_STATS_SQL = f"{_SECTION_SQL} ('with_periods', 'with_hyphens', 'with_apostrophes', 'with_titles')"


def unusual_char_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for digits, special characters, accents and purely alphabetic names."""
    return _profile_for_metrics(spark, data_dir, profile.UNUSUAL_CHARACTER_METRICS)


UNUSUAL_CHAR_STATS_SQL = (
    f"{_SECTION_SQL} ('with_digits', 'with_special', 'with_accents', 'purely_alpha')"
)


def quality_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's 13 metrics with the overall rates, to identify anomalous sources."""
    sources = read_table(spark, data_dir, "name_sources")
    return profile.quality_profile_by_source(_features(spark, data_dir), sources)


QUALITY_PROFILE_BY_SOURCE_SQL = f"""
SELECT source_id, source_code, metric, own.n, own.total_records, own.pct, whole.pct AS overall_pct
FROM {sql.quality_profile_sql(sql.ROWS_WITH_FEATURES, "source_id")} AS own
JOIN ({QUALITY_PROFILE_SQL}) AS whole USING (metric)
LEFT JOIN name_sources USING (source_id)"""


def part_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 metrics for each of the first, middle and last name columns."""
    return profile.column_profiles(read_table(spark, data_dir, "people"), NAME_PARTS)


PART_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, metric, n, pct FROM "
    + sql.quality_profile_sql(
        sql.with_features(f"(SELECT {column} AS name FROM people)")
    )
    for column in NAME_PARTS
)


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of quality flags."""
    return profile.flag_overlap(_features(spark, data_dir))


_PAIR_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) FILTER ({in_a}) AS a_n,
    count(*) FILTER ({in_b}) AS b_n, count(*) FILTER ({in_a} AND {in_b}) AS both_n FROM featured"""
    for (a, in_a), (b, in_b) in combinations(sorted(sql.METRIC_CONDITIONS.items()), 2)
)
FLAG_OVERLAP_SQL = f"""
WITH featured AS MATERIALIZED {sql.ROWS_WITH_FEATURES}
SELECT *, both_n::DOUBLE * (SELECT count(*) FROM featured) / nullif(a_n::DOUBLE * b_n, 0) AS lift
FROM ({_PAIR_COUNTS_SQL})"""


def sampled_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 13 metrics from a reproducible 10% random sample of the rows."""
    records = read_table(spark, data_dir, "name_records")
    sample = profile.sample_file_rows(
        records, table_path(data_dir, "name_records"), 0.1
    )
    return profile.sampled_quality_profile(sample)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_features(read_table(spark, data_dir, "name_records"))


def _profile_for_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str]
) -> DataFrame:
    return profile.quality_profile(_features(spark, data_dir), metrics).drop(
        "total_records"
    )
