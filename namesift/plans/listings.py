"""Row-level listings for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import listings, scoring
from namesift.operators.features import name_features
from namesift.plans import sql
from namesift.sources.tables import load_table, read_table, table_path


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of `name_records`."""
    return load_table(spark, path=table_path(data_dir, "name_records"))


TABLE_SCAN_SQL = "SELECT * FROM name_records"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five people, ordered by ID."""
    return listings.preview(
        read_table(spark, data_dir, "people"), order_by=["person_id"]
    )


PREVIEW_SQL = "SELECT * FROM people ORDER BY person_id LIMIT 5"


def short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names that are one or two characters long."""
    short_names_df = listings.short_names(_features(spark, data_dir))
    return short_names_df.select("record_id", "name", "name_length")


SHORT_NAMES_SQL = f"""
SELECT record_id, name, name_length FROM {sql.ROWS_WITH_FEATURES} WHERE name_length IN (1, 2)"""


def long_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names longer than 50 characters, without truncation."""
    long_names_df = listings.long_names(_features(spark, data_dir))
    return long_names_df.select("record_id", "name", "name_length")


LONG_NAMES_SQL = f"""
SELECT record_id, name, name_length FROM {sql.ROWS_WITH_FEATURES} WHERE name_length > 50"""


def flag_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five sample names for each of eight flags."""
    return listings.flag_samples(_features(spark, data_dir))


FLAG_SAMPLES_SQL = f"WITH featured AS MATERIALIZED {sql.ROWS_WITH_FEATURES}" + " UNION ALL ".join(
    f"""(
    SELECT '{flag}' AS flag, name, CAST({occurrences} AS INT) AS occurrences
    FROM featured WHERE {condition}
    ORDER BY row_number() OVER (PARTITION BY name), md5(name) LIMIT 5)"""
    for flag, condition, occurrences in (
        ("chinese", "has_chinese", "NULL"),
        ("arabic", "has_arabic", "NULL"),
        ("periods", "period_count > 0", "period_count"),
        ("hyphens", "hyphen_count > 0", "hyphen_count"),
        ("apostrophes", "apostrophe_count > 0", "apostrophe_count"),
        ("digits", "has_digits", "NULL"),
        ("special", "has_special_chars", "NULL"),
        ("accents", "has_accents", "NULL"),
    )
)


def high_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the HIGH category, with their features and scores."""
    return scoring.high_priority_names(read_table(spark, data_dir, "name_records"))


HIGH_PRIORITY_SQL = f"SELECT * FROM {sql.SCORED_ROWS} WHERE anomaly_score >= 7"


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten rows with the highest anomaly scores."""
    return listings.top_anomalies(
        scoring.score_names(read_table(spark, data_dir, "name_records"))
    )


TOP_ANOMALIES_SQL = f"""
SELECT name, anomaly_score, anomaly_category FROM {sql.SCORED_ROWS}
WHERE anomaly_score > 0 ORDER BY anomaly_score DESC, name NULLS FIRST LIMIT 10"""


def top_anomalies_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring distinct names per source, for its owner to review."""
    return listings.top_anomalies_by_source(read_table(spark, data_dir, "name_records"))


TOP_ANOMALIES_BY_SOURCE_SQL = f"""
SELECT source_id,
    CAST(row_number() OVER (
        PARTITION BY source_id ORDER BY anomaly_score DESC, n DESC, name_trimmed) AS INT) AS place,
    name_trimmed, anomaly_score, n
FROM (
    SELECT source_id, name_trimmed, anomaly_score, count(*) AS n FROM {sql.SCORED_RECORDS}
    WHERE anomaly_score > 0 AND NOT is_empty GROUP BY ALL)
QUALIFY place <= 10"""


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_features(read_table(spark, data_dir, "name_records"))
