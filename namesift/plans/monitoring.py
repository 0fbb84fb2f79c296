"""Data quality monitoring by source and over time, to detect upstream issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import sketches, source_defects, trends
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day percentage of suspect names by entry date."""
    return trends.daily_quality_trend(read_table(spark, data_dir, "name_records"))


DAILY_QUALITY_TREND_SQL = f"""
SELECT *, suspect_n * 100.0::DOUBLE / n AS suspect_pct,
    sum(suspect_n) OVER week * 100.0::DOUBLE / sum(n) OVER week AS suspect_pct_7d
FROM (
    SELECT {sql.utc_day("entered_at")} AS entered_day, count(*) AS n,
        count(*) FILTER (anomaly_score >= 4) AS suspect_n
    FROM {sql.SCORED_RECORDS} WHERE entered_at IS NOT NULL GROUP BY 1)
WINDOW week AS (ORDER BY entered_day RANGE INTERVAL 6 DAYS PRECEDING)"""


def source_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a source's suspect name rate spikes above its rolling baseline."""
    return trends.source_quality_alerts(read_table(spark, data_dir, "name_records"))


SOURCE_QUALITY_ALERTS_SQL = f"""
WITH daily AS (
    SELECT source_id, {sql.utc_day("received_at")} AS received_day, count(*) AS n,
        count(*) FILTER (anomaly_score >= 4) * 100.0::DOUBLE / count(*) AS suspect_pct
    FROM {sql.SCORED_RECORDS} GROUP BY 1, 2)
SELECT d.*, CAST(count(*) AS INT) AS history_days,
    avg(h.suspect_pct) + 2 * stddev_samp(h.suspect_pct) AS bound
FROM daily AS d JOIN daily AS h
    ON h.source_id = d.source_id AND d.received_day - h.received_day BETWEEN 1 AND 28
GROUP BY ALL HAVING history_days >= 7 AND d.suspect_pct > bound + 0.0001"""


def length_drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each source's name length distribution."""
    return trends.length_drift_by_source(read_table(spark, data_dir, "name_records"))


LENGTH_DRIFT_BY_SOURCE_SQL = f"""
WITH months AS (
    SELECT source_id, date_trunc('month', {sql.utc_day("received_at")})::DATE AS month_start,
        list(name_length) AS lengths
    FROM {sql.SCORED_RECORDS} WHERE name IS NOT NULL GROUP BY 1, 2),
steps AS (
    SELECT m.*, p.lengths AS previous, unnest(list_distinct(m.lengths || p.lengths)) AS step
    FROM months AS m JOIN months AS p
        ON p.source_id = m.source_id AND p.month_start + INTERVAL 1 MONTH = m.month_start)
SELECT source_id, month_start, len(lengths) AS n, len(previous) AS previous_n,
    max(abs(len(list_filter(lengths, lambda l: l <= step)) / len(lengths)
        - len(list_filter(previous, lambda l: l <= step)) / len(previous))) AS distance
FROM steps GROUP BY ALL"""


def truncated_name_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's rate of names at its field length limit, which suggests truncation."""
    tables = read_tables(spark, data_dir, "name_records", "name_sources")
    return source_defects.truncated_name_rates(*tables)


TRUNCATED_NAME_RATES_SQL = f"""
SELECT source_id, max_name_length, count(name) AS n,
    count(*) FILTER (length(name) = max_name_length) AS at_limit_n,
    count(*) FILTER (length(name) > max_name_length) AS over_limit_n,
    count(*) FILTER (length(name) = max_name_length AND anomaly_score = 0) AS unflagged_n,
    at_limit_n * 100.0::DOUBLE / nullif(n, 0) AS at_limit_pct
FROM name_sources LEFT JOIN {sql.SCORED_RECORDS} USING (source_id)
WHERE max_name_length IS NOT NULL GROUP BY source_id, max_name_length"""


def garbled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names a source decoded with the wrong encoding, and repair them where possible."""
    return source_defects.garbled_names(read_table(spark, data_dir, "name_records"))


def placeholder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values frequent enough within a source to be likely form defaults or placeholders."""
    return source_defects.placeholder_names(read_table(spark, data_dir, "name_records"))


PLACEHOLDER_NAMES_SQL = f"""
SELECT source_id, name_key, count(*) AS n, count(DISTINCT person_id) AS accounts_n,
    count(*) * 100.0::DOUBLE / total AS pct
FROM (
    SELECT *, {sql.lower_trimmed("name")} AS name_key,
        count(*) OVER (PARTITION BY source_id) AS total
    FROM (SELECT DISTINCT * FROM name_records))
WHERE name_key IS NOT NULL GROUP BY source_id, name_key, total
HAVING count(*) >= 5 AND count(*) * 100 >= total"""


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct names."""
    return sketches.approx_distinct_names(read_table(spark, data_dir, "name_records"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that occur in at least 0.1% of rows, with estimated counts and their scores."""
    return sketches.approx_frequent_names(read_table(spark, data_dir, "name_records"))
