"""Anomaly scores and severity categories under the default and configured score profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import configured, scoring
from namesift.operators.features import name_features
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted anomaly score and severity category of each input name."""
    records = read_table(spark, data_dir, "name_records")
    return scoring.score_names(records.select("record_id", "name"))


ANOMALY_SCORES_SQL = f"""
SELECT record_id, name, anomaly_score, anomaly_category FROM {sql.SCORED_ROWS}"""


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score of each input name, without the category."""
    return anomaly_scores(spark, data_dir).drop("anomaly_category")


ANOMALY_SCORE_SQL = f"SELECT record_id, name, anomaly_score FROM {sql.SCORED_ROWS}"


def anomaly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity category of each input name, without the score."""
    return anomaly_scores(spark, data_dir).drop("anomaly_score")


ANOMALY_CATEGORY_SQL = (
    f"SELECT record_id, name, anomaly_category FROM {sql.SCORED_ROWS}"
)


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names in each severity category."""
    return scoring.anomaly_distribution(anomaly_scores(spark, data_dir))


ANOMALY_DISTRIBUTION_SQL = f"""
SELECT anomaly_category, count(*) AS n FROM {sql.SCORED_ROWS} GROUP BY 1 ORDER BY 1"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up severity by market and channel, with market subtotals and a grand total."""
    return scoring.category_rollup(
        *read_tables(spark, data_dir, "name_records", "name_sources")
    )


CATEGORY_ROLLUP_SQL = f"""
SELECT CASE grouping(market, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'market' ELSE 'all' END
        AS grain,
    market, channel, count(*) AS n, {sql.CATEGORY_COUNTS}, avg(anomaly_score) AS avg_score,
    count(DISTINCT nullif(name_trimmed, '')) AS distinct_names
FROM {sql.SCORED_ROWS} LEFT JOIN name_sources USING (source_id)
GROUP BY ROLLUP (market, channel) HAVING count(*) > 0"""


def rule_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each scoring rule fires, fires alone, and determines the category."""
    return scoring.rule_contributions(read_table(spark, data_dir, "name_records"))


RULE_CONTRIBUTIONS_SQL = f"WITH scored AS MATERIALIZED {sql.SCORED_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS fired_n, count(*) * {weight} AS points,
        count(*) FILTER (anomaly_score = {weight}) AS alone_n,
        count(*) FILTER (anomaly_category <> {sql.category(f"anomaly_score - {weight}")})
            AS decisive_n
    FROM scored WHERE {condition}"""
    for rule, condition, weight in (
        ("missing", "is_empty", 10),
        ("non_latin", "has_chinese OR has_arabic OR has_cyrillic", 3),
        ("digits", "has_digits", 2),
        ("special", "has_special_chars", 4),
        ("periods", "period_count > 1", 2),
        ("too_short", "name_length < 2", 3),
        ("too_long", "name_length > 50", 2),
    )
)


def configured_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each name with the weights and thresholds configured for its source."""
    tables = read_tables(
        spark, data_dir, "name_records", "name_sources", "score_profiles"
    )
    scored = configured.configured_scores(*tables)
    return scored.select("record_id", "profile_id", "anomaly_score", "anomaly_category")


_PROFILE_SCORE_SQL = """CAST(
    missing_weight * is_empty::INT
    + non_latin_weight * (has_chinese OR has_arabic OR has_cyrillic)::INT
    + digits_weight * has_digits::INT + special_weight * has_special_chars::INT
    + periods_weight * (period_count > max_periods)::INT
    + coalesce(too_short_weight * (name_length < min_length)::INT, 0)
    + coalesce(too_long_weight * (name_length > max_length)::INT, 0) AS INT)"""
_PROFILE_CATEGORY_SQL = sql.category(
    _PROFILE_SCORE_SQL, ("high_from", "medium_from", "low_from")
)
CONFIGURED_SCORES_SQL = f"""
SELECT record_id, p.profile_id,
    if(p.profile_id IS NULL, r.anomaly_score, {_PROFILE_SCORE_SQL}) AS anomaly_score,
    if(p.profile_id IS NULL, r.anomaly_category, {_PROFILE_CATEGORY_SQL}) AS anomaly_category
FROM {sql.SCORED_ROWS} AS r
LEFT JOIN name_sources AS s USING (source_id)
LEFT JOIN score_profiles AS p ON p.profile_id = s.profile_id"""


def profile_category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the category transitions each score profile would cause if applied to all names."""
    records, profiles = read_tables(spark, data_dir, "name_records", "score_profiles")
    return configured.profile_category_shifts(name_features(records), profiles)


PROFILE_CATEGORY_SHIFTS_SQL = f"""
SELECT profile_id, profile_name, anomaly_category AS default_category,
    {_PROFILE_CATEGORY_SQL} AS profile_category, count(*) AS n
FROM (
    SELECT *, unnest((SELECT list(p) FROM score_profiles AS p), recursive := true)
    FROM {sql.SCORED_ROWS})
GROUP BY ALL"""
