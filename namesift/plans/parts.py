"""Features and patterns of the first, middle and last name columns in the `people` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.functions.parts import NAME_PARTS
from namesift.jobs.parts_audit import PREVIEW_COLUMNS
from namesift.operators import outliers, parts
from namesift.operators.listings import preview
from namesift.plans import sql
from namesift.sources.tables import read_table


def part_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with name lengths and flags for embedded spaces and a middle initial."""
    return parts.part_features(read_table(spark, data_dir, "people"))


PART_FEATURES_SQL = f"""
SELECT *, {sql.HAS_SPACE} AS name_has_space,
    CAST(length(first_name) AS INT) AS first_name_length,
    CAST(length(middle_name) AS INT) AS middle_name_length,
    CAST(length(last_name) AS INT) AS last_name_length,
    {sql.is_initial("middle_name")} AS is_middle_initial
FROM people"""


def part_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last name lengths for each person."""
    length_columns = (f"{part}_length" for part in NAME_PARTS)
    return part_features(spark, data_dir).select("person_id", *length_columns)


PART_LENGTHS_SQL = f"""
SELECT person_id, first_name_length, middle_name_length, last_name_length
FROM ({PART_FEATURES_SQL})"""


def name_has_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each person has a space in any name column."""
    return part_features(spark, data_dir).select("person_id", "name_has_space")


NAME_HAS_SPACE_SQL = f"SELECT person_id, name_has_space FROM ({PART_FEATURES_SQL})"


def is_middle_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each person's middle name is an initial."""
    return part_features(spark, data_dir).select(
        "person_id", "middle_name", "is_middle_initial"
    )


IS_MIDDLE_INITIAL_SQL = f"""
SELECT person_id, middle_name, is_middle_initial FROM ({PART_FEATURES_SQL})"""


def part_feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten people, ordered by ID, with their main features."""
    columns = ["person_id", *PREVIEW_COLUMNS]
    return preview(
        part_features(spark, data_dir), columns, n=10, order_by=["person_id"]
    )


PART_FEATURE_PREVIEW_SQL = f"""
SELECT person_id, first_name, middle_name, last_name, first_name_length, name_has_space,
    is_middle_initial
FROM ({PART_FEATURES_SQL}) ORDER BY person_id LIMIT 10"""


def names_with_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with a space in a name column, often a sign of a value in the wrong column."""
    return parts.names_with_spaces(read_table(spark, data_dir, "people"))


NAMES_WITH_SPACES_SQL = f"""
SELECT first_name, middle_name, last_name FROM people WHERE {sql.HAS_SPACE}"""


def middle_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people with a middle initial, a full middle name, or no middle name."""
    return parts.middle_name_patterns(read_table(spark, data_dir, "people"))


MIDDLE_NAME_PATTERNS_SQL = f"""
SELECT unnest(['Middle Initial', 'Full Middle Name', 'Missing Middle Name']) AS pattern,
    unnest([initial_n, full_n, missing_n]) AS n
FROM (SELECT {sql.MIDDLE_COUNTS} FROM people)"""


def middle_patterns_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate middle name patterns by ten-year age bucket."""
    return parts.middle_patterns_by_age(read_table(spark, data_dir, "people"))


MIDDLE_PATTERNS_BY_AGE_SQL = f"""
SELECT *, initial_n * 100.0::DOUBLE / n AS initial_pct FROM (
    SELECT CASE WHEN age BETWEEN 0 AND 119 THEN CAST(age // 10 * 10 AS INT) END AS age_decade,
        count(*) AS n, {sql.MIDDLE_COUNTS}
    FROM people GROUP BY 1)"""


def person_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's full name, and check the name parts for spaces and length outliers."""
    return outliers.person_audit(read_table(spark, data_dir, "people"))


_ASSEMBLED_SQL = f"""(
    SELECT person_id, {sql.HAS_SPACE} AS name_has_space,
        nullif(array_to_string(list_filter(
            [{", ".join(map(sql.trimmed, NAME_PARTS))}], lambda p: p <> ''), ' '), '') AS name,
        coalesce(
            length(first_name) > (SELECT {sql.length_bound("first_name")} FROM people)
            OR length(last_name) > (SELECT {sql.length_bound("last_name")} FROM people),
            false) AS is_length_outlier
    FROM people)"""
PERSON_AUDIT_SQL = f"""
SELECT person_id, name AS full_name, anomaly_score, anomaly_category, name_has_space,
    is_length_outlier,
    coalesce(anomaly_score >= 4 OR name_has_space OR is_length_outlier, false) AS needs_review
FROM {sql.with_scores(_ASSEMBLED_SQL)}"""
