"""Queries for the quality features of each name record, combined or individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import features
from namesift.plans import sql
from namesift.sources.tables import read_table


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 15 name features: missing values, length, scripts, symbols and punctuation."""
    records = read_table(spark, data_dir, "name_records")
    return features.name_features(records.select("record_id", "name"))


NAME_FEATURES_SQL = f"""
SELECT * EXCLUDE (person_id, source_id, entered_at, received_at) FROM {sql.ROWS_WITH_FEATURES}"""


def name_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing ASCII whitespace from each name."""
    return name_features(spark, data_dir).select("record_id", "name", "name_trimmed")


def is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that are null."""
    return name_features(spark, data_dir).select("record_id", "name", "is_null")


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that are null, empty or blank."""
    return name_features(spark, data_dir).select("record_id", "name", "is_empty")


def name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed length of each name in code points."""
    return name_features(spark, data_dir).select("record_id", "name", "name_length")


def has_chinese(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain a Han character."""
    return name_features(spark, data_dir).select("record_id", "name", "has_chinese")


def has_arabic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain an Arabic character."""
    return name_features(spark, data_dir).select("record_id", "name", "has_arabic")


def has_cyrillic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain a Cyrillic character."""
    return name_features(spark, data_dir).select("record_id", "name", "has_cyrillic")


def has_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain a decimal digit in any script."""
    return name_features(spark, data_dir).select("record_id", "name", "has_digits")


def has_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain an ASCII symbol not used in genuine names."""
    return name_features(spark, data_dir).select(
        "record_id", "name", "has_special_chars"
    )


def period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the periods in each name."""
    return name_features(spark, data_dir).select("record_id", "name", "period_count")


def hyphen_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ASCII hyphens in each name."""
    return name_features(spark, data_dir).select("record_id", "name", "hyphen_count")


def apostrophe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the straight apostrophes in each name."""
    return name_features(spark, data_dir).select(
        "record_id", "name", "apostrophe_count"
    )


def has_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that start with a title such as "Dr."."""
    return name_features(spark, data_dir).select("record_id", "name", "has_title")


def has_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain a common accented letter."""
    return name_features(spark, data_dir).select("record_id", "name", "has_accents")


def is_purely_alphabetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names that contain only ASCII letters and spaces."""
    return name_features(spark, data_dir).select(
        "record_id", "name", "is_purely_alphabetic"
    )


NAME_TRIMMED_SQL = f"SELECT record_id, name, name_trimmed FROM {sql.ROWS_WITH_FEATURES}"
IS_NULL_SQL = f"SELECT record_id, name, is_null FROM {sql.ROWS_WITH_FEATURES}"
IS_EMPTY_SQL = f"SELECT record_id, name, is_empty FROM {sql.ROWS_WITH_FEATURES}"
NAME_LENGTH_SQL = f"SELECT record_id, name, name_length FROM {sql.ROWS_WITH_FEATURES}"
HAS_CHINESE_SQL = f"SELECT record_id, name, has_chinese FROM {sql.ROWS_WITH_FEATURES}"
HAS_ARABIC_SQL = f"SELECT record_id, name, has_arabic FROM {sql.ROWS_WITH_FEATURES}"
HAS_CYRILLIC_SQL = f"SELECT record_id, name, has_cyrillic FROM {sql.ROWS_WITH_FEATURES}"
HAS_DIGITS_SQL = f"SELECT record_id, name, has_digits FROM {sql.ROWS_WITH_FEATURES}"
HAS_SPECIAL_CHARS_SQL = (
    f"SELECT record_id, name, has_special_chars FROM {sql.ROWS_WITH_FEATURES}"
)
PERIOD_COUNT_SQL = f"SELECT record_id, name, period_count FROM {sql.ROWS_WITH_FEATURES}"
HYPHEN_COUNT_SQL = f"SELECT record_id, name, hyphen_count FROM {sql.ROWS_WITH_FEATURES}"
APOSTROPHE_COUNT_SQL = (
    f"SELECT record_id, name, apostrophe_count FROM {sql.ROWS_WITH_FEATURES}"
)
HAS_TITLE_SQL = f"SELECT record_id, name, has_title FROM {sql.ROWS_WITH_FEATURES}"
HAS_ACCENTS_SQL = f"SELECT record_id, name, has_accents FROM {sql.ROWS_WITH_FEATURES}"
IS_PURELY_ALPHABETIC_SQL = (
    f"SELECT record_id, name, is_purely_alphabetic FROM {sql.ROWS_WITH_FEATURES}"
)
