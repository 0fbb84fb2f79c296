"""Queries that compare names within an account or across all registered people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import accounts, registrations, spelling
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables


def best_name_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name with the lowest anomaly score for each account."""
    return accounts.best_name_per_person(read_table(spark, data_dir, "name_records"))


BEST_NAME_PER_PERSON_SQL = f"""
SELECT person_id, record_id, name, anomaly_score, count(*) OVER account AS n,
    count(DISTINCT nullif(name_trimmed, '')) OVER account AS distinct_names,
    max(anomaly_score) OVER account AS worst_score
FROM {sql.SCORED_RECORDS} WHERE person_id IS NOT NULL
WINDOW account AS (PARTITION BY person_id)
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY anomaly_score, received_at DESC, record_id DESC) = 1"""


def name_part_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly misattributed records, whose name does not contain the account's last name."""
    return accounts.name_part_mismatches(
        *read_tables(spark, data_dir, "name_records", "people")
    )


NAME_PART_MISMATCHES_SQL = f"""
SELECT DISTINCT record_id, person_id, name, last_name,
    contains({sql.lower_trimmed("name")}, {sql.lower_trimmed("first_name")}) AS has_first_name
FROM name_records JOIN people USING (person_id)
WHERE NOT contains({sql.lower_trimmed("name")}, {sql.lower_trimmed("last_name")})"""


def middle_initial_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each middle initial to a full middle name the person may also be registered under."""
    return accounts.middle_initial_expansions(read_table(spark, data_dir, "people"))


MIDDLE_INITIAL_EXPANSIONS_SQL = f"""
SELECT p.person_id, p.middle_name, count(c.person_id) AS candidates_n,
    count(DISTINCT c.middle_name) AS spellings_n,
    CASE WHEN count(DISTINCT c.middle_name) = 1 THEN min(c.middle_name) END AS expansion
FROM people AS p LEFT JOIN (
    SELECT * FROM people WHERE length(middle_name) >= 2 AND NOT contains(middle_name, '.')) AS c
    ON c.first_name = p.first_name AND c.last_name = p.last_name AND c.age = p.age
    AND substr(c.middle_name, 1, 1) = substr(p.middle_name, 1, 1)
WHERE {sql.is_initial("p.middle_name")} GROUP BY p.person_id, p.middle_name"""


def repeated_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations under a new id, with the likelihood of a chance match."""
    return registrations.repeated_registrations(read_table(spark, data_dir, "people"))


def swapped_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose first and last names were probably swapped."""
    return accounts.swapped_name_parts(read_table(spark, data_dir, "people"))


SWAPPED_NAME_PARTS_SQL = f"""
WITH keyed AS MATERIALIZED (
    SELECT *, {sql.lower_trimmed("first_name")} AS a, {sql.lower_trimmed("last_name")} AS b
    FROM people WHERE a IS NOT NULL AND b IS NOT NULL),
firsts AS (SELECT a AS word, count(*)::DOUBLE AS n FROM keyed GROUP BY a),
lasts AS (SELECT b AS word, count(*)::DOUBLE AS n FROM keyed GROUP BY b)
SELECT person_id, first_name, last_name,
    (coalesce(fb.n, 0) + 1) * (coalesce(la.n, 0) + 1) / (fa.n * lb.n) AS swap_ratio
FROM keyed JOIN firsts AS fa ON fa.word = a JOIN lasts AS lb ON lb.word = b
LEFT JOIN firsts AS fb ON fb.word = b LEFT JOIN lasts AS la ON la.word = a
WHERE swap_ratio >= 10"""


def spelling_variant_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each last name to its likely canonical spelling through a chain of single edits."""
    return spelling.spelling_variant_roots(read_table(spark, data_dir, "people"))
