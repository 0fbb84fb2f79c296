"""Review worklists and samples, and score evaluation against reviews and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import backlog, corrections, reviews
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unreviewed suspect names, with the number of records each review would resolve."""
    return reviews.review_worklist(
        *read_tables(spark, data_dir, "name_records", "name_reviews")
    )


REVIEW_WORKLIST_SQL = f"""
SELECT *, row_number() OVER worst_first AS place,
    CAST(sum(n) OVER worst_first AS BIGINT) AS cumulative_n
FROM (
    SELECT name_trimmed, anomaly_score, count(*) AS n, count(DISTINCT source_id) AS sources_n
    FROM {sql.SCORED_RECORDS} WHERE anomaly_score >= 4 AND NOT is_empty
    GROUP BY name_trimmed, anomaly_score
    HAVING NOT bool_or(record_id IN (
        SELECT record_id FROM name_reviews WHERE verdict IN ('valid', 'invalid'))))
WINDOW worst_first AS (ORDER BY anomaly_score DESC, n DESC, name_trimmed)"""


def category_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified random sample of 100 records per category, with sampling weights."""
    return reviews.category_review_sample(read_table(spark, data_dir, "name_records"))


def score_threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against reviewer verdicts at each anomaly score threshold."""
    tables = read_tables(spark, data_dir, "name_records", "name_reviews")
    return reviews.score_threshold_accuracy(*tables)


SCORE_THRESHOLD_ACCURACY_SQL = f"""
WITH labelled AS MATERIALIZED {sql.LABELLED_RECORDS},
flagged AS (
    SELECT CAST(threshold AS INT) AS threshold, count(*) FILTER (is_invalid) AS true_pos,
        count(*) FILTER (NOT is_invalid) AS false_pos
    FROM range(1, 14) AS t (threshold) LEFT JOIN labelled ON anomaly_score >= threshold GROUP BY 1)
SELECT *, (SELECT count(*) FROM labelled WHERE is_invalid) - true_pos AS false_neg,
    (SELECT count(*) FROM labelled WHERE NOT is_invalid) - false_pos AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS flag_precision,
    true_pos / nullif((SELECT count(*) FROM labelled WHERE is_invalid), 0) AS flag_recall
FROM flagged"""


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the severity category transitions caused by staff corrections."""
    tables = read_tables(spark, data_dir, "name_records", "name_corrections")
    return corrections.correction_outcomes(*tables)


_NEW_SCORES_SQL = sql.with_scores(
    f"(SELECT *, new_name AS name FROM {sql.LATEST_VALID_CORRECTIONS})"
)
CORRECTION_OUTCOMES_SQL = f"""
SELECT coalesce(o.anomaly_category, 'ABSENT') AS old_category,
    if(change_kind = 'erase', 'ABSENT', c.anomaly_category) AS new_category, count(*) AS n,
    CAST(sum(c.anomaly_score - o.anomaly_score) FILTER (change_kind = 'set') AS BIGINT)
        AS score_change
FROM {_NEW_SCORES_SQL} AS c LEFT JOIN {sql.SCORED_RECORDS} AS o USING (record_id)
GROUP BY 1, 2"""


def high_priority_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of open HIGH records and the average time to resolution."""
    tables = read_tables(spark, data_dir, "name_records", "name_corrections")
    return backlog.high_priority_backlog(*tables)


_NAMES_BY_DAY = f"""(
    WITH arrivals AS (
        SELECT DISTINCT record_id, name, {sql.utc_day("received_at")} AS arrival FROM name_records),
    valid AS (
        SELECT *, {sql.utc_day("corrected_at")} AS made FROM name_corrections
        WHERE change_kind IN ('set', 'erase')),
    days AS (
        SELECT record_id, name, arrival AS backlog_day FROM arrivals
        UNION SELECT record_id, name, made FROM arrivals JOIN valid USING (record_id)
        WHERE made > arrival)
    SELECT d.record_id, backlog_day, coalesce(change_kind = 'erase', false) AS erased,
        if(change_kind IS NULL, d.name, new_name) AS name
    FROM days AS d LEFT JOIN valid AS v ON v.record_id = d.record_id AND made <= backlog_day
    QUALIFY row_number() OVER (
        PARTITION BY d.record_id, backlog_day
        ORDER BY corrected_at DESC, correction_id DESC) = 1)"""

HIGH_PRIORITY_BACKLOG_SQL = f"""
WITH states AS (
    SELECT *, anomaly_score >= 7 AND NOT erased AS is_open FROM {sql.with_scores(_NAMES_BY_DAY)}),
changes AS (
    SELECT * FROM states
    QUALIFY is_open <> lag(is_open, 1, false) OVER (PARTITION BY record_id ORDER BY backlog_day)),
days AS (
    SELECT backlog_day, count(*) FILTER (is_open) AS opened_n,
        count(*) FILTER (NOT is_open AND NOT erased) AS fixed_n,
        count(*) FILTER (erased) AS erased_n, avg(waited) FILTER (NOT is_open) AS avg_days_open
    FROM (SELECT *, backlog_day - lag(backlog_day) OVER (
        PARTITION BY record_id ORDER BY backlog_day) AS waited FROM changes)
    GROUP BY backlog_day)
SELECT backlog_day, opened_n, fixed_n, erased_n,
    CAST(sum(opened_n - fixed_n - erased_n) OVER (ORDER BY backlog_day) AS BIGINT) AS open_n,
    avg_days_open
FROM days"""
