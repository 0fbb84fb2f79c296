"""The batch jobs, run from start to end into a fresh folder under `spark.checkpoint.dir`.

Each returns what it reads back from there. To keep output in a place of your own, or to continue
an earlier run, call the job in `namesift.jobs` or use the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.functions.scores import ScoreProfile
from namesift.jobs import consolidation, gate, ingest, purge, report
from namesift.jobs.comparison import AuditTarget, compare_name_columns
from namesift.jobs.incremental import MonthlyAnalysis
from namesift.jobs.merge import ScoredNamesTable
from namesift.jobs.name_audit import audit_names
from namesift.jobs.parts_audit import audit_name_parts
from namesift.operators.configured import category_changes
from namesift.operators.features import name_features
from namesift.operators.scoring import high_priority_names, score_features
from namesift.plans import lengths, listings, parts, profiles, scores, sql
from namesift.sources import exports
from namesift.sources.tables import load_table, read_table, table_path
from namesift.workspace import unique_run_folder

# The name columns that `multi_table_name_audit` compares, by table.
COMPARED_COLUMNS = {
    "name_records": ("name",),
    "people": ("first_name", "last_name"),
    "customer": ("c_name",),
    "supplier": ("s_name",),
}


def name_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit of free-form names, write both exports, and return the report."""
    path = table_path(data_dir, "name_records")
    return audit_names(
        spark, path=path, output=unique_run_folder(spark, "name-audit")
    ).report


NAME_ANOMALY_JOB_SQL = f"""
WITH categories AS ({scores.ANOMALY_DISTRIBUTION_SQL})
SELECT metric, n::DOUBLE AS value, pct FROM ({profiles.QUALITY_PROFILE_SQL})
UNION ALL SELECT unnest(['total_records', 'analysis_rows']), count(*), NULL FROM name_records
UNION ALL SELECT unnest(['min_length', 'max_length', 'avg_length']),
    unnest([min_length, max_length, avg_length]), NULL FROM ({lengths.NAME_LENGTH_STATS_SQL})
UNION ALL SELECT anomaly_category, n, NULL FROM categories
UNION ALL SELECT 'high_priority_rows', coalesce(max(n), 0), NULL
    FROM categories WHERE anomaly_category = 'HIGH'"""


def name_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three name columns in `people`, write the results, and return the report."""
    path = table_path(data_dir, "people")
    return audit_name_parts(
        spark, path=path, output=unique_run_folder(spark, "parts-audit")
    ).report


NAME_PARTS_JOB_SQL = f"""
WITH counts AS (
    SELECT {sql.MIDDLE_COUNTS}, count(*) FILTER {sql.HAS_SPACE} AS spaces FROM people)
SELECT * FROM ({lengths.OUTLIER_BOUNDS_SQL})
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'outlier_pairs', count(*) FROM ({lengths.LENGTH_OUTLIERS_SQL})
UNION ALL SELECT unnest(['space_rows', 'middle_initial', 'middle_full', 'middle_missing']),
    unnest([spaces, initial_n, full_n, missing_n]) FROM counts"""


def export_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every record with its 15 features, and return the exported rows."""
    return exports.export_analysis(
        _features(spark, data_dir), unique_run_folder(spark, "analysis")
    )


EXPORT_ANALYSIS_SQL = f"SELECT * FROM {sql.ROWS_WITH_FEATURES}"


def export_high_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the HIGH records with their features and scores, and return the exported rows."""
    high_df = high_priority_names(
        load_table(spark, path=table_path(data_dir, "name_records"))
    )
    return exports.export_high_priority(
        high_df, unique_run_folder(spark, "high-priority")
    )


EXPORT_HIGH_PRIORITY_SQL = f"SELECT * FROM {sql.SCORED_ROWS} WHERE anomaly_score >= 7"


def rescore_saved_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a saved analysis without the non-Latin script penalty and return category changes."""
    output_dir = unique_run_folder(spark, "analysis")
    exports.export_analysis(_features(spark, data_dir), output_dir)
    analysis = exports.load_analysis(spark, output_dir)
    return category_changes(analysis, ScoreProfile(non_latin_weight=0)).select(
        "record_id", "name", "old_score", "old_category", "new_score", "new_category"
    )


RESCORE_SAVED_ANALYSIS_SQL = f"""
SELECT record_id, name, anomaly_score AS old_score, anomaly_category AS old_category,
    anomaly_score - 3 AS new_score, {sql.category("anomaly_score - 3")} AS new_category
FROM {sql.SCORED_ROWS}
WHERE (has_chinese OR has_arabic OR has_cyrillic) AND new_category <> old_category"""


def multi_table_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same audit on the name columns of four tables and compare the results."""
    targets = [
        AuditTarget(table, columns, table_path(data_dir, table))
        for table, columns in COMPARED_COLUMNS.items()
    ]
    return compare_name_columns(spark, targets)


MULTI_TABLE_NAME_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_records,
        count(*) FILTER (is_null) AS null_n, count(*) FILTER (is_empty) AS empty_n,
        avg(name_length) FILTER (NOT is_empty) AS avg_length, {sql.CATEGORY_COUNTS}
    FROM {sql.with_scores(f"(SELECT {column} AS name FROM {table})")}"""
    for table, columns in COMPARED_COLUMNS.items()
    for column in columns
)


def ingest_person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines, quarantine invalid ones, and return the status of each line."""
    lines = read_table(spark, data_dir, "person_lines")
    return ingest.ingest_person_lines(lines, unique_run_folder(spark, "ingest")).lines


_FIELD = '("(?:[^"]|"")*"|[^",]*)'
INGEST_PERSON_LINES_SQL = rf"""
WITH cut AS (
    SELECT line_id, regexp_replace(line_text, '\r$', '') AS line,
        '^{",".join([_FIELD] * 4)}$' AS pattern,
        list_transform([regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2),
                regexp_extract(line, pattern, 3), regexp_extract(line, pattern, 4)],
            lambda f: nullif(replace(
                regexp_replace(f, '(?s)^"(.*)"$', '\1'), '""', '"'), '')) AS fields
    FROM person_lines),
judged AS (
    SELECT line_id,
        CASE WHEN coalesce(line, '') IN ('', 'FirstName,MiddleName,LastName,Age') THEN 'skipped'
            WHEN NOT regexp_matches(line, pattern) THEN 'malformed'
            WHEN NOT regexp_full_match(fields[4], '-?[0-9]{{1,18}}') THEN 'bad_age'
            ELSE 'loaded' END AS status,
        CASE WHEN status = 'loaded' THEN fields END AS loaded
    FROM cut)
SELECT line_id, status, loaded[1] AS first_name, loaded[2] AS middle_name, loaded[3] AS last_name,
    CAST(loaded[4] AS BIGINT) AS age, {sql.HAS_SPACE} AS name_has_space,
    {sql.is_initial("middle_name")} AS is_middle_initial
FROM judged"""


def incremental_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load records by month into a stored analysis, and return its daily totals."""
    analysis = MonthlyAnalysis(spark, unique_run_folder(spark, "monthly-analysis"))
    analysis.update(read_table(spark, data_dir, "name_records"))
    return analysis.daily_totals()


INCREMENTAL_ANALYSIS_EXPORT_SQL = f"""
SELECT {sql.utc_day("received_at")} AS received_day, count(*) AS n,
    count(*) FILTER (is_empty) AS empty_n, count(*) FILTER (anomaly_score >= 7) AS high_n,
    CAST(sum(anomaly_score) AS BIGINT) AS score_sum
FROM {sql.SCORED_RECORDS} GROUP BY 1"""


def merge_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored records, merge the staff corrections into them, and return the table."""
    scored_table = ScoredNamesTable(spark, unique_run_folder(spark, "scored-names"))
    scored_table.add_records(read_table(spark, data_dir, "name_records"))
    scored_table.merge(read_table(spark, data_dir, "name_corrections"))
    return scored_table.read()


MERGE_NAME_CORRECTIONS_SQL = f"""
SELECT record_id, source_id, name, anomaly_score, anomaly_category, correction_id
FROM {sql.CORRECTED_RECORDS}"""


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine low-quality deliveries and HIGH records, publish the rest, and return counts."""
    records = read_table(spark, data_dir, "name_records")
    return gate.apply_quality_gate(records, unique_run_folder(spark, "gate")).account()


DELIVERY_QUALITY_GATE_SQL = f"""
SELECT source_id, received_day, n, suspect_n, decision, n - withheld AS published_n,
    withheld AS quarantined_n
FROM (
    SELECT source_id, {sql.utc_day("received_at")} AS received_day, count(*) AS n,
        count(*) FILTER (anomaly_score >= 4) AS suspect_n,
        if(suspect_n >= 5 AND 2 * suspect_n > n, 'held', 'passed') AS decision,
        if(decision = 'held', n, count(*) FILTER (anomaly_score >= 7)) AS withheld
    FROM {sql.SCORED_RECORDS} GROUP BY 1, 2)"""


def purge_erased_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both exports, purge erased records from them, and return a deletion summary."""
    output_dir = unique_run_folder(spark, "exports")
    analysis = exports.export_analysis(
        _features(spark, data_dir), f"{output_dir}/{exports.ANALYSIS_FOLDER}"
    )
    exports.export_high_priority(
        score_features(analysis), f"{output_dir}/{exports.HIGH_PRIORITY_FOLDER}"
    )
    return purge.purge_erased_records(
        read_table(spark, data_dir, "name_corrections"), output_dir
    )


PURGE_ERASED_RECORDS_SQL = f"""
SELECT folder, source_id, count(*) AS before_n,
    count(DISTINCT record_id) FILTER (erased) AS erased_records,
    count(*) FILTER (NOT erased) AS kept_n,
    CAST(coalesce(sum(name_length) FILTER (NOT erased), 0) AS BIGINT) AS kept_length
FROM (
    SELECT source_id, record_id, name_length, coalesce(change_kind = 'erase', false) AS erased,
        unnest(if(anomaly_score >= 7, ['analysis', 'high_priority'], ['analysis'])) AS folder
    FROM {sql.SCORED_ROWS} LEFT JOIN {sql.LATEST_VALID_CORRECTIONS} USING (record_id))
GROUP BY folder, source_id"""


def consolidate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registrations into a master table, and map accounts and records to it."""
    people, records = (
        read_table(spark, data_dir, table) for table in ("people", "name_records")
    )
    return consolidation.consolidate_people(
        people, records, unique_run_folder(spark, "masters")
    ).register


def publish_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both audits as a human-readable report, and return its listings and chart data."""
    return report.publish_audit_report(
        spark, data_dir, unique_run_folder(spark, "report")
    )


_FIRST, _MIDDLE, _LAST = (
    f"coalesce({part}_name, '')" for part in ("first", "middle", "last")
)
_FULL_NAME = f"concat_ws('|', {_FIRST}, {_MIDDLE}, {_LAST})"
_NAMED_PEOPLE = r"""SELECT * FROM people WHERE regexp_matches(first_name, '\pL')
    AND regexp_matches(last_name, '\pL') ORDER BY person_id LIMIT 10"""
_PATTERN_ORDER = "pattern <> 'Middle Initial', pattern"
PUBLISH_AUDIT_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, row_number() OVER (ORDER BY {order}, label NULLS FIRST) AS place,
        label, axis AS x, value
    FROM (SELECT *, {label}::VARCHAR AS label, {x}::DOUBLE AS axis, {value}::DOUBLE AS value
        FROM ({query}))"""
    for section, query, label, x, value, order in (
        ("preview", _NAMED_PEOPLE, _FULL_NAME, "NULL", "NULL", "person_id"),
        (
            "outliers",
            lengths.LENGTH_OUTLIERS_SQL,
            f"{_FIRST} || '|' || {_LAST}",
            *["NULL"] * 3,
        ),
        ("spaces", parts.NAMES_WITH_SPACES_SQL, _FULL_NAME, "NULL", "NULL", "NULL"),
        ("long", listings.LONG_NAMES_SQL, "name", "NULL", "name_length", "value DESC"),
        (
            "worst",
            listings.TOP_ANOMALIES_SQL,
            "name",
            "NULL",
            "anomaly_score",
            "value DESC",
        ),
        ("histogram", lengths.LENGTH_HISTOGRAM_SQL, "NULL", "length", "n", "axis"),
        ("density", lengths.LENGTH_DENSITY_SQL, "NULL", "x", "smoothed_count", "axis"),
        (
            "middle",
            parts.MIDDLE_NAME_PATTERNS_SQL,
            "pattern",
            "NULL",
            "n",
            _PATTERN_ORDER,
        ),
    )
)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_features(load_table(spark, path=table_path(data_dir, "name_records")))
