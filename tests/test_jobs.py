"""Tests for batch job outputs, recovery from interrupted runs, and idempotency."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from namesift.functions.scores import ScoreProfile
from namesift.jobs.comparison import AuditTarget, compare_name_columns
from namesift.jobs.incremental import MonthlyAnalysis
from namesift.jobs.ingest import ingest_person_lines
from namesift.jobs.merge import ScoredNamesTable
from namesift.jobs.name_audit import audit_names
from namesift.jobs.parts_audit import audit_name_parts
from namesift.operators.features import name_features
from namesift.operators.listings import (
    sample_examples,
    flag_samples,
    long_names,
    short_names,
    top_anomalies,
)
from namesift.operators.scoring import score_features
from namesift.plans import jobs, lengths, listings, parts
from namesift.sources import exports
from namesift.sources.tables import read_table, read_tables, table_path
from namesift.validation import InputError, require_no_input_overlap
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    create_names_df,
    collect_rows,
)


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_name_audit_overwrites_previous_output(spark, awkward_dir, tmp_path):
    for folder in (exports.ANALYSIS_FOLDER, exports.HIGH_PRIORITY_FOLDER):
        spark.range(3).write.parquet(f"{tmp_path}/{folder}")
    audit = audit_names(
        spark, path=table_path(awkward_dir, "name_records"), output=str(tmp_path)
    )

    def build_sample_query(query):
        return f"""SELECT name, name_length FROM ({query})
            ORDER BY row_number() OVER (PARTITION BY name), md5(name) LIMIT 5"""

    for result_df, query in [
        (audit.report, jobs.NAME_ANOMALY_JOB_SQL),
        (audit.flag_samples, listings.FLAG_SAMPLES_SQL),
        (audit.short_names, build_sample_query(listings.SHORT_NAMES_SQL)),
        (audit.long_names, build_sample_query(listings.LONG_NAMES_SQL)),
        (audit.top_anomalies, listings.TOP_ANOMALIES_SQL),
        (
            spark.read.parquet(f"{tmp_path}/{exports.ANALYSIS_FOLDER}"),
            jobs.EXPORT_ANALYSIS_SQL,
        ),
        (
            spark.read.parquet(f"{tmp_path}/{exports.HIGH_PRIORITY_FOLDER}"),
            jobs.EXPORT_HIGH_PRIORITY_SQL,
        ),
    ]:
        assert_matches_sql(result_df, query, awkward_dir)


# Synthetic data: missing and invalid names, overlapping flags, and duplicates of the rarer cases.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "J.",
    "J.",
    "李",
    "O'é-1",
    "O'é-1",
    "a" * 60,
    "a" * 60,
    "b-" * 30,
]
EDGE_CASE_NAMES += [
    f"Ida{punctuation}{n}"
    for punctuation in ("", "-", ".", "-.", "#")
    for n in range(7)
]


@pytest.mark.parametrize(
    ("names", "settings"),
    [
        ([], {}),
        (EDGE_CASE_NAMES + [None] * 3, {}),
        (EDGE_CASE_NAMES + [None] * 4, {}),
        (EDGE_CASE_NAMES, {"max_length": "1"}),
        (EDGE_CASE_NAMES, {"max_length": "if(record_id % 2 = 0, 60, 20)"}),
        (EDGE_CASE_NAMES, {"high_from": "if(record_id % 2 = 0, 1, 20)"}),
    ],
    ids=[
        "empty",
        "nine high",
        "ten high",
        "short and long",
        "length by row",
        "category by row",
    ],
)
def test_name_audit_listings_match_full_table_results(spark, tmp_path, names, settings):
    profile = ScoreProfile(**{name: F.expr(value) for name, value in settings.items()})
    records_df = create_names_df(spark, names)
    records_df.union(records_df.filter("record_id < 4")).write.parquet(
        f"{tmp_path}/names"
    )
    audit = audit_names(
        spark, path=f"{tmp_path}/names", output=f"{tmp_path}/out", profile=profile
    )
    features_df = name_features(spark.read.parquet(f"{tmp_path}/names"))
    short_df = short_names(features_df)
    long_df = long_names(features_df, profile.max_length)
    assert_same_rows(audit.flag_samples, flag_samples(features_df))
    assert_same_rows(
        audit.short_names, sample_examples(short_df.select("name", "name_length"))
    )
    assert_same_rows(
        audit.long_names, sample_examples(long_df.select("name", "name_length"))
    )
    assert_same_rows(
        audit.top_anomalies, top_anomalies(score_features(features_df, profile))
    )
    assert ("analysis_rows", features_df.count(), None) in collect_rows(audit.report)


def test_name_audit_reads_custom_column_from_catalog_table(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "name_records")
    records_df.select(
        F.col("name").alias("Holder"), F.lit(1).alias("name")
    ).write.saveAsTable("cards")
    audit = audit_names(spark, table="cards", column="holder", output=str(tmp_path))
    assert_matches_sql(audit.report, jobs.NAME_ANOMALY_JOB_SQL, awkward_dir)


@pytest.mark.parametrize("column", ["nickname", "record_id"])
def test_name_audit_rejects_invalid_column_before_writing(
    spark, awkward_dir, tmp_path, column
):
    path = table_path(awkward_dir, "name_records")
    with pytest.raises(InputError, match=column):
        audit_names(spark, path=path, column=column, output=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("folder", ["last week", "run #2", "100% é+"])
def test_audit_does_not_overwrite_input(spark, tmp_path, folder):
    output = f"{tmp_path}/{folder}"
    path = f"{output}/{exports.ANALYSIS_FOLDER}"
    create_names_df(spark, ["Ida"]).write.parquet(path)
    with pytest.raises(InputError, match="apart"):
        audit_names(spark, path=f"file:{path}/", output=output)
    with pytest.raises(InputError, match="apart"):
        exports.export_analysis(name_features(spark.read.parquet(path)), path)
    assert spark.read.parquet(path).count() == 1


def test_overlap_check_rejects_only_input_path_and_ancestors(spark, tmp_path):
    create_names_df(spark, ["Ida"]).write.parquet(f"{tmp_path}/names")
    names_df = spark.read.parquet(f"{tmp_path}/names")
    for output in (
        f"{tmp_path}/name",
        f"{tmp_path}/names2",
        f"{tmp_path}/n.mes",
        "/names",
    ):
        require_no_input_overlap(names_df, output)
    for output in (
        "/",
        tmp_path,
        f"file://{tmp_path}/names/",
        f"{tmp_path}/other/../names",
    ):
        with pytest.raises(InputError, match="apart"):
            require_no_input_overlap(names_df, output)


def test_parts_audit_accepts_custom_column_names(spark, awkward_dir, tmp_path):
    column_mapping = {
        "first_name": "Given",
        "middle_name": "Second",
        "last_name": "Family",
    }
    read_table(spark, awkward_dir, "people").withColumnsRenamed(
        column_mapping
    ).createTempView("register")
    audit = audit_name_parts(
        spark,
        table="register",
        first="Given",
        middle="Second",
        last="Family",
        output=str(tmp_path),
    )
    for result_df, query in [
        (audit.report, jobs.NAME_PARTS_JOB_SQL),
        (audit.length_outliers, lengths.LENGTH_OUTLIERS_SQL),
        (audit.names_with_spaces, parts.NAMES_WITH_SPACES_SQL),
        (audit.middle_name_patterns, parts.MIDDLE_NAME_PATTERNS_SQL),
        (audit.length_histogram, lengths.LENGTH_HISTOGRAM_SQL),
        (audit.length_density, lengths.LENGTH_DENSITY_SQL),
    ]:
        assert_matches_sql(result_df, query, awkward_dir)
    assert ("Given", "string") in collect_rows(audit.input_schema)
    assert (audit.input_preview.count(), audit.feature_preview.count()) == (5, 10)
    preview_names = collect_rows(
        audit.feature_preview.select("first_name", "last_name")
    )
    assert (
        all(first and last for first, last in preview_names)
        and len(set(preview_names)) > 3
    )
    assert set(collect_rows(audit.input_preview.select("Given", "Family"))) <= set(
        preview_names
    )
    for chart_df in (audit.length_histogram, audit.length_density):
        assert collect_rows(chart_df) == sorted(collect_rows(chart_df))
    with pytest.raises(InputError, match="first_name"):
        audit_name_parts(spark, table="register", output=str(tmp_path))


def test_comparison_error_identifies_table_and_column(spark, awkward_dir):
    target = AuditTarget(
        "people", ["last_name", "age"], table_path(awkward_dir, "people")
    )
    with pytest.raises(InputError, match="'age' of people"):
        compare_name_columns(spark, [target])


def test_load_analysis_rejects_feature_type_mismatch(spark, tmp_path):
    features_df = name_features(create_names_df(spark, ["Ida"]))
    exports.save(features_df.withColumn("period_count", F.lit("0")), str(tmp_path))
    with pytest.raises(InputError, match="period_count"):
        exports.load_analysis(spark, str(tmp_path))


def test_ingestion_is_idempotent(spark, tmp_path):
    # Synthetic CSV lines, two of which are intentionally invalid.
    csv_lines = [
        "FirstName,MiddleName,LastName,Age",
        '"Ida,M.,Velt,40',
        "Ida,M.,Velt,40",
        "a,b,c,old",
    ]
    lines_df = create_df(
        spark,
        "person_lines",
        [(i, "new.csv", i + 1, line) for i, line in enumerate(csv_lines)],
    )
    for _ in range(2):
        ingestion = ingest_person_lines(lines_df, str(tmp_path))
    assert collect_rows(ingestion.people) == [(2, "Ida", "M.", "Velt", 40, False, True)]
    assert_same_rows(
        ingestion.quarantine,
        [
            (1, "new.csv", 2, csv_lines[1], "malformed"),
            (3, "new.csv", 4, csv_lines[3], "bad_age"),
        ],
    )


def test_monthly_analysis_loads_only_new_or_incomplete_months(
    spark, awkward_dir, tmp_path
):
    january, february, april = (date(2025, month, 1) for month in (1, 2, 4))
    records_df = read_table(spark, awkward_dir, "name_records")

    def run_update(input_df):
        return MonthlyAnalysis(spark, str(tmp_path)).update(input_df)

    assert run_update(
        records_df.filter(F.col("received_at") < timestamp_at(days=35))
    ) == [january, february]
    january_mtimes = get_parquet_mtimes(tmp_path / "analysis" / "batch=202501")
    assert run_update(records_df) == [february, april]
    assert run_update(records_df) == []
    # Simulate interrupted writes, which leave a month without its _SUCCESS marker or ledger entry.
    (tmp_path / "analysis" / "batch=202502" / "_SUCCESS").unlink()
    (tmp_path / "ledger" / "batch=202504" / "_SUCCESS").unlink()
    assert run_update(records_df) == [february, april]

    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "analysis" / "batch=202501") == january_mtimes
    )
    totals_df = MonthlyAnalysis(spark, str(tmp_path)).daily_totals()
    assert_matches_sql(totals_df, jobs.INCREMENTAL_ANALYSIS_EXPORT_SQL, awkward_dir)


def test_monthly_analysis_handles_min_and_max_dates(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
    ]
    rows = [
        (i, "Ida", 1, 1, None, received_at) for i, received_at in enumerate(timestamps)
    ]
    analysis = MonthlyAnalysis(spark, str(tmp_path))
    analysis.update(create_df(spark, "name_records", rows))
    assert_same_rows(
        analysis.daily_totals(),
        [(received_at.date(), 1, 0, 0, 0) for received_at in timestamps],
    )


def test_corrections_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    records_df, corrections_df = read_tables(
        spark, awkward_dir, "name_records", "name_corrections"
    )

    def run_merge(batch_df):
        scored_names = ScoredNamesTable(spark, str(tmp_path))
        scored_names.add_records(records_df)
        scored_names.merge(batch_df)
        return scored_names

    run_merge(
        corrections_df.filter(F.col("corrected_at") == timestamp_at(days=1))
    ).table.compact(before=1)
    run_merge(corrections_df.filter(F.col("corrected_at") == timestamp_at(days=2)))
    # Simulate an interrupted write, which leaves the change batch without its _SUCCESS marker.
    (tmp_path / "names" / "changes" / "batch=1" / "_SUCCESS").unlink()
    run_merge(corrections_df.filter(F.col("corrected_at") == timestamp_at(days=0)))
    run_merge(corrections_df)
    scored_names = run_merge(corrections_df)

    assert_matches_sql(
        scored_names.read(), jobs.MERGE_NAME_CORRECTIONS_SQL, awkward_dir
    )
    assert scored_names.table.changes.read_newest().count() == 0
    rejected_query = """SELECT DISTINCT * FROM name_corrections
        WHERE coalesce(change_kind, '') NOT IN ('set', 'erase')"""
    assert_matches_sql(scored_names.rejected.read(), rejected_query, awkward_dir)


def test_incremental_merge_matches_full_rebuild(spark, awkward_dir, tmp_path):
    records_df, corrections_df = read_tables(
        spark, awkward_dir, "name_records", "name_corrections"
    )
    for batch_df in (records_df.filter("record_id % 2 = 0"), records_df, records_df):
        scored_names = ScoredNamesTable(spark, f"{tmp_path}/names[1]{{a,b}}")
        scored_names.add_records(batch_df)
        added_count = scored_names.table.changes.read_newest().count()
        scored_names.merge(corrections_df)
    assert added_count == 0
    assert_matches_sql(
        scored_names.read(), jobs.MERGE_NAME_CORRECTIONS_SQL, awkward_dir
    )
