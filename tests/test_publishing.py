"""Tests for the jobs that control published data: the quality gate, purge and audit report."""

import json

import pyarrow.parquet as pq
import pytest

from namesift.cli import main
from namesift.jobs import purge
from namesift.jobs.gate import apply_quality_gate
from namesift.jobs.report import SECTIONS, publish_audit_report
from namesift.operators.features import name_features
from namesift.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from namesift.operators.scoring import score_features
from namesift.sources import exports
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    create_names_df,
    recorded_plans,
    write_tables,
)


def count_file_scans(folder, plan_nodes):
    return sum(node.startswith("FileScan") and folder in node for node in plan_nodes)


def run_exports(records_df, output):
    features_df = name_features(records_df)
    exports.export_analysis(features_df, f"{output}/{exports.ANALYSIS_FOLDER}")
    scored_df = score_features(features_df)
    exports.export_high_priority(scored_df, f"{output}/{exports.HIGH_PRIORITY_FOLDER}")


def create_erasure_corrections(spark, *record_ids):
    rows = [
        (record_id, record_id, "erase", None, timestamp_at(), timestamp_at())
        for record_id in record_ids
    ]
    return create_df(spark, "name_corrections", rows)


def test_gate_quarantines_delivery_with_at_least_five_and_over_half_suspect(
    spark, tmp_path
):
    deliveries = {
        1: ["a#"] * 5 + ["Ida"] * 4,
        2: ["a#"] * 5 + ["Ida"] * 5,
        None: ["a#"] * 3 + [None],
    }
    names = [
        (name, source_id) for source_id in deliveries for name in deliveries[source_id]
    ]
    rows = [
        (i, name, 1, source_id, None, timestamp_at())
        for i, (name, source_id) in enumerate(names)
    ]
    for _ in range(2):
        result = apply_quality_gate(
            create_df(spark, "name_records", rows + rows[-3:]), str(tmp_path)
        )
    assert_same_rows(result.published, rows[9:-1])
    expected_reasons = [(i, "held_delivery") for i in range(9)] + [
        (22, "high_priority")
    ]
    assert_same_rows(result.quarantine.select("record_id", "reason"), expected_reasons)


def test_interrupted_purge_recovers_and_leaves_no_copies(spark, tmp_path, monkeypatch):
    output = tmp_path / "audit"
    records_df = create_names_df(spark, ["Ida", "gone #1..", "kept #1..", "Tam"])
    features_df = name_features(records_df.union(records_df))
    exports.export_analysis(features_df, f"{output}/{exports.ANALYSIS_FOLDER}")
    scored_df = score_features(features_df)
    exports.export_high_priority(scored_df, f"{output}/{exports.HIGH_PRIORITY_FOLDER}")
    changes = [(1, "erase"), (3, "erase"), (3, "set"), (99, "erase")]
    rows = [
        (n, record_id, kind, None, timestamp_at(days=n), timestamp_at())
        for n, (record_id, kind) in enumerate(changes)
    ]
    corrections_df = create_df(spark, "name_corrections", rows)

    def fail_during_export_write(df, path):
        if path.endswith("staged"):
            return exports.save(df, path)
        exports.save(df.limit(1), path)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(purge, "save", fail_during_export_write)
        purge.purge_erased_records(corrections_df, str(output))
    data_dir = write_tables(tmp_path / "data", {"name_corrections": rows})
    assert main(["purge", "--data", data_dir, "--output", str(output)]) == 0

    files = [path for path in output.rglob("*.parquet") if path.is_file()]
    stored = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    names = sorted(row["name"] for row in stored if "name" in row)
    assert names == ["Ida"] * 2 + ["Tam"] * 2 + ["kept #1.."] * 4
    receipts = [
        (row["record_id"], row["correction_id"]) for row in stored if "removed_n" in row
    ]
    assert receipts == [(1, 0)] * 2
    rerun_df = purge.purge_erased_records(corrections_df, str(output))
    assert_same_rows(
        rerun_df, [("analysis", 1, 6, 0, 6, 30), ("high_priority", 1, 2, 0, 2, 18)]
    )


def test_purge_scans_exports_once_each_to_search_stage_and_verify(
    spark, setting, tmp_path
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    run_exports(create_names_df(spark, ["Ida", None, ""]), tmp_path)
    # The second purge has nothing to delete, so it skips the staging copy.
    for expected_scans in (3, 2):
        with recorded_plans(spark) as plan_nodes:
            purge.purge_erased_records(
                create_erasure_corrections(spark, 1), str(tmp_path)
            )
        assert [
            count_file_scans(folder, plan_nodes) for folder in purge.EXPORTS.values()
        ] == [expected_scans] * 2


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_purge_summary_counts_duplicates_and_nulls(spark, setting, tmp_path, limit):
    setting(BROADCAST_LIMIT_SETTING, limit)
    erased = [(1, None, None), (1, None, None), (2, "Tam", 1), (2, "Tam", 2)]
    retained = [
        (3, "Ida", 1),
        (3, "Ida", 1),
        (None, "Tam", 1),
        (4, None, None),
        (5, "", 1),
    ]
    rows = [
        (record_id, name, None, source_id, None, timestamp_at())
        for record_id, name, source_id in erased + retained
    ]
    run_exports(create_df(spark, "name_records", rows), tmp_path)
    summary_df = purge.purge_erased_records(
        create_erasure_corrections(spark, 1, 1, 2, 99, None), str(tmp_path)
    )
    assert_same_rows(
        summary_df,
        [
            ("analysis", None, 3, 1, 1, 0),
            ("analysis", 1, 5, 1, 4, 9),
            ("analysis", 2, 1, 1, 0, 0),
            ("high_priority", None, 3, 1, 1, 0),
            ("high_priority", 1, 1, 0, 1, 0),
        ],
    )


def test_purge_fails_without_writing_summary_if_erased_records_remain(
    spark, tmp_path, monkeypatch
):
    run_exports(create_names_df(spark, ["Ida", "Tam"]), tmp_path)

    def save_staging_only(df, path):
        if path.endswith("staged"):
            exports.save(df, path)

    monkeypatch.setattr(purge, "save", save_staging_only)
    with pytest.raises(RuntimeError, match="erased records remain"):
        purge.purge_erased_records(create_erasure_corrections(spark, 1), str(tmp_path))
    assert not (tmp_path / "purges/analysis/accounts").exists()


def test_report_renders_each_name_untruncated_on_one_line(spark, awkward_dir, tmp_path):
    publish_audit_report(spark, awkward_dir, str(tmp_path), lines_per_page=50)
    entries = publish_audit_report(
        spark, awkward_dir, str(tmp_path), lines_per_page=200
    ).collect()
    pages = sorted(
        tmp_path.glob("pages/*/*.txt"), key=lambda path: int(path.parent.name[5:])
    )
    lines = [line for page in pages for line in page.read_text().splitlines() if line]
    assert len(pages) > 1 and all(
        page.read_text().startswith("\n== ") for page in pages
    )

    entry_lines = [line for line in lines if not line.startswith("== ")][
        -len(entries) :
    ]
    entries.sort(key=lambda entry: (list(SECTIONS).index(entry.section), entry.place))
    for line, entry in zip(entry_lines, entries, strict=True):
        numbers, quote, rest = line.partition('"')
        expected = [n for n in (entry.place, entry.x, entry.value) if n is not None]
        assert [*map(float, numbers.split())] == pytest.approx(expected, abs=0.0051)
        assert json.loads(quote + rest or "null") == entry.label
    assert (
        sum('"total_records"' in line or '"first_name_avg"' in line for line in lines)
        == 2
    )


def test_report_reuses_scans_and_computes_line_numbers_once(
    spark, setting, awkward_dir, tmp_path
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans(spark) as plan_nodes:
        publish_audit_report(spark, awkward_dir, str(tmp_path))
    assert count_file_scans("name_records", plan_nodes) == 1
    assert count_file_scans(exports.ANALYSIS_FOLDER, plan_nodes) == 4
    assert sum(node.startswith("Window [sum(line") for node in plan_nodes) == 1
