"""Tests for the CLI, run in-process with the shared test SparkSession."""

import pytest

from namesift.cli import main
from namesift.plans.catalog import all_plans

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_plans())


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "audit-names --path {data}/name_records.parquet --output {out}",
            "high_priority_rows",
        ),
        ("audit-parts --path {data}/people.parquet --output {out}", "Middle Initial"),
        ("compare --path {data}/people.parquet first_name,last_name", "last_name"),
        ("ingest --data {data} --output {out}", "bad_age"),
        ("update-analysis --data {data} --output {out}", "2025-01, 2025-02, 2025-04"),
        ("merge-corrections --data {data} --output {out}", "erased"),
        ("gate --data {data} --output {out}", "Held deliveries"),
        ("consolidate --data {data} --output {out}", "accounts_n"),
        ("train --data {data} --output {out}", "rule_score"),
        ("stream part-statistics --data {data} --output {out}", "first_name_bound"),
        ("query anomaly_distribution --data {data} --output {out}", "MEDIUM"),
    ],
)
def test_command_succeeds_and_prints_expected_output(
    awkward_dir, tmp_path, capsys, command, printed
):
    assert main(command.format(data=awkward_dir, out=tmp_path / "out").split()) == 0
    assert printed in capsys.readouterr().out


def test_compare_writes_all_rows_regardless_of_display_limit(
    spark, awkward_dir, tmp_path, capsys
):
    columns = "first_name,middle_name,last_name"
    output = tmp_path / "out"
    path = f"{awkward_dir}/people.parquet"
    main(["compare", "--path", path, columns, "--output", str(output), "--rows", "1"])
    assert capsys.readouterr().out.count("people.parquet") == 1
    assert spark.read.parquet(str(output)).count() == 3


def test_long_names_are_printed_without_truncation(awkward_dir, capsys):
    main(["query", "long_names", "--data", awkward_dir])
    assert "ab " * 3000 in capsys.readouterr().out


def test_audit_applies_score_setting_overrides(spark, awkward_dir, tmp_path):
    path = f"{awkward_dir}/name_records.parquet"
    main(
        [
            "audit-names",
            "--path",
            path,
            "--output",
            str(tmp_path),
            "--set",
            "high_from=14",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/high_priority_anomalies.parquet").count() == 0
    )


def test_missing_column_is_reported_without_traceback(awkward_dir, tmp_path, capsys):
    path = f"{awkward_dir}/people.parquet"
    assert main(["audit-names", "--path", path, "--output", str(tmp_path)]) == 2
    assert "column 'name' is missing" in capsys.readouterr().err


def test_stream_fails_when_input_directory_does_not_exist(tmp_path, capsys):
    assert (
        main(
            [
                "stream",
                "bursts",
                "--data",
                f"{tmp_path}/typo",
                "--output",
                str(tmp_path),
            ]
        )
        == 2
    )
    assert "does not exist" in capsys.readouterr().err
