"""Command-line interface for audits, table maintenance, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import as_column
from namesift.functions.scores import ScoreProfile
from namesift.jobs.comparison import AuditTarget, compare_name_columns
from namesift.jobs.consolidation import consolidate_people
from namesift.jobs.gate import apply_quality_gate
from namesift.jobs.incremental import MonthlyAnalysis
from namesift.jobs.ingest import ingest_person_lines
from namesift.jobs.merge import ScoredNamesTable
from namesift.jobs.name_audit import audit_names
from namesift.jobs.parts_audit import audit_name_parts
from namesift.jobs.purge import purge_erased_records
from namesift.jobs.report import publish_audit_report
from namesift.jobs.training import train_name_classifier
from namesift.plans.catalog import all_plans
from namesift.session import build_session
from namesift.sources.exports import save
from namesift.sources.tables import read_table, read_tables
from namesift.streaming.bursts import BadNameBursts
from namesift.streaming.exports import AnomalyExports, MessageIntake
from namesift.streaming.follow_up import CorrectionQueue, ReviewDelays
from namesift.streaming.monitors import ChannelProfile, HourlyCategories, PartStatistics
from namesift.validation import InputError

STREAMS = {
    "anomaly-exports": AnomalyExports,
    "messages": MessageIntake,
    "channel-profile": ChannelProfile,
    "hourly-categories": HourlyCategories,
    "bursts": BadNameBursts,
    "part-statistics": PartStatistics,
    "review-delays": ReviewDelays,
    "correction-queue": CorrectionQueue,
}

# Rows printed per table unless --rows is given. Saved results are never truncated.
DEFAULT_SHOW_ROWS = 200
DISPLAY_NUMBER_FORMAT = "0.####"

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, plan in all_plans().items():
            print(f"{name:28} {_get_docstring_summary(plan)}")
        return 0
    try:
        args.run(build_session(args.cores), args)
    except (InputError, AnalysisException) as error:
        print(f"namesift: {error}", file=sys.stderr)
        return 2
    return 0


def _audit_names(spark: SparkSession, args: Arguments) -> None:
    """Audit a free-form name column and write both exports."""
    audit = audit_names(
        spark,
        table=args.table,
        path=args.path,
        column=args.column,
        output=args.output,
        profile=ScoreProfile(**dict(args.set)),
    )
    for title in (
        "report",
        "flag_samples",
        "short_names",
        "long_names",
        "top_anomalies",
    ):
        _show(args, title, getattr(audit, title))


def _audit_parts(spark: SparkSession, args: Arguments) -> None:
    """Audit first, middle and last name columns."""
    audit = audit_name_parts(
        spark,
        table=args.table,
        path=args.path,
        first=args.first,
        middle=args.middle,
        last=args.last,
        output=args.output,
    )
    for field in fields(audit):
        _show(args, field.name, getattr(audit, field.name))


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Compare name columns across tables, and save the result if an output folder is given."""
    targets = [AuditTarget(name, columns.split(",")) for name, columns in args.table]
    targets += [
        AuditTarget(path, columns.split(","), path) for path, columns in args.path
    ]
    _show(
        args,
        "comparison",
        _save_if_requested(args, compare_name_columns(spark, targets)),
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw CSV lines and quarantine malformed ones."""
    ingestion = ingest_person_lines(
        read_table(spark, args.data, "person_lines"), args.output
    )
    _show(args, "lines", ingestion.lines.groupBy("status").count().orderBy("status"))


def _update_analysis(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new and incomplete months into the analysis table."""
    records = read_table(spark, args.data, "name_records")
    months = MonthlyAnalysis(spark, args.output).update(records)
    print("loaded:", ", ".join(f"{month:%Y-%m}" for month in months) or "nothing new")


def _merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge new records and staff corrections into the scored names table."""
    names_table = ScoredNamesTable(spark, args.output)
    names_table.add_records(read_table(spark, args.data, "name_records"))
    names_table.merge(read_table(spark, args.data, "name_corrections"))
    _show(args, "changed_records", names_table.last_merge())


def _run_quality_gate(spark: SparkSession, args: Arguments) -> None:
    """Publish the records that pass the quality gate, and quarantine the others."""
    result = apply_quality_gate(
        read_table(spark, args.data, "name_records"), args.output
    )
    held_deliveries = result.decisions.filter(F.col("decision") == "held")
    _show(args, "held_deliveries", held_deliveries.orderBy("received_day", "source_id"))


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Remove erased records from the two exports in an audit's output folder."""
    summary = purge_erased_records(
        read_table(spark, args.data, "name_corrections"), args.output
    )
    _show(
        args,
        "purged",
        summary.filter("erased_records > 0").orderBy("folder", "source_id"),
    )


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Merge duplicate registrations into a master register."""
    tables = read_tables(spark, args.data, "people", "name_records")
    register = consolidate_people(*tables, args.output).register
    _show(
        args,
        "people_by_accounts",
        register.groupBy("accounts_n").count().orderBy("accounts_n"),
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run both audits and publish them as one report."""
    entries = publish_audit_report(spark, args.data, args.output)
    _show(args, "report_entries", entries.groupBy("section").count().orderBy("section"))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the invalid-name classifier."""
    tables = read_tables(spark, args.data, "name_records", "name_reviews")
    training = train_name_classifier(*tables, args.output)
    training.classifier.save(spark, f"{args.output}/classifier")
    _show(args, "test_quality", training.quality)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, or resume it from its output folder."""
    job = STREAMS[args.name](spark, args.output)
    inputs = job.open_inputs(args.data)
    if args.every is None:
        _show(args, args.name, job.catch_up(*inputs).read())
    else:
        job.start(*inputs, every=args.every)
        # Streams are safe to kill at any point, so Ctrl-C needs no cleanup or traceback.
        signal.signal(signal.SIGINT, signal.SIG_DFL)
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query, and save the result if an output folder is given."""
    _show(
        args,
        args.name,
        _save_if_requested(args, all_plans()[args.name](spark, args.data)),
    )


def _save_if_requested(args: Arguments, df: DataFrame) -> DataFrame:
    return save(df, args.output, "errorifexists") if args.output else df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "namesift", description="Audit columns of personal names."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--rows",
            type=int,
            default=DEFAULT_SHOW_ROWS,
            help="rows to print per table",
        )
        for folder_option in folder_options:
            subparser.add_argument(folder_option, required=True, metavar="FOLDER")
        return subparser

    names_parser = add_command("audit-names", _audit_names, "--output")
    parts_parser = add_command("audit-parts", _audit_parts, "--output")
    for audit_parser in (names_parser, parts_parser):
        source_group = audit_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--table", help="a catalog table")
        source_group.add_argument("--path", help="a Parquet file or folder")
    names_parser.add_argument("--column", default="name")
    names_parser.add_argument(
        "--set",
        type=_parse_score_setting,
        action="append",
        default=[],
        metavar="SETTING=N",
        help="change a weight or limit of the score, such as non_latin_weight=0",
    )
    for part in ("first", "middle", "last"):
        parts_parser.add_argument(f"--{part}", default=f"{part}_name", metavar="COLUMN")

    compare_parser = add_command("compare", _compare)
    for option in ("table", "path"):
        metavar = (option.upper(), "COLUMN[,COLUMN]")
        compare_parser.add_argument(
            f"--{option}", nargs=2, action="append", default=[], metavar=metavar
        )

    add_command("ingest", _ingest, "--data", "--output")
    add_command("update-analysis", _update_analysis, "--data", "--output")
    add_command("merge-corrections", _merge_corrections, "--data", "--output")
    add_command("gate", _run_quality_gate, "--data", "--output")
    add_command("purge", _purge, "--data", "--output")
    add_command("consolidate", _consolidate, "--data", "--output")
    add_command("report", _report, "--data", "--output")
    add_command("train", _train, "--data", "--output")

    stream_parser = add_command("stream", _stream, "--data", "--output")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    query_parser = add_command("query", _query, "--data")
    query_parser.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="see the list command"
    )
    for command_parser in (compare_parser, query_parser):
        command_parser.add_argument(
            "--output", metavar="FOLDER", help="a folder that does not exist yet"
        )
    return parser


def _parse_score_setting(text: str) -> tuple[str, int]:
    name, _, value = text.partition("=")
    valid_names = [setting.name for setting in fields(ScoreProfile)]
    if name not in valid_names or not value.removeprefix("-").isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected SETTING=N, with one of {', '.join(valid_names)}"
        )
    return name, int(value)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show(args: Arguments, title: str, df: DataFrame) -> None:
    formatted_columns = {
        name: F.call_function(
            "format_number", as_column(name), F.lit(DISPLAY_NUMBER_FORMAT)
        )
        for name, sql_type in df.dtypes
        if sql_type == "double"
    }
    print(title.replace("_", " ").capitalize())
    df.withColumns(formatted_columns).show(args.rows, truncate=False)
