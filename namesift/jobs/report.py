"""A human-readable plain-text report combining both audits."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column
from namesift.functions.parts import NAME_PARTS
from namesift.jobs.name_audit import NameAuditResult, audit_names
from namesift.jobs.parts_audit import (
    PartsAuditResult,
    audit_name_parts,
    has_first_and_last_name,
)
from namesift.operators.joins import Lookup
from namesift.operators.listings import long_names
from namesift.operators.rows import with_running_totals
from namesift.sources.exports import run_concurrently, save
from namesift.sources.tables import read_table, table_path
from namesift.workspace import reliable_checkpoint

LINES_PER_PAGE = 5000

# Section names and their headings, in display order.
SECTIONS = {
    "name_figures": "Free-form names: figures",
    "part_figures": "Name columns: figures",
    "preview": "The first people of the register (first|middle|last)",
    "worst": "The worst names, with their score",
    "middle": "Middle-name patterns",
    "histogram": "First names by length",
    "density": "First names by length, smoothed",
    "outliers": "Unusually long first or last names (first|last)",
    "spaces": "Names with a space in a column (first|middle|last)",
    "long": "Long names, with their length",
}

# Unicode line breaks and bidirectional control characters that JSON does not escape.
_UNSAFE_CODE_POINTS = (
    0x85,
    0x2028,
    0x2029,
    *range(0x202A, 0x202F),
    *range(0x2066, 0x206A),
)


def publish_audit_report(
    spark: SparkSession,
    data_dir: str,
    output: str,
    lines_per_page: int = LINES_PER_PAGE,
) -> DataFrame:
    """Audit a name-data folder, and write the report as text under `output/pages/page=<n>`.

    Each entry is one line, with its name untruncated and JSON-quoted. Returns the stored listing
    and chart entries: `section`, the 1-based `place`, the raw `label`, `x` and `value`. A rerun
    overwrites the report.
    """
    records_path, people_path = (
        table_path(data_dir, table) for table in ("name_records", "people")
    )
    name_audit, parts_audit = run_concurrently(
        spark,
        partial(audit_names, spark, path=records_path, output=f"{output}/name_audit"),
        partial(
            audit_name_parts, spark, path=people_path, output=f"{output}/parts_audit"
        ),
    )
    entries = _add_line_numbers(
        _entries(name_audit, parts_audit, read_table(spark, data_dir, "people"))
    )
    entries = save(entries, f"{output}/entries")
    _write_pages(entries, f"{output}/pages", lines_per_page)
    return entries.filter(~F.col("section").endswith("_figures")).drop("line")


def _entries(
    name_audit: NameAuditResult, parts_audit: PartsAuditResult, people: DataFrame
) -> DataFrame:
    preview_rows = (
        people.filter(has_first_and_last_name()).orderBy("person_id").limit(10)
    )
    pct_metrics = name_audit.report.dropna(subset="pct")
    pct_label = F.concat("metric", F.lit(" (%)"))
    pattern = F.col("pattern")
    pattern_rank = F.when(pattern.contains("Initial"), 0).when(
        pattern.contains("Full"), 1
    )
    sections = [
        _build_section("name_figures", name_audit.report, "metric", value="value"),
        _build_section("name_figures", pct_metrics, pct_label, value="pct"),
        _build_section("part_figures", parts_audit.report, "metric", value="value"),
        _build_section(
            "preview", preview_rows, _concat_columns(*NAME_PARTS), rank="person_id"
        ),
        _build_ranked_section("worst", name_audit.top_anomalies, "anomaly_score"),
        _build_section(
            "middle",
            parts_audit.middle_name_patterns,
            pattern,
            "n",
            pattern_rank.otherwise(2),
        ),
        _build_section(
            "histogram", parts_audit.length_histogram, x="length", value="n"
        ),
        _build_section(
            "density", parts_audit.length_density, x="x", value="smoothed_count"
        ),
        _build_section(
            "outliers",
            parts_audit.length_outliers,
            _concat_columns("first_name", "last_name"),
        ),
        _build_section(
            "spaces", parts_audit.names_with_spaces, _concat_columns(*NAME_PARTS)
        ),
        _build_ranked_section("long", long_names(name_audit.analysis), "name_length"),
    ]
    return reduce(DataFrame.union, sections)


def _build_section(
    name: str,
    df: DataFrame,
    label: ColumnOrName | None = None,
    value: ColumnOrName | None = None,
    rank: ColumnOrName | None = None,
    x: ColumnOrName | None = None,
) -> DataFrame:
    """Build a section's entries, which are later sorted by `rank`, then `x`, then `label`."""

    def cast_or_null(column: ColumnOrName | None, sql_type: str) -> Column:
        return (F.lit(None) if column is None else as_column(column)).cast(sql_type)

    columns = map(
        cast_or_null, (label, x, value, rank), ("string", "double", "double", "long")
    )
    return df.select(F.lit(name), *columns).toDF(
        "section", "label", "x", "value", "rank"
    )


def _build_ranked_section(name: str, df: DataFrame, value_column: str) -> DataFrame:
    return _build_section(name, df, "name", value_column, rank=-F.col(value_column))


def _concat_columns(*columns: str) -> Column:
    return F.array_join(F.array(*columns), "|", "")


def _add_line_numbers(entries: DataFrame) -> DataFrame:
    """Add each entry's row number within the report (`line`) and within its section (`place`)."""
    # Break ties by input partition ID, so a frequent name can span several range partitions.
    entries = reliable_checkpoint(entries.withColumn("origin", F.spark_partition_id()))
    section_index = F.array_position(F.lit(list(SECTIONS)), F.col("section"))
    sort_keys = [section_index, "rank", "x", "label", "origin"]
    numbered = with_running_totals(entries, sort_keys, {"line": F.lit(1)})
    # Derive section offsets from row counts, so the lines are sorted and numbered only once.
    offset_exprs = (
        F.count_if(section_index < i).alias(name) for i, name in enumerate(SECTIONS, 1)
    )
    offsets = Lookup(
        entries.agg(*offset_exprs).unpivot([], None, "section", "offset"), ["section"]
    )
    section_row_number = (F.col("line") - F.col("offset")).alias("place")
    return offsets.attach(numbered).select(
        "section", section_row_number, "label", "x", "value", "line"
    )


def _write_pages(entries: DataFrame, path: str, lines_per_page: int) -> None:
    line_index = F.col("line") - 1
    heading = F.map_from_arrays(F.lit(list(SECTIONS)), F.lit(list(SECTIONS.values())))
    heading = F.concat(F.lit("\n== "), heading[F.col("section")], F.lit(" ==\n"))
    needs_heading = (F.col("place") == 1) | (line_index % lines_per_page == 0)
    cells = (
        F.format_string("%6d.", "place"),
        _format_number("x"),
        _format_number("value"),
        _json_quote("label"),
    )
    text = F.concat_ws("\n", F.when(needs_heading, heading), F.concat_ws("  ", *cells))
    pages = entries.withColumn(
        "page", F.floor(line_index / lines_per_page) + 1
    ).repartition("page")
    pages = pages.sortWithinPartitions("page", "line").select(
        "page", text.alias("text")
    )
    writer = pages.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("page").text(path)


def _format_number(column: str) -> Column:
    """Format a number right-aligned, with two decimal places unless it is an integer."""
    is_integer = F.col(column) == F.rint(column)
    integer_text, decimal_text = (
        F.format_string(fmt, column) for fmt in ("%12.0f   ", "%15.2f")
    )
    return F.when(is_integer, integer_text).when(~is_integer, decimal_text)


def _json_quote(column: str) -> Column:
    """Encode the text as a single-line JSON string."""
    quoted = F.btrim(F.to_json(F.array(column)), F.lit("[]"))
    for code_point in _UNSAFE_CODE_POINTS:
        quoted = F.replace(
            quoted, F.lit(chr(code_point)), F.lit(f"\\u{code_point:04X}")
        )
    return F.when(F.col(column).isNotNull(), quoted)
