"""Ingestion of new person records from raw CSV lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.parts import NAME_PARTS, is_middle_initial, name_has_space
from namesift.operators.parsing import PERSON_FIELDS, parse_person_lines
from namesift.sources.exports import save, save_all
from namesift.validation import require_no_input_overlap


@dataclass(frozen=True)
class IngestionResult:
    """The stored `people` and `quarantine` tables, and each input line's status in `lines`."""

    people: DataFrame
    quarantine: DataFrame
    lines: DataFrame


def ingest_person_lines(lines: DataFrame, output: str) -> IngestionResult:
    """Write valid lines as typed person records with quality flags, and quarantine invalid lines.

    The quarantine keeps file name, line number and text, so that the sender can be told what to
    fix. All tables are fully overwritten, so a rerun creates no duplicates.
    """
    require_no_input_overlap(lines, output)
    status = F.col("status")
    is_invalid = status.isin("malformed", "bad_age")
    flags = {
        "name_has_space": name_has_space(*NAME_PARTS),
        "is_middle_initial": is_middle_initial("middle_name"),
    }
    parsed = parse_person_lines(lines).withColumns(
        {**flags, "line_text": F.when(is_invalid, F.col("line_text"))}
    )
    # Parsing costs more than writing, so materialize the parsed lines once for all three outputs.
    parsed = save(parsed, f"{output}/parsed_lines")
    saved = save_all(
        {
            "people": parsed.filter(status == "loaded").select(
                "line_id", *PERSON_FIELDS, *flags
            ),
            "quarantine": parsed.filter(is_invalid).select(*lines.columns, status),
        },
        output,
    )
    return IngestionResult(
        lines=parsed.select("line_id", status, *PERSON_FIELDS, *flags), **saved
    )
