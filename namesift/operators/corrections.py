"""Resolve the latest staff correction for each record and measure its effect on the score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import null_as_false
from namesift.functions.scores import DEFAULT_PROFILE, name_score
from namesift.operators.joins import Lookup
from namesift.operators.rows import latest_per_key, deduplicate_records

# When a record has multiple corrections, the one that sorts last by these columns takes precedence.
CORRECTION_ORDER = ("corrected_at", "correction_id")

# The category of a record that has not been inserted yet or has been erased.
ABSENT = "ABSENT"


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections with a null or unknown `change_kind`."""
    return corrections.filter(~null_as_false(_is_valid())).distinct()


def latest_valid_corrections(
    corrections: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid correction per record and group; `is_deleted` flags erasures."""
    valid = corrections.filter(_is_valid()).select(
        "record_id",
        *by,
        *CORRECTION_ORDER,
        (F.col("change_kind") == "erase").alias("is_deleted"),
        "new_name",
    )
    return latest_per_key(valid, ["record_id", *by], CORRECTION_ORDER)


def mark_uncorrected(records: DataFrame) -> DataFrame:
    """Set the correction ordering columns to null so that any correction takes precedence."""
    null_value = F.lit(None)
    return records.withColumns(
        {
            "corrected_at": null_value.cast("timestamp"),
            "correction_id": null_value.cast("long"),
        }
    )


def correction_outcomes(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the number of corrected records and total score change per category transition."""
    new_score = F.when(~F.col("is_deleted"), name_score("new_name")).alias("new_score")
    new_scores = latest_valid_corrections(corrections).select("record_id", new_score)
    new_scores = Lookup(new_scores, ["record_id"])
    # Join first so that only the corrected records are scored.
    corrected = new_scores.attach(records.select("record_id", "name"), "inner")
    old_scores = deduplicate_records(corrected, name_score().alias("old_score"))
    return (
        new_scores.rows.join(old_scores, "record_id", "left")
        .groupBy(
            _category_or_absent("old_score").alias("old_category"),
            _category_or_absent("new_score").alias("new_category"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("new_score") - F.col("old_score")).alias("score_change"),
        )
    )


def _is_valid() -> Column:
    return F.col("change_kind").isin("set", "erase")


def _category_or_absent(score_col: str) -> Column:
    return F.when(F.col(score_col).isNull(), ABSENT).otherwise(
        DEFAULT_PROFILE.category(score_col)
    )
