"""Normalize and parse free-form names so that the checks give reliable results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.characters import TITLES
from namesift.functions.common import as_column, null_if_empty
from namesift.functions.names import title_pattern
from namesift.functions.parts import is_middle_initial
from namesift.functions.scores import name_score
from namesift.functions.text import WORD_SEPARATOR_PATTERN, clean_name
from namesift.validation import require_string_columns


def cleaned_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Add `name_clean` (null if empty after cleaning), `changed`, `old_score` and `new_score`."""
    require_string_columns(df, column)
    cleaned = (
        df.withColumn("name_clean", clean_name(column))
        .withColumn("name_clean", null_if_empty(F.col("name_clean")))
        .withColumn("changed", ~F.col("name_clean").eqNullSafe(as_column(column)))
        .withColumn("old_score", name_score(column))
    )
    new_score = F.when(F.col("changed"), name_score("name_clean")).otherwise(
        F.col("old_score")
    )
    return cleaned.withColumn("new_score", new_score)


def split_full_names(
    df: DataFrame, column: str = "name", titles: Sequence[str] = TITLES
) -> DataFrame:
    """Add `title`, `first_name`, `middle_name`, `last_name` and `is_middle_initial`.

    Names with a comma are parsed as "Last, First Middle", others as "First Middle Last". Missing
    parts are null. Suffixes and particles such as "van" get no special handling.
    """
    require_string_columns(df, column)
    normalized, title, words, given, remainder, last = (
        F.col(col_name)
        for col_name in ("_spaced", "_title", "_words", "_given", "_others", "_last")
    )
    has_comma = words.contains(",")
    before_comma = F.substring_index(words, ",", 1)
    first = F.substring_index(given, " ", 1)
    temp_cols = {
        "_spaced": F.trim(
            F.regexp_replace(as_column(column), WORD_SEPARATOR_PATTERN, " ")
        ),
        "_title": F.regexp_extract(normalized, title_pattern(titles), 0),
        "_words": _substring_after(normalized, F.length(title)),
        "_given": F.when(
            has_comma, _substring_after(words, F.length(before_comma) + 1)
        ).otherwise(words),
        "_others": _substring_after(given, F.length(first)),
        "_last": F.when(has_comma, F.rtrim(before_comma)).otherwise(
            F.substring_index(remainder, " ", -1)
        ),
    }
    for col_name, value in temp_cols.items():
        df = df.withColumn(col_name, value)

    before_last = F.rtrim(F.left(remainder, F.length(remainder) - F.length(last)))
    parts = {
        "title": title,
        "first_name": first,
        "middle_name": F.when(has_comma, remainder).otherwise(before_last),
        "last_name": last,
    }
    parsed = df.withColumns(
        {part: null_if_empty(value) for part, value in parts.items()}
    )
    return parsed.drop(*temp_cols).withColumn(
        "is_middle_initial", is_middle_initial("middle_name")
    )


def _substring_after(text: Column, prefix_length: Column) -> Column:
    """Drop the first `prefix_length` characters and trim leading spaces."""
    return F.ltrim(F.substr(text, prefix_length + 1))
