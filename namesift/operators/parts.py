"""Features and summaries of names stored in first, middle and last name columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import as_column, percent
from namesift.functions.parts import (
    NAME_PARTS,
    is_middle_initial,
    middle_pattern_counts,
    name_has_space,
)
from namesift.validation import require_string_columns

# Report labels for the three middle-name count columns.
MIDDLE_PATTERN_LABELS = {
    "initial_n": "Middle Initial",
    "full_n": "Full Middle Name",
    "missing_n": "Missing Middle Name",
}

MAX_PLAUSIBLE_AGE = 119


def part_lengths(df: DataFrame, columns: Sequence[str] = NAME_PARTS) -> DataFrame:
    """Add `<column>_length` for each column, counted in code points including spaces."""
    require_string_columns(df, *columns)
    return df.withColumns(
        {f"{column}_length": F.length(as_column(column)) for column in columns}
    )


def part_features(
    df: DataFrame,
    first_col: str = "first_name",
    middle_col: str = "middle_name",
    last_col: str = "last_name",
) -> DataFrame:
    """Add `name_has_space`, the three length columns and `is_middle_initial`."""
    require_string_columns(df, first_col, middle_col, last_col)
    df_with_flag = df.withColumn(
        "name_has_space", name_has_space(first_col, middle_col, last_col)
    )
    df_with_lengths = part_lengths(df_with_flag, (first_col, middle_col, last_col))
    return df_with_lengths.withColumn(
        "is_middle_initial", is_middle_initial(middle_col)
    )


def names_with_spaces(df: DataFrame, columns: Sequence[str] = NAME_PARTS) -> DataFrame:
    """Return the name columns of rows where any of them contains a space, keeping duplicates."""
    require_string_columns(df, *columns)
    return df.filter(name_has_space(*columns)).select(*map(as_column, columns))


def middle_name_patterns(df: DataFrame, middle_col: str = "middle_name") -> DataFrame:
    """Return the row count `n` per middle-name `pattern`: always three rows, including zeros."""
    require_string_columns(df, middle_col)
    return unpivot_middle_pattern_counts(df.agg(*middle_pattern_counts(middle_col)))


def unpivot_middle_pattern_counts(counts: DataFrame) -> DataFrame:
    """Unpivot one row of `middle_pattern_counts` into three rows of `pattern` and `n`."""
    labelled = counts.withColumnsRenamed(MIDDLE_PATTERN_LABELS)
    return labelled.unpivot([], list(MIDDLE_PATTERN_LABELS.values()), "pattern", "n")


def middle_patterns_by_age(people: DataFrame) -> DataFrame:
    """Count middle-name patterns per age decade; missing or implausible ages get a null decade."""
    age = F.col("age")
    decade = F.when(age.between(0, MAX_PLAUSIBLE_AGE), age - age % 10).cast("int")
    counts = people.groupBy(decade.alias("age_decade")).agg(
        F.count("*").alias("n"), *middle_pattern_counts("middle_name")
    )
    return counts.withColumn("initial_pct", percent("initial_n", "n"))
