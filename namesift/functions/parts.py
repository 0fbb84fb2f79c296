"""Checks for first, middle and last name columns, applied to raw, untrimmed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, any_true, as_column, null_if_empty
from namesift.functions.names import name_trimmed

NAME_PARTS = ("first_name", "middle_name", "last_name")
FIRST_AND_LAST = ("first_name", "last_name")


def name_has_space(*parts: ColumnOrName) -> Column:
    """Check whether any part contains an ASCII space; null if none does and a part is null."""
    return any_true(as_column(part).contains(" ") for part in parts)


def is_middle_initial(middle: ColumnOrName) -> Column:
    """Check whether the value is any single character plus a period; null for null input."""
    middle = as_column(middle)
    return middle.endswith(".") & (F.length(middle) == 2)


def middle_pattern_counts(middle: ColumnOrName) -> list[Column]:
    """Build the `initial_n`, `full_n` and `missing_n` aggregates, which sum to the row count."""
    is_initial = is_middle_initial(middle)
    return [
        F.count_if(is_initial).alias("initial_n"),
        F.count_if(~is_initial).alias("full_n"),
        F.count_if(as_column(middle).isNull()).alias("missing_n"),
    ]


def full_name(*parts: ColumnOrName) -> Column:
    """Concatenate the trimmed, non-empty parts with single spaces; null if there are none."""
    return null_if_empty(
        F.concat_ws(" ", *(null_if_empty(name_trimmed(part)) for part in parts))
    )
