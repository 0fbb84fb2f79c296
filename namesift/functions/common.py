"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column for an expression or a top-level column name, which may contain dots."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def comparable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can sort and hash, excluding any that contain maps or variants."""
    return [
        as_column(field.name) for field in df.schema if _is_comparable(field.dataType)
    ]


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL `OR`; null if none is true and at least one is null."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`; null when `total` is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
