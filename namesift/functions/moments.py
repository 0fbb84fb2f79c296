"""Mean, standard deviation and outlier threshold of integers, computed from exact sums.

Floating-point aggregates vary in their last digits with partition merge order, which can move a
length across a threshold between runs. The count, sum and sum of squares are exact, so results
are deterministic regardless of partitioning or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column

# A length more than this many standard deviations above the mean is an outlier.
DEFAULT_NUM_STDDEVS = 2.0


def moments(
    value: ColumnOrName,
    weight: ColumnOrName | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Aggregate non-null integers, each counted `weight` times, to `(n, total, squares)`."""
    value = as_column(value).cast("long")
    if weight is None:
        sums = [F.count(value), F.sum(value), F.sum(value * value)]
    else:
        frequency = F.when(value.isNotNull(), as_column(weight)).otherwise(0)
        sums = [
            F.sum(frequency),
            F.sum(frequency * value),
            F.sum(frequency * value * value),
        ]
    n, total, squares = sums if over is None else (agg.over(over) for agg in sums)
    return F.struct(n.alias("n"), total.alias("total"), squares.alias("squares"))


def mean(sums: ColumnOrName) -> Column:
    """Compute the mean from a `moments` struct; null if there are no values."""
    sums = as_column(sums)
    return F.try_divide(sums["total"], sums["n"])


def stddev(sums: ColumnOrName) -> Column:
    """Compute the sample standard deviation from a `moments` struct; null if n < 2."""
    sums = as_column(sums)
    count = sums["n"].cast("double")
    n, total, squares = (
        sums[field].cast("decimal(19,0)") for field in ("n", "total", "squares")
    )
    variance_numerator = (n * squares - total * total).cast("double")
    return F.sqrt(F.try_divide(variance_numerator, count * (count - 1)))


def upper_bound(sums: ColumnOrName, num_stddevs: float = DEFAULT_NUM_STDDEVS) -> Column:
    """Return the mean plus `num_stddevs` standard deviations; null if n < 2."""
    return mean(sums) + stddev(sums) * num_stddevs
