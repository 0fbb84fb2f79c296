"""Sigma clipping: iteratively remove length outliers until convergence.

A few pasted notes can inflate the standard deviation enough to mask milder outliers. Clipping drops
values above the bound, recomputes the bound from the rest, and repeats until it is stable.

Each pass keeps all lengths up to some limit, so every possible bound corresponds to a prefix of the
sorted lengths. Cumulative sums over the length counts give all of these bounds at once, and the
passes are then simulated on that small table. The data is not rescanned for each pass, and there is
no limit on the number of passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import as_column
from namesift.functions.moments import DEFAULT_NUM_STDDEVS, mean, moments, upper_bound
from namesift.functions.parts import NAME_PARTS
from namesift.operators.distributions import length_counts
from namesift.operators.features import non_empty_names
from namesift.operators.joins import Lookup
from namesift.operators.rows import deduplicate_records, append_zero_count_row
from namesift.validation import require_string_columns

# Floating-point tolerance, so that rounding error cannot drop a length equal to the bound.
TOLERANCE = 1e-9


def clip_lengths(
    counts: DataFrame, by: Sequence[str], num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Apply sigma clipping to the `length_counts` of each group.

    Returns one row per group: its size `n`; `kept`, the maximum length, bound and moments of the
    retained values; `dropped`, the distinct dropped lengths; and `pass_bounds`, the bound of each
    pass that dropped a value.
    """
    cumulative_window = Window.partitionBy(*by).orderBy("length")
    prefixes = counts.withColumn("sums", moments("length", "n", over=cumulative_window))
    prefixes = prefixes.withColumn("bound", upper_bound("sums", num_stddevs))
    is_unstable = _exceeds(F.col("length"), F.col("bound")).eqNullSafe(True)

    # Adding longer values never lowers the bound below a length that was within it. Clipping thus
    # cannot skip a length that is within its own prefix's bound, and converges at the longest one.
    groups = prefixes.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.max(F.when(~is_unstable, F.struct("length", "bound", "sums"))).alias("kept"),
        F.collect_list(F.when(is_unstable, F.struct("length", "bound"))).alias(
            "unstable"
        ),
    )
    dropped_prefixes = F.filter(
        "unstable", lambda prefix: prefix["length"] > F.col("kept.length")
    )
    groups = groups.withColumn("unstable", F.sort_array(dropped_prefixes, asc=False))

    def accumulate_bounds(bounds: Column, prefix: Column) -> Column:
        """Append the prefix's bound unless its length is already dropped. Expects longest first."""
        already_dropped = _exceeds(
            prefix["length"], F.try_element_at(bounds, F.lit(-1))
        )
        return F.when(already_dropped, bounds).otherwise(
            F.array_append(bounds, prefix["bound"])
        )

    pass_bounds = F.aggregate(
        "unstable", F.array().cast("array<double>"), accumulate_bounds
    )
    dropped = F.col("unstable.length").alias("dropped")
    return groups.select(*by, "n", "kept", dropped, pass_bounds.alias("pass_bounds"))


def clipped_length_bounds(
    df: DataFrame,
    columns: Sequence[str] = NAME_PARTS,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Return one row per column with statistics of its raw value lengths after sigma clipping."""
    require_string_columns(df, *columns)
    lengths = df.select(
        *(F.length(as_column(column)).alias(column) for column in columns)
    )
    unpivoted = lengths.unpivot([], None, "column_name", "length")
    counts = append_zero_count_row(
        length_counts(unpivoted, "length", ["column_name"]),
        column_name=F.explode(F.lit(list(columns))),
        length=F.lit(None),
    )
    return clip_lengths(counts, ["column_name"], num_stddevs).select(
        "column_name",
        F.size("pass_bounds").alias("rounds"),
        F.col("kept.sums.n").alias("kept_n"),
        (F.col("n") - F.col("kept.sums.n")).alias("dropped_n"),
        mean(F.col("kept.sums")).alias("avg_length"),
        F.col("kept.bound").alias("bound"),
        F.col("kept.length").alias("max_length"),
    )


def clipped_source_outliers(
    records: DataFrame, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Return each source's length outliers, with the clipping pass and bound that dropped them."""
    lengths = non_empty_names(records).select("record_id", "source_id", "name_length")
    deduplicated = deduplicate_records(lengths, "source_id", "name_length")
    counts = length_counts(deduplicated, "name_length", ["source_id"])
    dropped = clip_lengths(counts, ["source_id"], num_stddevs).select(
        "source_id", "pass_bounds", F.explode("dropped").alias("name_length")
    )
    passes_retained = F.size(
        F.filter("pass_bounds", lambda bound: ~_exceeds(F.col("name_length"), bound))
    )
    outlier_lengths = dropped.withColumn("dropped_round", passes_retained + 1).select(
        "source_id",
        "name_length",
        "dropped_round",
        F.element_at("pass_bounds", F.col("dropped_round")).alias("bound"),
    )
    lookup = Lookup(outlier_lengths, ["source_id", "name_length"], null_is_key=True)
    return lookup.attach(lengths, "inner").distinct()


def _exceeds(length: Column, bound: Column) -> Column:
    return length > bound + TOLERANCE
