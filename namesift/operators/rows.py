"""Deduplication, filtering and running totals that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName
from namesift.workspace import reliable_checkpoint


def deduplicate_records(
    records: DataFrame, *columns: ColumnOrName, by_sorting: bool = False
) -> DataFrame:
    """Select `record_id` and the given columns, dropping redelivered duplicates.

    Duplicates are identical in every column, so only the selected columns need to be shuffled, and
    duplicates within a partition are removed before the shuffle.

    `by_sorting` deduplicates by sorting instead of hashing. A downstream aggregate that sorts on
    the leading columns can then reuse the sort, with no hash table held in memory alongside it.
    """
    projected = records.select("record_id", *columns)
    if not by_sorting:
        return projected.distinct()
    dedup_window = Window.partitionBy(*projected.columns[1:], "record_id").orderBy(
        "record_id"
    )
    numbered = projected.withColumn("_copy", F.row_number().over(dedup_window))
    return numbered.filter(F.col("_copy") == 1).drop("_copy")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key; nulls sort lowest.

    Unlike a window, this reduces each partition to one row per key before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(df.columns)


def append_zero_count_row(counts: DataFrame, **keys: Column) -> DataFrame:
    """Append a row to `counts` with the given key values and zeros in all other columns.

    This leaves sums unchanged but ensures a report has its fixed rows even for empty input.
    """
    zeros = (
        keys.get(name, F.lit(0).cast(sql_type)) for name, sql_type in counts.dtypes
    )
    return counts.union(counts.sparkSession.range(1, numPartitions=1).select(*zeros))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as the score, evaluating them only once.

    Predicate pushdown moves an ordinary filter below the projection that defines its columns and
    inlines their expressions at every use. Exploding an array of at most one element keeps the same
    rows but stays above the projection. Apply filters that can be pushed down to the scan first.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, Column]
) -> DataFrame:
    """Add running totals of non-null integer expressions over a global ordering.

    A running total of 1 gives the row number. The table is range-partitioned and summed in
    parallel, with each partition offset by the total of those before it. `order_by` must have no
    ties.
    """
    partitioned = df.withColumns(dict(totals)).repartitionByRange(*order_by)
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = reliable_checkpoint(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    subtotals_df = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    subtotals = {row["_range"]: row for row in subtotals_df.collect()}
    num_partitions = max(subtotals, default=0) + 1

    def get_partition_offset(name: str) -> Column:
        increments = (
            subtotals[i][name] if i in subtotals else 0
            for i in range(num_partitions - 1)
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(increments, initial=0)
        )
        return F.expr(f"array({offsets})[_range]")

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: get_partition_offset(name) + F.sum(name).over(running_window)
        for name in totals
    }
    # Hash partitioning on `_range` would give some tasks several ranges and others none.
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
