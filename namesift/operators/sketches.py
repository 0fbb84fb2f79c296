"""Approximate name statistics that use fixed-size sketches to avoid shuffling the names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import null_if_empty
from namesift.functions.dates import utc_day
from namesift.functions.names import name_trimmed
from namesift.functions.scores import name_score
from namesift.operators.features import non_empty_names

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Per-task sketches are merged into this many groups first, so no single task merges all of them.
MERGE_GROUPS = 256


def approx_distinct_names(
    records: DataFrame, log_registers: int = HLL_LOG_REGISTERS
) -> DataFrame:
    """Count rows per UTC day received, and estimate daily and cumulative distinct names."""
    daily = records.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(null_if_empty(name_trimmed("name")), log_registers).alias(
            "sketch"
        ),
    )
    # This unpartitioned window holds one sketch per calendar day, regardless of the record count.
    cumulative_window = Window.orderBy("received_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumn(
        "to_date", F.hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "received_day",
        "n",
        _estimate_cardinality("sketch").alias("names_on_day"),
        _estimate_cardinality("to_date").alias("names_to_date"),
    )


def approx_frequent_names(
    df: DataFrame, column: str = "name", min_share: float = 0.001
) -> DataFrame:
    """Return names in at least `min_share` of the non-empty rows, with estimated count and score.

    There are no false negatives. Counts are never underestimated, and are overestimated by less
    than `min_share` / 2 of the rows, so names somewhat below the threshold may also be returned.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.00001 and 1")
    # A Misra-Gries sketch with k counters has an error of at most 3.5 / k of the row count.
    num_counters = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("group")
    sketches = (
        non_empty_names(df, column)
        .select("name_trimmed", merge_group)
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(name_trimmed, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_names = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged.select("rows", top_names.alias("name_trimmed", "estimated_n"))
        .filter(F.col("estimated_n") / F.col("rows") >= min_share)
        .select(
            "name_trimmed",
            "estimated_n",
            name_score("name_trimmed").alias("anomaly_score"),
        )
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    # An unmerged sketch uses an estimator that depends on input order.
    # Merging it with itself makes the estimate deterministic for a given set of names.
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))
