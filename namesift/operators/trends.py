"""Name quality trends over time. Records are deduplicated, and days and months are in UTC.

Window functions run over daily or per-length aggregates rather than raw records, so source skew
does not increase their partition sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import percent
from namesift.functions.dates import utc_day, utc_month
from namesift.functions.moments import DEFAULT_NUM_STDDEVS
from namesift.functions.names import name_length, name_trimmed
from namesift.functions.scores import SUSPECT_SCORE, name_score
from namesift.operators.distributions import length_counts
from namesift.operators.rows import deduplicate_records

# Percentage points by which a day must exceed its threshold, so a constant rate raises no alert.
ALERT_MARGIN = 0.0001


def daily_quality_trend(records: DataFrame, days: int = 7) -> DataFrame:
    """Return the suspect name rate per entry day, and its rolling rate over `days` calendar days."""
    dated = records.filter(F.col("entered_at").isNotNull())
    daily = _suspect_counts(dated, day=utc_day("entered_at"))
    # Explode each day's counts onto that day and the following ones to avoid an unpartitioned window.
    exploded = daily.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    is_same_day = F.col("lag") == 0
    n, suspect_n = (
        F.sum(F.when(is_same_day, F.col(column))) for column in ("n", "suspect_n")
    )
    trend = exploded.groupBy(F.date_add("day", "lag").alias("entered_day")).agg(
        n.alias("n"),
        suspect_n.alias("suspect_n"),
        percent(suspect_n, n).alias("suspect_pct"),
        percent(F.sum("suspect_n"), F.sum("n")).alias(f"suspect_pct_{days}d"),
    )
    return trend.filter(F.col("n").isNotNull())


def source_quality_alerts(
    records: DataFrame,
    days: int = 28,
    min_history: int = 7,
    num_stddevs: float = DEFAULT_NUM_STDDEVS,
) -> DataFrame:
    """Return the days on which a source's suspect name rate exceeds its rolling threshold.

    The threshold is the mean plus `num_stddevs` standard deviations over the previous `days` days.
    """
    valid_records = records.filter(F.col("source_id").isNotNull())
    daily = _suspect_counts(
        valid_records, source_id=F.col("source_id"), received_day=utc_day("received_at")
    ).withColumn("suspect_pct", percent("suspect_n", "n"))
    lookback = Window.partitionBy("source_id").orderBy(F.unix_date("received_day"))
    lookback = lookback.rangeBetween(-days, -1)
    threshold = (
        F.avg("suspect_pct").over(lookback)
        + F.stddev("suspect_pct").over(lookback) * num_stddevs
    )
    with_threshold = daily.drop("suspect_n").withColumns(
        {"history_days": F.count("*").over(lookback).cast("int"), "bound": threshold}
    )
    exceeds_threshold = F.col("suspect_pct") > F.col("bound") + ALERT_MARGIN
    return with_threshold.filter(
        exceeds_threshold & (F.col("history_days") >= min_history)
    )


def length_drift_by_source(records: DataFrame) -> DataFrame:
    """Compute the month-over-month Kolmogorov-Smirnov `distance` of each source's name lengths."""
    valid_records = records.filter(
        F.col("source_id").isNotNull() & F.col("name").isNotNull()
    )
    lengths = deduplicate_records(
        valid_records,
        "source_id",
        utc_month("received_at").alias("month"),
        name_length(name_trimmed("name")).alias("name_length"),
    )
    # Each month's counts are used twice: for that month, and as the baseline for the next.
    counts = length_counts(lengths, "name_length", ["source_id", "month"])
    aligned_counts = counts.withColumn("ahead", F.explode(F.lit([0, 1]))).select(
        "source_id",
        F.add_months("month", F.col("ahead")).alias("month_start"),
        "length",
        (F.col("n") * (1 - F.col("ahead"))).alias("n"),
        (F.col("n") * F.col("ahead")).alias("previous_n"),
    )
    month_window = Window.partitionBy("source_id", "month_start")
    cdf, previous_cdf = (
        F.try_divide(
            F.sum(column).over(month_window.orderBy("length")),
            F.sum(column).over(month_window),
        )
        for column in ("n", "previous_n")
    )
    return (
        aligned_counts.withColumn("gap", F.abs(cdf - previous_cdf))
        .filter(F.col("gap").isNotNull())
        .groupBy("source_id", "month_start")
        .agg(
            F.sum("n").alias("n"),
            F.sum("previous_n").alias("previous_n"),
            F.max("gap").alias("distance"),
        )
    )


def _suspect_counts(records: DataFrame, **keys: Column) -> DataFrame:
    is_suspect = (name_score() >= SUSPECT_SCORE).alias("suspect")
    deduped = deduplicate_records(
        records, *(key.alias(name) for name, key in keys.items()), is_suspect
    )
    return deduped.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if("suspect").alias("suspect_n")
    )
