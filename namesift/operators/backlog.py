"""The history of the high-priority backlog, replayed from arrivals and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.dates import utc_day
from namesift.functions.scores import HIGH_SCORE, name_score
from namesift.operators.corrections import latest_valid_corrections
from namesift.operators.joins import Lookup
from namesift.operators.rows import (
    deduplicate_records,
    where_computed,
    with_running_totals,
)


def high_priority_backlog(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count opened, fixed, erased and still-open records for each UTC day the backlog changes.

    A record is open at the end of a day if it has arrived, is not erased, and its name as of that
    day scores HIGH. `avg_days_open` is the mean number of days since the records closed that day
    were last opened.
    """
    day = F.col("day")
    is_open = F.col("is_open")
    is_erased = F.col("is_erased")
    # A record has at most one state per day, regardless of the number of corrections.
    record_window = Window.partitionBy("record_id").orderBy("is_correction", "day")
    arrival_day = F.max(F.when(~F.col("is_correction"), day)).over(
        Window.partitionBy("record_id")
    )
    changes = (
        _daily_states(records, corrections)
        .withColumn("arrival", arrival_day)
        .dropna(subset="arrival")
        .withColumn("backlog_day", F.greatest(day, "arrival"))
        .withColumn("next_day", F.lead("backlog_day").over(record_window))
        .filter(~F.col("next_day").eqNullSafe(F.col("backlog_day")))
        .withColumn("was_open", F.lag(is_open, default=False).over(record_window))
        .filter(is_open != F.col("was_open"))
        .withColumn(
            "days", F.datediff("backlog_day", F.lag("backlog_day").over(record_window))
        )
    )
    daily_stats = changes.groupBy("backlog_day").agg(
        F.count_if(is_open).alias("opened_n"),
        F.count_if(~is_open & ~is_erased).alias("fixed_n"),
        F.count_if(is_erased).alias("erased_n"),
        F.avg(F.when(~is_open, F.col("days"))).alias("avg_days_open"),
    )
    net_change = F.col("opened_n") - F.col("fixed_n") - F.col("erased_n")
    return with_running_totals(
        daily_stats, ["backlog_day"], {"open_n": net_change}
    ).select(
        "backlog_day", "opened_n", "fixed_n", "erased_n", "open_n", "avg_days_open"
    )


def _daily_states(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each potentially open record's state on arrival and after each day's corrections."""
    with_day = corrections.withColumn("day", utc_day("corrected_at"))
    corrected = latest_valid_corrections(with_day, by=["day"]).select(
        "record_id",
        "day",
        (~F.col("is_deleted") & _is_high("new_name")).alias("is_open"),
        F.col("is_deleted").alias("is_erased"),
        F.lit(True).alias("is_correction"),
    )
    corrected_ids = corrections.select(
        "record_id", F.lit(True).alias("is_touched")
    ).distinct()
    arrivals = Lookup(corrected_ids, ["record_id"]).attach(
        records.select(
            "record_id", utc_day("received_at").alias("day"), _is_high("name")
        )
    )
    arrivals = where_computed(arrivals, F.col("is_open") | F.col("is_touched"))
    arrivals = deduplicate_records(arrivals, "day", "is_open")
    return corrected.union(arrivals.select("*", F.lit(False), F.lit(False)))


def _is_high(column: str) -> Column:
    return (name_score(column) >= HIGH_SCORE).alias("is_open")
