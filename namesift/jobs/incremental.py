"""Incremental loading of the scored analysis table in monthly batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.dates import SECONDS_PER_DAY, utc_day, utc_month
from namesift.operators.features import name_features
from namesift.operators.scoring import score_features
from namesift.sources.schemas import SCORED_ANALYSIS_SCHEMA
from namesift.sources.stored import BatchTable
from namesift.sources.tables import create_small_df

LEDGER_SCHEMA = "month date, delivered_rows bigint"


class MonthlyAnalysis:
    """Scored records with their features, stored in one batch per UTC month of `received_at`.

    Duplicates of a record share their `received_at`, so each month can be loaded independently.
    A ledger tracks the delivered row count of each loaded month, so a month is reloaded when more
    rows arrive for it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(spark, f"{path}/analysis", SCORED_ANALYSIS_SCHEMA)
        self.ledger = BatchTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def update(self, records: DataFrame) -> list[date]:
        """Load months that are new, incomplete or have new rows, and return them, oldest first."""
        pending = self.pending_months(records)
        months = [month for month, _ in pending]
        if months:
            self.load_months(records, months)
            entries = create_small_df(self.spark, pending, LEDGER_SCHEMA)
            self.ledger.write_several(
                entries, _month_batch_id(F.col("month")), _month_batch_ids(months)
            )
        return months

    def pending_months(self, records: DataFrame) -> list[tuple[date, int]]:
        """Return the start date and delivered row count of each month that needs loading."""
        delivered_counts = records.groupBy(utc_month("received_at")).count().collect()
        completed_ids = sorted(set(self.ledger.finished()) & set(self.table.finished()))
        loaded_counts = (
            self.ledger.read(completed_ids).collect() if completed_ids else []
        )
        return sorted(
            set(map(tuple, delivered_counts)) - set(map(tuple, loaded_counts))
        )

    def load_months(self, records: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the batches for the given month start dates, scanning the input once."""
        first_month, last_month = (
            F.lit(day.isoformat()).cast("date") for day in (min(months), max(months))
        )
        start, end = (
            F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
            for day in (first_month, F.add_months(last_month, 1))
        )
        batch_id = _month_batch_id(utc_day("received_at"))
        batch_ids = _month_batch_ids(months)
        # A range predicate on the raw column enables file skipping if files are clustered by time.
        in_range = (F.col("received_at") >= start) & (F.col("received_at") < end)
        batch_records = records.filter(in_range & batch_id.isin(batch_ids)).distinct()
        self.table.write_several(
            score_features(name_features(batch_records)), batch_id, batch_ids
        )

    def read(self) -> DataFrame:
        """Return all stored records."""
        return self.table.read()

    def daily_totals(self) -> DataFrame:
        """Return the record, empty-name and HIGH counts and total score per UTC day received."""
        return (
            self.read()
            .groupBy(utc_day("received_at").alias("received_day"))
            .agg(
                F.count("*").alias("n"),
                F.count_if("is_empty").alias("empty_n"),
                F.count_if(F.col("anomaly_category") == "HIGH").alias("high_n"),
                F.sum("anomaly_score").alias("score_sum"),
            )
        )


def _month_batch_id(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def _month_batch_ids(months: Sequence[date]) -> list[int]:
    return [month.year * 100 + month.month for month in months]
