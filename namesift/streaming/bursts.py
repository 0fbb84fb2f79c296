"""Detect accounts that submit bursts of suspect names, a sign of bots or broken forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namesift.functions.dates import time_bucket
from namesift.functions.scores import SUSPECT_SCORE
from namesift.operators.scoring import filter_by_min_score
from namesift.sources.stored import KeyedTable
from namesift.streaming.job import LARGE_STATE_SETTINGS, StreamJob, Writers
from namesift.streaming.redelivery import first_deliveries

PARTIAL_SESSIONS_SCHEMA = "person_id bigint, slot bigint, first_at timestamp, last_at timestamp, n bigint, max_score int"


class BadNameBursts(StreamJob):
    """Group each account's suspect records into sessions with gaps of at most `gap_seconds`.

    Sessions never close, since a late record may still extend one or merge two, so Spark's session
    windows would have to rewrite all of them in every batch. Records in the same time bucket of
    `gap_seconds` always share a session, so the streaming state holds one partial session per
    account and bucket instead. Each batch writes only the partial sessions it changes, without
    reading the stored table, and `read` merges adjacent ones.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 600):
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds
        self.pieces = KeyedTable(
            spark, f"{path}/pieces", PARTIAL_SESSIONS_SCHEMA, ["person_id", "slot"]
        )

    def writers(self, records: DataFrame) -> Writers:
        eligible_records = records.dropna(subset=["person_id", "entered_at"])
        suspect_records = filter_by_min_score(eligible_records, SUSPECT_SCORE)
        suspect_records = suspect_records.select(
            "record_id", "person_id", "entered_at", "anomaly_score"
        )
        bucket = time_bucket("entered_at", self.gap_seconds).alias("slot")
        partial_sessions = (
            first_deliveries(suspect_records, "record_id")
            .groupBy("person_id", bucket)
            .agg(
                F.min("entered_at").alias("first_at"),
                F.max("entered_at").alias("last_at"),
                F.count("*").alias("n"),
                F.max("anomaly_score").alias("max_score"),
            )
        )
        yield "pieces", partial_sessions.writeStream.outputMode("update").foreachBatch(
            self.pieces.apply
        )

    def read(self, min_records: int = 3) -> DataFrame:
        """Return the bursts: sessions with at least `min_records` records."""
        return merge_partial_sessions(self.pieces.read(), self.gap_seconds).filter(
            F.col("n") >= min_records
        )


def merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each account's partial sessions that are at most `gap_seconds` apart.

    Skew is limited because even the busiest account has at most one row per time bucket.
    """
    account_window = Window.partitionBy("person_id").orderBy("first_at")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(account_window)
    )
    is_session_start = F.coalesce(gap_micros > gap_seconds * 1_000_000, F.lit(True))
    return (
        partial_sessions.withColumn("opens_run", is_session_start)
        .withColumn("run", F.count_if("opens_run").over(account_window))
        .groupBy("person_id", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
            F.max("max_score").alias("max_score"),
        )
        .drop("run")
    )
