"""Streaming jobs that track reviews and corrections of high-priority records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.scores import HIGH_SCORE
from namesift.operators.corrections import (
    CORRECTION_ORDER,
    latest_valid_corrections,
    mark_uncorrected,
)
from namesift.operators.rows import deduplicate_records
from namesift.operators.scoring import score_names, filter_by_min_score
from namesift.sources.stored import KeyedTable
from namesift.sources.tables import stream_files
from namesift.streaming.job import LARGE_STATE_SETTINGS, StreamJob, Writers
from namesift.streaming.redelivery import first_deliveries
from namesift.validation import require_non_glob_path

HIGH_PRIORITY_SCHEMA = "record_id bigint, anomaly_score int, received_at timestamp"
TIMELY_REVIEWS_SCHEMA = "record_id bigint, anomaly_score int, reviewed_at timestamp"
QUEUE_SCHEMA = "record_id bigint, name string, anomaly_score int, correction_id bigint, corrected_at timestamp"


class ReviewDelays(StreamJob):
    """Count the reviews made within `deadline` of each HIGH record's arrival.

    A review can be read arbitrarily long before its record, so the stream-stream join has no
    watermark. Both sides are buffered in the state store, and each micro-batch looks up only its
    own keys. The join is salted to avoid skew from heavily reviewed records: each record is
    replicated `num_salts` times and its reviews are hashed across the replicas. `num_salts` must
    not change between runs.
    """

    streamed_tables = ("name_records", "name_reviews")
    settings = LARGE_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = timedelta(hours=72),
        num_salts: int = 16,
    ):
        super().__init__(spark, path)
        require_non_glob_path(path)
        self.deadline_micros = deadline // timedelta(microseconds=1)
        self.pieces = num_salts
        self.urgent_path = f"{path}/urgent"
        self.timely_path = f"{path}/timely"

    def writers(self, records: DataFrame, reviews: DataFrame) -> Writers:
        high_priority = filter_by_min_score(records, HIGH_SCORE)
        high_priority = first_deliveries(
            high_priority["record_id", "anomaly_score", "received_at"], "record_id"
        )
        yield "urgent", high_priority.writeStream.format("parquet").option(
            "path", self.urgent_path
        )

        all_salts = F.explode(F.sequence(F.lit(0), F.lit(self.pieces - 1)))
        staged_records = stream_files(
            self.spark, self.urgent_path, HIGH_PRIORITY_SCHEMA
        )
        salt = F.pmod(F.hash("review_id"), F.lit(self.pieces)).alias("piece")
        delay_micros = F.unix_micros("reviewed_at") - F.unix_micros("received_at")
        timely_reviews = (
            reviews.select("record_id", salt, "reviewed_at")
            .join(staged_records.withColumn("piece", all_salts), ["record_id", "piece"])
            .filter(delay_micros.between(0, self.deadline_micros))
            .select("record_id", "anomaly_score", "reviewed_at")
        )
        yield "timely", timely_reviews.writeStream.format("parquet").option(
            "path", self.timely_path
        )

    def read(self) -> DataFrame:
        high_priority = self.spark.read.schema(HIGH_PRIORITY_SCHEMA).parquet(
            self.urgent_path
        )
        timely_reviews = self.spark.read.schema(TIMELY_REVIEWS_SCHEMA).parquet(
            self.timely_path
        )
        return (
            high_priority.unionByName(timely_reviews, allowMissingColumns=True)
            .groupBy("record_id", "anomaly_score")
            .agg(
                F.count("reviewed_at").alias("timely_reviews"),
                F.min("reviewed_at").alias("first_reviewed_at"),
            )
        )


class CorrectionQueue(StreamJob):
    """Maintain a table of HIGH records by applying corrections as upserts and deletes.

    The table orders record versions by correction time, so the stream is stateless and the cost
    of a micro-batch depends only on the corrections it contains.
    """

    streamed_tables = ("name_corrections",)
    static_tables = ("name_records",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.queue = KeyedTable(
            spark, f"{path}/queue", QUEUE_SCHEMA, ["record_id"], CORRECTION_ORDER
        )

    def writers(self, corrections: DataFrame, initial_records: DataFrame) -> Writers:
        if not self.queue.exists():
            high_priority = filter_by_min_score(initial_records, HIGH_SCORE)
            self.queue.create(
                mark_uncorrected(
                    deduplicate_records(high_priority, "name", "anomaly_score")
                )
            )
        yield "queue", corrections.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.queue.read().drop("corrected_at")

    def _apply(self, corrections: DataFrame, batch_id: int) -> None:
        latest_corrections = latest_valid_corrections(corrections).withColumnRenamed(
            "new_name", "name"
        )
        scored = score_names(latest_corrections)
        should_delete = F.col("is_deleted") | (F.col("anomaly_score") < HIGH_SCORE)
        self.queue.apply(scored.withColumn("is_deleted", should_delete), batch_id)
