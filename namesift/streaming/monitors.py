"""Streaming jobs that maintain running aggregates and publish them after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.dates import utc_hour
from namesift.functions.parts import middle_pattern_counts
from namesift.functions.scores import name_score
from namesift.operators.features import name_features
from namesift.operators.joins import with_source
from namesift.operators.outliers import length_statistics
from namesift.operators.profile import ALL_METRICS, metric_counts, unpivot_metric_counts
from namesift.operators.scoring import with_category
from namesift.sources.stored import BatchTable, KeyedTable
from namesift.streaming.job import LARGE_STATE_SETTINGS, StreamJob, Writers
from namesift.streaming.redelivery import first_deliveries

PROFILE_SCHEMA = (
    "channel string, metric string, n bigint, total_records bigint, pct double"
)
HOURS_SCHEMA = (
    "hour_start timestamp, anomaly_category string, n bigint, score_sum bigint"
)
PART_STATISTICS_SCHEMA = (
    "source_id bigint, n bigint, first_name_avg double, first_name_bound double, "
    "last_name_avg double, last_name_bound double, initial_n bigint, full_n bigint, "
    "missing_n bigint"
)


class ChannelProfile(StreamJob):
    """Maintain a cumulative data quality profile per channel, including redelivered rows."""

    static_tables = ("name_sources",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.published = BatchTable(spark, f"{path}/profile", PROFILE_SCHEMA)

    def writers(self, records: DataFrame, sources: DataFrame) -> Writers:
        def publish_profile(counts: DataFrame, batch_id: int) -> None:
            totals = (
                F.sum(column).alias(column)
                for column in ("total_records", *ALL_METRICS)
            )
            channel_counts = (
                with_source(counts, sources, "channel").groupBy("channel").agg(*totals)
            )
            self.published.write(
                unpivot_metric_counts(channel_counts, ["channel"]), batch_id
            )

        # State is keyed by source, so only a few aggregated rows are joined to the sources table.
        source_counts = (
            name_features(records).groupBy("source_id").agg(*metric_counts())
        )
        yield "profile", source_counts.writeStream.outputMode("complete").foreachBatch(
            publish_profile
        )

    def read(self) -> DataFrame:
        return self.published.read_newest()


class HourlyCategories(StreamJob):
    """Count records and sum scores by UTC entry hour and category, including late arrivals."""

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keys = ["hour_start", "anomaly_category"]
        self.hours = KeyedTable(spark, f"{path}/hours", HOURS_SCHEMA, keys)

    def writers(self, records: DataFrame) -> Writers:
        scores = records.filter(F.col("entered_at").isNotNull()).select(
            "record_id",
            utc_hour("entered_at").alias("hour_start"),
            name_score().alias("anomaly_score"),
        )
        totals = (
            with_category(first_deliveries(scores, "record_id"))
            .groupBy(*self.hours.keys)
            .agg(F.count("*").alias("n"), F.sum("anomaly_score").alias("score_sum"))
        )
        yield "hours", totals.writeStream.outputMode("update").foreachBatch(
            self.hours.apply
        )

    def read(self) -> DataFrame:
        return self.hours.read()


class PartStatistics(StreamJob):
    """Maintain mean name lengths, outlier bounds and middle-name pattern counts per source."""

    streamed_tables = ("people",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.published = BatchTable(spark, f"{path}/statistics", PART_STATISTICS_SCHEMA)

    def writers(self, people: DataFrame) -> Writers:
        source_stats = people.groupBy("source_id").agg(
            F.count("*").alias("n"),
            *length_statistics(),
            *middle_pattern_counts("middle_name"),
        )
        writer = source_stats.writeStream.outputMode("complete")
        yield "statistics", writer.foreachBatch(self.published.write)

    def read(self) -> DataFrame:
        return self.published.read_newest()
