"""A stored table of scored names into which staff corrections are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.operators.corrections import (
    CORRECTION_ORDER,
    latest_valid_corrections,
    rejected_corrections,
    mark_uncorrected,
)
from namesift.operators.rows import deduplicate_records
from namesift.operators.scoring import score_names
from namesift.sources.exports import run_concurrently
from namesift.sources.schemas import TABLE_SCHEMAS
from namesift.sources.stored import BatchTable, KeyedTable

SCORED_NAMES_SCHEMA = (
    "record_id bigint, source_id bigint, name string, anomaly_score int, anomaly_category string, "
    "correction_id bigint, corrected_at timestamp"
)


class ScoredNamesTable:
    """One scored name per record. Tolerates out-of-order and replayed records and corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{path}/names", SCORED_NAMES_SCHEMA, ["record_id"], CORRECTION_ORDER
        )
        self.rejected = BatchTable(
            spark, f"{path}/rejected", TABLE_SCHEMAS["name_corrections"]
        )

    def add_records(self, records: DataFrame) -> None:
        """Insert records not yet in the table, with lower precedence than any correction.

        If a correction arrived before its record, the corrected name or deletion is preserved and
        only `source_id` is backfilled.
        """
        deduplicated = deduplicate_records(records, "source_id", "name")
        if not (self.table.exists() or self.table.changes.finished()):
            self.table.create(mark_uncorrected(score_names(deduplicated)))
            return
        existing = self.table.versions()
        inserts = mark_uncorrected(
            score_names(deduplicated.join(existing, "record_id", "left_anti"))
        )
        sources = deduplicated.select("record_id", "source_id").dropna()
        missing_source = existing.filter(
            "source_id IS NULL AND correction_id IS NOT NULL"
        )
        backfilled = missing_source.drop("source_id", "changed_in").join(
            sources, "record_id"
        )
        changes = backfilled.unionByName(inserts.withColumn("is_deleted", F.lit(False)))
        self.table.apply(changes, self.table.next_batch())

    def merge(self, corrections: DataFrame) -> None:
        """Upsert or delete the corrected records, and append invalid corrections to `rejected`."""
        run_concurrently(
            self.spark,
            lambda: self._apply(corrections),
            lambda: self._set_aside(corrections),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted records; `correction_id` is null for those never corrected."""
        return self.table.read().drop("corrected_at")

    def last_merge(self) -> DataFrame:
        """Count the records that the latest merge upserted (`renamed`) and deleted (`erased`)."""
        is_deleted = F.col("is_deleted")
        counts = F.count_if(~is_deleted).alias("renamed"), F.count_if(is_deleted).alias(
            "erased"
        )
        return self.table.changes.read_newest().agg(*counts)

    def _apply(self, corrections: DataFrame) -> None:
        version = F.struct(*CORRECTION_ORDER)
        # Include tombstones: a later "set" restores a deleted record with its source.
        existing = self.table.versions().select(
            "record_id", "source_id", version.alias("stored")
        )
        latest_corrections = latest_valid_corrections(corrections)
        # The outer join cannot broadcast a small set of corrections, but this semi join can, which
        # avoids shuffling the table.
        affected = existing.join(latest_corrections, "record_id", "left_semi")
        changes = (
            latest_corrections.join(affected, "record_id", "left")
            .filter(F.col("stored").isNull() | (version > F.col("stored")))
            .withColumnRenamed("new_name", "name")
        )
        self.table.apply(score_names(changes), self.table.next_batch())

    def _set_aside(self, corrections: DataFrame) -> None:
        batch_ids = self.rejected.finished()
        existing = self.rejected.read(batch_ids)
        new_rejects = rejected_corrections(corrections).join(
            existing, "correction_id", "left_anti"
        )
        self.rejected.write(new_rejects, max(batch_ids, default=-1) + 1)
