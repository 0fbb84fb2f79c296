"""Permanent deletion of erased records from the stored exports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.operators.corrections import latest_valid_corrections
from namesift.operators.joins import Lookup
from namesift.sources.exports import (
    ANALYSIS_FOLDER,
    HIGH_PRIORITY_FOLDER,
    load_analysis,
    run_concurrently,
    save,
)
from namesift.sources.stored import BatchTable
from namesift.workspace import reliable_checkpoint

EXPORTS = {"analysis": ANALYSIS_FOLDER, "high_priority": HIGH_PRIORITY_FOLDER}

RECEIPT_SCHEMA = (
    "record_id bigint, correction_id bigint, source_id bigint, removed_n bigint"
)
ACCOUNT_SCHEMA = "source_id bigint, before_n bigint, erased_records bigint, kept_n bigint, kept_length bigint"


def purge_erased_records(corrections: DataFrame, output: str) -> DataFrame:
    """Delete records whose latest valid correction is an erasure from both exports under `output`.

    Returns, per `folder` and source, the original row count, the number of records removed and
    totals for the retained rows.
    """
    spark = corrections.sparkSession
    # Blank out the new names: they are not needed here and must not end up in shuffle files.
    latest_corrections = latest_valid_corrections(
        corrections.withColumn("new_name", F.lit(""))
    )
    erasures = Lookup(
        latest_corrections.filter("is_deleted")["record_id", "correction_id"],
        ["record_id"],
    )

    def purge_export(label: str) -> DataFrame:
        job = ExportPurge(
            spark, f"{output}/{EXPORTS[label]}", f"{output}/purges/{label}"
        )
        return job.run(erasures).select(F.lit(label).alias("folder"), "*")

    summaries = run_concurrently(
        spark, *(partial(purge_export, label) for label in EXPORTS)
    )
    return reduce(DataFrame.unionByName, summaries)


class ExportPurge:
    """Rewrites one export without its erased rows, using a staged copy of the retained rows.

    A receipt is written once staging completes, and a summary is written to `accounts` once the
    export is rewritten and verified. A receipt without a summary therefore marks an interrupted
    purge, which the next run resumes from the staged copy. Complete it before exporting again.
    """

    def __init__(self, spark: SparkSession, export: str, path: str):
        self.spark = spark
        self.export = export
        self.staged = f"{path}/staged"
        self.receipts = BatchTable(spark, f"{path}/receipts", RECEIPT_SCHEMA)
        self.accounts = BatchTable(spark, f"{path}/accounts", ACCOUNT_SCHEMA)

    def run(self, erasures: Lookup) -> DataFrame:
        """Delete the erased records, including duplicates, and return the purge summary."""
        last_batch_id = max(self.receipts.finished(), default=-1)
        if last_batch_id not in (-1, *self.accounts.finished()):
            self._finish(
                last_batch_id,
                _build_erasure_lookup(self.receipts.read([last_batch_id])),
            )

        records = load_analysis(self.spark, self.export)
        matched = erasures.attach(records["record_id", "source_id"]).filter(
            _is_erased()
        )
        grouped = matched.groupBy("record_id", "correction_id", "source_id")
        receipt = reliable_checkpoint(grouped.agg(F.count("*").alias("removed_n")))
        matched_erasures = _build_erasure_lookup(receipt)
        if matched_erasures.row_count:
            save(
                matched_erasures.attach(records)
                .filter(~_is_erased())
                .drop("correction_id"),
                self.staged,
            )
        self.receipts.write(receipt, last_batch_id + 1)
        self._finish(last_batch_id + 1, matched_erasures)
        return self.accounts.read([last_batch_id + 1])

    def _finish(self, batch_id: int, erasures: Lookup) -> None:
        if erasures.row_count:
            save(load_analysis(self.spark, self.staged), self.export)
        retained = load_analysis(self.spark, self.export)
        post_purge_rows = erasures.attach(
            retained["record_id", "source_id", "name_length"]
        )
        summary = reliable_checkpoint(
            _summarize_purge(post_purge_rows, self.receipts.read([batch_id]))
        )
        if summary.filter(F.col("remaining_n") > 0).first():
            raise RuntimeError(f"erased records remain in {self.export}")
        self.accounts.write(summary, batch_id)
        # Truncate the staged copy so that it does not retain records that are erased later.
        save(retained.limit(0), self.staged)


def _build_erasure_lookup(receipt: DataFrame) -> Lookup:
    return Lookup(receipt["record_id", "correction_id"].distinct(), ["record_id"])


def _is_erased() -> Column:
    return F.col("correction_id").isNotNull()


def _summarize_purge(post_purge_rows: DataFrame, receipt: DataFrame) -> DataFrame:
    """Return purge metrics per source; `remaining_n` counts erased rows that are still present."""

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    retained_count = F.count("*") - F.count("removed_n")
    retained = post_purge_rows.select(
        "source_id", "name_length", _is_erased().alias("remains")
    )
    combined = retained.unionByName(receipt, allowMissingColumns=True)
    return combined.groupBy("source_id").agg(
        (retained_count + sum_or_zero("removed_n")).alias("before_n"),
        F.count("removed_n").alias("erased_records"),
        retained_count.alias("kept_n"),
        sum_or_zero("name_length").alias("kept_length"),
        F.count_if("remains").alias("remaining_n"),
    )
