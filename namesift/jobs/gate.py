"""A quality gate that validates each delivery of names before any of it is published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.dates import utc_day
from namesift.functions.scores import HIGH_SCORE, SUSPECT_SCORE, name_score
from namesift.operators.joins import Lookup
from namesift.operators.rows import deduplicate_records, where_computed
from namesift.sources.exports import save, save_all
from namesift.validation import require_no_input_overlap

# A delivery is all records from one source on one UTC day; a null source forms its own group.
DELIVERY_KEYS = ["source_id", "received_day"]


@dataclass(frozen=True)
class QualityGateResult:
    """The gate's output tables. Each record appears once, in either `published` or `quarantine`."""

    decisions: DataFrame
    published: DataFrame
    quarantine: DataFrame

    def account(self) -> DataFrame:
        """Return each delivery's decision with its published and quarantined record counts."""
        combined = self.decisions
        for table, df in (
            ("published", self.published),
            ("quarantine", self.quarantine),
        ):
            tagged = _with_received_day(df).select(
                *DELIVERY_KEYS, F.lit(table).alias("table")
            )
            combined = combined.unionByName(tagged, allowMissingColumns=True)
        return combined.groupBy(*DELIVERY_KEYS).agg(
            *(F.max(column).alias(column) for column in ("n", "suspect_n", "decision")),
            F.count_if(F.col("table") == "published").alias("published_n"),
            F.count_if(F.col("table") == "quarantine").alias("quarantined_n"),
        )


def evaluate_deliveries(records: DataFrame, min_suspects: int = 5) -> DataFrame:
    """Mark a delivery "held" if at least `min_suspects` and over half its records are suspect."""
    is_suspect = (name_score() >= SUSPECT_SCORE).alias("is_suspect")
    record_count = F.count("*")
    suspect_count = F.count_if("is_suspect")
    should_hold = (suspect_count >= min_suspects) & (2 * suspect_count > record_count)
    decision = F.when(should_hold, "held").otherwise("passed")
    return (
        deduplicate_records(_with_received_day(records), *DELIVERY_KEYS, is_suspect)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            record_count.alias("n"),
            suspect_count.alias("suspect_n"),
            decision.alias("decision"),
        )
    )


def apply_quality_gate(
    records: DataFrame, output: str, min_suspects: int = 5
) -> QualityGateResult:
    """Quarantine all records of held deliveries and any other HIGH records, and publish the rest.

    Quarantined rows include their score and a `reason`. Each folder under `output` is fully
    overwritten, so the job is safe to rerun after a failure at any point.
    """
    require_no_input_overlap(records, output)
    decisions = save(evaluate_deliveries(records, min_suspects), f"{output}/decisions")
    held_deliveries = decisions.filter(F.col("decision") == "held").select(
        *DELIVERY_KEYS, "decision"
    )
    is_held = F.col("decision") == "held"
    is_high = F.col("anomaly_score") >= HIGH_SCORE
    evaluated = (
        Lookup(held_deliveries, DELIVERY_KEYS, null_is_key=True)
        .attach(_with_received_day(records))
        .withColumn("anomaly_score", name_score())
        .withColumn(
            "reason", F.when(is_held, "held_delivery").when(is_high, "high_priority")
        )
    )
    published = where_computed(evaluated, F.col("reason").isNull())
    quarantined = where_computed(evaluated, F.col("reason").isNotNull())
    tables = {
        "published": published.select(records.columns).distinct(),
        "quarantine": quarantined.select(
            *records.columns, "anomaly_score", "reason"
        ).distinct(),
    }
    return QualityGateResult(decisions, **save_all(tables, output))


def _with_received_day(records: DataFrame) -> DataFrame:
    return records.withColumn("received_day", utc_day("received_at"))
