"""The complete audit of a free-form name column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.functions.common import percent
from namesift.functions.scores import CATEGORIES, DEFAULT_PROFILE, ScoreProfile
from namesift.operators import listings
from namesift.operators.features import name_features
from namesift.operators.profile import ALL_METRICS, length_summary, metric_counts
from namesift.operators.scoring import high_priority, score_features
from namesift.sources.exports import (
    ANALYSIS_FOLDER,
    HIGH_PRIORITY_FOLDER,
    save,
    save_all,
)
from namesift.sources.tables import load_table
from namesift.validation import require_no_input_overlap, require_string_columns


@dataclass(frozen=True)
class NameAuditResult:
    """What an audit stored. Every table reads from the output folder, not from the input."""

    report: DataFrame
    flag_samples: DataFrame
    short_names: DataFrame
    long_names: DataFrame
    top_anomalies: DataFrame
    analysis: DataFrame
    high_priority: DataFrame


def audit_names(
    spark: SparkSession,
    *,
    output: str,
    table: str | None = None,
    path: str | None = None,
    column: str = "name",
    profile: ScoreProfile = DEFAULT_PROFILE,
) -> NameAuditResult:
    """Flag, profile, score and rank the names of a catalog table or Parquet path.

    The input is read once, to write the analysis. The HIGH rows, the summary and the candidates for
    examples are read from there, and the lists build on those, so nothing depends on a cache. Each
    folder under `output` is replaced whole, which makes a rerun safe after a stop at any point.
    """
    records = load_table(spark, table=table, path=path)
    require_string_columns(records, column, table=table or path)
    require_no_input_overlap(records, output)

    analysis = save(name_features(records, column), f"{output}/{ANALYSIS_FOLDER}")
    scored = score_features(analysis, profile)
    saved = save_all(
        {
            HIGH_PRIORITY_FOLDER: high_priority(scored),
            "summary": summary(scored),
            "example_candidates": listings.example_candidates(
                analysis, column, profile.max_length
            ),
        },
        output,
    )
    urgent, figures, candidates = saved.values()
    lengths = candidates.select("name", "name_length")
    overlong = listings.long_names(candidates, F.col("max_length")).select(
        lengths.columns
    )
    contenders = urgent if _top_anomalies_are_all_high(figures, profile) else scored
    lists = save_all(
        {
            "flag_samples": listings.flag_samples(candidates),
            "short_names": listings.sample_examples(listings.short_names(lengths)),
            "long_names": listings.sample_examples(overlong),
            "top_anomalies": listings.top_anomalies(contenders, column),
        },
        output,
    )
    # The summary was counted on the stored analysis, so its total is the number of rows read back.
    read_back = figures.filter(F.col("metric") == "total_records")
    read_back = read_back.withColumn("metric", F.lit("analysis_rows"))
    report = figures.union(read_back).union(
        _row_count_metric(urgent, "high_priority_rows")
    )
    return NameAuditResult(
        report=report, analysis=analysis, high_priority=urgent, **lists
    )


def summary(scored: DataFrame) -> DataFrame:
    """Size, quality metrics, lengths and non-empty categories as `metric`, `value` and `pct`."""
    categories = (
        F.count_if(F.col("anomaly_category") == c).alias(c) for c in CATEGORIES
    )
    figures = scored.agg(*metric_counts(), *length_summary(), *categories)
    rows = figures.withColumn("all_rows", F.col("total_records")).unpivot(
        "all_rows", figures.columns, "metric", "value"
    )
    metric = F.col("metric")
    share = F.when(metric.isin(*ALL_METRICS), percent("value", "all_rows")).alias("pct")
    empty_category = metric.isin(*CATEGORIES) & (F.col("value") == 0)
    return rows.filter(~empty_category).select(metric, "value", share)


def _top_anomalies_are_all_high(figures: DataFrame, profile: ScoreProfile) -> bool:
    """Whether the HIGH rows fill the list of the worst names, and outscore every other row."""
    if isinstance(profile.high_from, Column):
        return False
    enough = (F.col("metric") == "HIGH") & (
        F.col("value") >= listings.WORST_NAMES_SHOWN
    )
    return figures.filter(enough).first() is not None


def _row_count_metric(stored: DataFrame, metric: str) -> DataFrame:
    return stored.agg(
        F.lit(metric), F.count("*").cast("double"), F.lit(None).cast("double")
    )
