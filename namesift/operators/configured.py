"""Scoring configured by a table of score profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.scores import SCORED_FEATURES, ScoreProfile
from namesift.operators.joins import with_source
from namesift.operators.rows import where_computed
from namesift.operators.scoring import score_features, score_names


def configured_scores(
    records: DataFrame, sources: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Score each record with its source's profile, or with the defaults and a null `profile_id`."""
    with_profile_id = with_source(records, sources, "profile_id").withColumnRenamed(
        "profile_id", "wanted"
    )
    with_profile = with_profile_id.join(
        profiles, F.col("wanted") == F.col("profile_id"), "left"
    )
    scored = score_names(with_profile, profile=ScoreProfile.from_columns())
    return scored.select(
        *records.columns, "profile_id", "anomaly_score", "anomaly_category"
    )


def profile_category_shifts(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each profile, count the rows (`n`) per pair of default category and profile category.

    Names are first aggregated to one row per combination of scored features, a few thousand rows
    regardless of input size. These are hashed into buckets and the profiles are replicated to every
    bucket for the join, so neither table is processed by a single task.
    """
    combinations = score_features(
        features.groupBy(*SCORED_FEATURES).count()
    ).withColumnRenamed("anomaly_category", "default_category")
    num_buckets = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = combinations.withColumn(
        "task", F.pmod(F.hash(*SCORED_FEATURES), F.lit(num_buckets))
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    joined = bucketed.join(
        profiles.withColumn("task", bucket_ids).hint("merge"), "task"
    )
    category = F.col("anomaly_category").alias("profile_category")
    return (
        score_features(joined, ScoreProfile.from_columns())
        .groupBy("profile_id", "profile_name", "default_category", category)
        .agg(F.sum("count").alias("n"))
    )


def category_changes(features: DataFrame, profile: ScoreProfile) -> DataFrame:
    """Return rows whose category under `profile` differs from the default, with the old and new
    scores and categories."""
    baseline = score_features(features).withColumnsRenamed(
        {"anomaly_score": "old_score", "anomaly_category": "old_category"}
    )
    rescored = score_features(baseline, profile).withColumnsRenamed(
        {"anomaly_score": "new_score", "anomaly_category": "new_category"}
    )
    return where_computed(rescored, F.col("old_category") != F.col("new_category"))
