"""Name anomaly scoring and score summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import sum_columns
from namesift.functions.names import feature_columns, name_trimmed
from namesift.functions.scores import (
    DEFAULT_PROFILE,
    HIGH_SCORE,
    Rule,
    ScoreProfile,
    category_counts,
    name_rules,
    name_score,
    total_score,
)
from namesift.operators.features import name_features
from namesift.operators.joins import with_source
from namesift.operators.rows import where_computed, append_zero_count_row
from namesift.validation import require_string_columns


def with_score(features: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `anomaly_score` to a DataFrame of name features, using the default or given rules."""
    score = DEFAULT_PROFILE.score_column if rules is None else total_score(rules)
    return features.withColumn("anomaly_score", score)


def with_category(
    scored: DataFrame, profile: ScoreProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `anomaly_category` to a DataFrame that has `anomaly_score`."""
    return scored.withColumn("anomaly_category", profile.category_column)


def score_features(
    features: DataFrame, profile: ScoreProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add score and category to a DataFrame of name features."""
    return with_category(
        features.withColumn("anomaly_score", profile.score_column), profile
    )


def score_names(
    df: DataFrame, column: str = "name", profile: ScoreProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add score and category for a column of raw names, without adding the feature columns."""
    require_string_columns(df, column)
    if profile is DEFAULT_PROFILE:
        score = name_score(column)
    else:
        score = total_score(profile.rules(feature_columns(column)))
    return with_category(df.withColumn("anomaly_score", score), profile)


def filter_by_min_score(
    df: DataFrame, min_score: int, column: str = "name"
) -> DataFrame:
    """Return rows whose default score is at least `min_score`, with score and category added."""
    return where_computed(score_names(df, column), F.col("anomaly_score") >= min_score)


def high_priority(scored: DataFrame, category: str = "HIGH") -> DataFrame:
    """Return the scored rows in `category`, keeping all columns."""
    return where_computed(scored, F.col("anomaly_category") == category)


def high_priority_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Score raw names and return the HIGH rows, computing features for those rows only."""
    high_scoring = filter_by_min_score(df, HIGH_SCORE, column).drop(
        "anomaly_score", "anomaly_category"
    )
    return score_features(name_features(high_scoring, column))


def anomaly_distribution(scored: DataFrame) -> DataFrame:
    """Return the row count `n` for each category present, sorted alphabetically."""
    counts = scored.groupBy("anomaly_category").agg(F.count("*").alias("n"))
    return counts.orderBy("anomaly_category")


def rule_contributions(df: DataFrame, column: str = "name") -> DataFrame:
    """Count how often each default rule fires, fires alone, and raises a row's category."""
    rules = name_rules(column)
    # Grouping leaves at most 2^7 rule combinations, so the cost after the scan is negligible.
    combinations = df.groupBy(*(rule.fired.alias(rule.name) for rule in rules)).count()
    rules = [rule._replace(fired=F.col(rule.name)) for rule in rules]
    rule_structs = F.array(
        *(
            F.struct(F.lit(r.name), r.fired.alias("fired"), F.lit(r.weight))
            for r in rules
        )
    )
    per_rule = append_zero_count_row(combinations).select(
        "count",
        total_score(rules).alias("score"),
        sum_columns(rule.fired.cast("int") for rule in rules).alias("rules_fired"),
        F.inline(rule_structs).alias("rule_name", "fired", "weight"),
    )

    fired_count = F.when(F.col("fired"), F.col("count")).otherwise(0)
    category = DEFAULT_PROFILE.category
    changes_category = category("score") != category(F.col("score") - F.col("weight"))
    return per_rule.groupBy("rule_name").agg(
        F.sum(fired_count).alias("fired_n"),
        F.sum(fired_count * F.col("weight")).alias("points"),
        F.sum(F.when(F.col("rules_fired") == 1, fired_count).otherwise(0)).alias(
            "alone_n"
        ),
        F.sum(F.when(changes_category, fired_count).otherwise(0)).alias("decisive_n"),
    )


def category_rollup(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Roll up severity counts by market and channel, by market, and overall, labelled by `grain`.

    A distinct count under a rollup would shuffle every name once per grain. Instead, flag each
    name's first row per market and its first row overall, then sum the flags.
    """
    name_counts = (
        with_source(records, sources, "market", "channel")
        .groupBy("market", "channel", name_trimmed("name").alias("name"))
        .count()
    )
    # Each name has one row per market and channel here, regardless of its frequency.
    name_window = Window.partitionBy("name").orderBy("market")
    row_num = F.row_number().over(name_window)
    first_row_flags = {
        "in_market": row_num == F.rank().over(name_window),
        "in_table": row_num == 1,
    }
    is_non_empty = F.col("name") != ""
    partial_counts = (
        score_names(name_counts.withColumns(first_row_flags))
        .groupBy("market", "channel", "anomaly_score", "anomaly_category")
        .agg(
            F.sum("count").alias("rows"),
            F.count_if(is_non_empty).alias("in_channel"),
            *(
                F.count_if(is_non_empty & F.col(flag)).alias(flag)
                for flag in first_row_flags
            ),
        )
    )

    def select_by_grain(
        channel: Column | str, market: Column | str, overall: Column | str
    ) -> Column:
        level = F.grouping_id()
        return F.when(level == 0, channel).when(level == 1, market).otherwise(overall)

    totals = partial_counts.rollup("market", "channel").agg(
        select_by_grain("channel", "market", "all").alias("grain"),
        F.sum("rows").alias("n"),
        *category_counts(weight=F.col("rows")),
        (F.sum(F.col("rows") * F.col("anomaly_score")) / F.sum("rows")).alias(
            "avg_score"
        ),
        select_by_grain(*map(F.sum, ("in_channel", "in_market", "in_table"))).alias(
            "distinct_names"
        ),
    )
    return totals.select(
        "grain", *(column for column in totals.columns if column != "grain")
    )
