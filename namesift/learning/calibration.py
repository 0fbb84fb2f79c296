"""Anomaly score calibration against review labels: weights, thresholds and false negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.names import name_key
from namesift.functions.scores import HIGH_SCORE, SUSPECT_SCORE, name_rules, name_score
from namesift.functions.text import WORD_SEPARATOR_PATTERN
from namesift.learning.logistic import fit_logistic_model
from namesift.operators.joins import with_source
from namesift.operators.reviews import confusion_by_threshold, labelled_records
from namesift.operators.rows import where_computed
from namesift.operators.scoring import score_names
from namesift.sources.tables import create_small_df

# The number of standard errors on each side of a 95% confidence interval.
Z_SCORE_95 = 1.96


def learned_rule_weights(
    records: DataFrame, reviews: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a logistic regression and return each rule's odds ratio for an invalid label."""
    rules = name_rules()
    rule_flags = (rule.fired.alias(rule.name) for rule in rules)
    labelled = labelled_records(
        records.select("record_id", "name"), reviews, *rule_flags
    )
    model = fit_logistic_model(
        labelled, [rule.name for rule in rules], "is_invalid", penalty
    )
    terms = [
        (term, model.support[term], weight)
        for term, weight in model.coefficients.items()
    ]
    weights = create_small_df(
        records.sparkSession, terms, "term string, fired_n bigint, weight double"
    )
    return weights.select("term", "fired_n", F.exp("weight").alias("odds_ratio"))


def learned_market_cutoffs(
    records: DataFrame, reviews: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the lowest score threshold that maximizes F1 for each market with an invalid name.

    `default_f1` is the market's baseline F1 when only the HIGH category is flagged.
    """
    names = records.select("record_id", "name", "source_id")
    labelled = labelled_records(
        names, reviews, "source_id", name_score().alias("anomaly_score")
    )
    confusion = confusion_by_threshold(
        with_source(labelled, sources, "market"), ["market"]
    )
    true_pos = F.col("true_pos")
    threshold = F.col("threshold")
    actual_pos = true_pos + F.col("false_neg")
    predicted_pos = true_pos + F.col("false_pos")
    f1 = true_pos * 2 / (predicted_pos + actual_pos)
    return (
        confusion.filter(actual_pos > 0)
        .groupBy("market")
        .agg(
            F.max(predicted_pos + F.col("false_neg") + F.col("true_neg")).alias(
                "labelled_n"
            ),
            F.max(actual_pos).alias("invalid_n"),
            F.max_by(threshold, F.struct(f1, -threshold)).alias("cutoff"),
            F.max(f1).alias("f1"),
            F.max(F.when(threshold == HIGH_SCORE, f1)).alias("default_f1"),
        )
    )


def learn_junk_words(
    records: DataFrame, reviews: DataFrame, min_invalid_rate: float = 0.5
) -> DataFrame:
    """Return lowercase words that indicate invalid names among those scoring below `SUSPECT_SCORE`.

    `sure_share` is the lower bound of the 95% Wilson score interval for the invalid rate among
    labelled names containing the word, so a word needs many consistent labels to be included.
    """
    labelled = labelled_records(records.select("record_id", "name"), reviews, "name")
    below_threshold = where_computed(
        score_names(labelled), F.col("anomaly_score") < SUSPECT_SCORE
    )
    words = F.array_distinct(F.split(name_key("name"), WORD_SEPARATOR_PATTERN))
    counts = (
        below_threshold.select("is_invalid", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("labelled_n"),
            F.count_if("is_invalid").alias("invalid_n"),
        )
    )
    n = F.col("labelled_n")
    invalid_count = F.col("invalid_n")
    z = Z_SCORE_95
    margin = F.sqrt(invalid_count * (1 - invalid_count / n) + z**2 / 4) * z
    word_stats = counts.withColumn(
        "sure_share", (invalid_count + z**2 / 2 - margin) / (n + z**2)
    )
    return word_stats.filter(F.col("sure_share") >= min_invalid_rate)
