"""Queries that first fit a model to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.jobs.training import train_name_classifier
from namesift.learning import calibration, classifier, clusters, repairs, surprise
from namesift.operators.features import name_features
from namesift.plans import sql
from namesift.sources.tables import read_table, read_tables
from namesift.workspace import unique_run_folder


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from reviewer labels how strongly each rule predicts an invalid name."""
    tables = read_tables(spark, data_dir, "name_records", "name_reviews")
    return calibration.learned_rule_weights(*tables)


def learned_market_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold for each market that maximizes F1 against reviewer labels."""
    tables = read_tables(
        spark, data_dir, "name_records", "name_reviews", "name_sources"
    )
    return calibration.learned_market_cutoffs(*tables)


LEARNED_MARKET_CUTOFFS_SQL = f"""
WITH trials AS (
    SELECT market, CAST(threshold AS INT) AS cutoff, count(*) AS labelled_n,
        count(*) FILTER (is_invalid) AS invalid_n,
        2 * count(*) FILTER (is_invalid AND anomaly_score >= threshold)
            / (count(*) FILTER (anomaly_score >= threshold) + invalid_n) AS f1
    FROM (
        SELECT market, is_invalid, anomaly_score, unnest(range(1, 14)) AS threshold
        FROM {sql.LABELLED_RECORDS} LEFT JOIN name_sources USING (source_id))
    GROUP BY market, threshold HAVING invalid_n > 0)
SELECT market, labelled_n, invalid_n, cutoff, f1,
    max(f1) FILTER (cutoff = 7) OVER (PARTITION BY market) AS default_f1
FROM trials QUALIFY row_number() OVER (PARTITION BY market ORDER BY f1 DESC, cutoff) = 1"""


def learned_junk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that indicate invalid names missed by the score, as candidates for a new rule."""
    tables = read_tables(spark, data_dir, "name_records", "name_reviews")
    return calibration.learn_junk_words(*tables)


LEARNED_JUNK_WORDS_SQL = rf"""
SELECT word, n AS labelled_n, k AS invalid_n,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS sure_share
FROM (
    SELECT word, count(*) AS n, count(*) FILTER (is_invalid) AS k, k / n AS p, 1.96::DOUBLE AS z
    FROM (
        SELECT DISTINCT record_id, is_invalid,
            unnest(regexp_extract_all({sql.lower_trimmed("name")}, '[^\t-\r ]+')) AS word
        FROM {sql.LABELLED_RECORDS} WHERE anomaly_score < 4)
    GROUP BY word)
WHERE sure_share >= 0.5"""


def learned_invalid_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's probability of being invalid, to detect junk that the rules miss."""
    records, reviews = read_tables(spark, data_dir, "name_records", "name_reviews")
    trained = train_name_classifier(
        records, reviews, unique_run_folder(spark, "name-classifier")
    )
    return classifier.predict_records(records, trained.classifier, trained.labelled)


def invalid_name_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of the classifier and of the rule score on held-out records."""
    records, reviews = read_tables(spark, data_dir, "name_records", "name_reviews")
    return train_name_classifier(
        records, reviews, unique_run_folder(spark, "name-classifier")
    ).quality


def learned_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a repaired name for each uncorrected suspect record, based on past corrections."""
    tables = read_tables(spark, data_dir, "name_records", "name_corrections", "people")
    return repairs.learned_name_repairs(*tables)


def name_repair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact-match accuracy of each repair type on held-out staff corrections."""
    tables = read_tables(spark, data_dir, "name_records", "name_corrections", "people")
    return repairs.evaluate_repair_accuracy(*tables)


def name_surprise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct name's surprisal under an unsupervised character bigram model."""
    return surprise.name_surprise_scores(read_table(spark, data_dir, "name_records"))


NAME_SURPRISE_SCORES_SQL = f"""
WITH names AS (
    SELECT row_number() OVER (ORDER BY name_trimmed) AS id, name_trimmed, count(*) AS n,
        regexp_extract_all(name_trimmed, '(?s).') AS letters
    FROM {sql.SCORED_RECORDS} WHERE NOT is_empty GROUP BY name_trimmed),
pairs AS (
    SELECT id, unnest(['start'] || letters) AS a, unnest(letters || ['end']) AS b FROM names),
costs AS (
    SELECT id, -log2((count(*) OVER (PARTITION BY a, b) + 1) / (count(*) OVER (PARTITION BY a)
        + (SELECT count(DISTINCT b) + 1 FROM pairs WHERE b <> 'end'))) AS bits
    FROM pairs)
SELECT name_trimmed, n, surprise
FROM names JOIN (SELECT id, avg(bits) AS surprise FROM costs GROUP BY id) USING (id)"""


def flag_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged names into eight clusters of similar defects that can be handled in bulk."""
    features = name_features(read_table(spark, data_dir, "name_records"))
    return clusters.flag_pattern_clusters(features)
