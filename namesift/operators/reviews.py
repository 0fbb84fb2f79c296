"""Selection of names for manual review, and evaluation of the score against review verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, uniform_hash
from namesift.functions.scores import (
    CATEGORIES,
    MAX_DEFAULT_SCORE,
    SUSPECT_SCORE,
    name_score,
)
from namesift.operators.features import non_empty_names
from namesift.operators.joins import Lookup
from namesift.operators.rows import (
    latest_per_key,
    deduplicate_records,
    where_computed,
    with_running_totals,
    append_zero_count_row,
)
from namesift.operators.scoring import score_names, filter_by_min_score
from namesift.workspace import reliable_checkpoint


def conclusive_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a "valid" or "invalid" verdict."""
    return reviews.filter(F.col("verdict").isin("valid", "invalid"))


def record_labels(reviews: DataFrame) -> DataFrame:
    """Return an `is_invalid` label for each record with a conclusive verdict, using the latest."""
    verdicts = conclusive_reviews(reviews).select(
        "record_id",
        "reviewed_at",
        "review_id",
        (F.col("verdict") == "invalid").alias("is_invalid"),
    )
    latest = latest_per_key(verdicts, ["record_id"], ["reviewed_at", "review_id"])
    return latest.select("record_id", "is_invalid")


def labelled_records(
    records: DataFrame, reviews: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return deduplicated labelled records with `is_invalid`, computing `columns` only for them."""
    labelled = Lookup(record_labels(reviews), ["record_id"]).attach(records, "inner")
    return deduplicate_records(labelled, "is_invalid", *columns)


def confusion_by_threshold(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrices of score >= `threshold` against `is_invalid` for each group."""
    counts = labelled.groupBy(*by, "anomaly_score", "is_invalid").count()
    if not by:
        counts = append_zero_count_row(counts)
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(MAX_DEFAULT_SCORE)))
    is_flagged = F.col("anomaly_score") >= F.col("threshold")
    is_invalid = F.col("is_invalid")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        counts.withColumn("threshold", thresholds)
        .groupBy(*by, "threshold")
        .agg(
            count_where(is_flagged & is_invalid).alias("true_pos"),
            count_where(is_flagged & ~is_invalid).alias("false_pos"),
            count_where(~is_flagged & is_invalid).alias("false_neg"),
            count_where(~is_flagged & ~is_invalid).alias("true_neg"),
        )
    )


def score_threshold_accuracy(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the precision and recall of the anomaly score at every threshold."""
    names = records.select("record_id", "name")
    labelled = labelled_records(names, reviews, name_score().alias("anomaly_score"))
    true_pos = F.col("true_pos")
    return confusion_by_threshold(labelled).withColumns(
        {
            "flag_precision": F.try_divide(true_pos, true_pos + F.col("false_pos")),
            "flag_recall": F.try_divide(true_pos, true_pos + F.col("false_neg")),
        }
    )


def review_worklist(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank all suspect names without a conclusive verdict by descending score and record count.

    `cumulative_n` is the number of records covered by reviewing every name through that `place`.
    """
    suspects = non_empty_names(filter_by_min_score(records, SUSPECT_SCORE))
    suspects = suspects.select(
        "record_id", "source_id", "name_trimmed", "anomaly_score"
    )
    verdict_counts = (
        conclusive_reviews(reviews)
        .groupBy("record_id")
        .agg(F.count("*").alias("verdicts"))
    )
    # Both sides have one row per record here, so the join reuses their shuffles and has no hot key.
    pending_names = (
        suspects.dropDuplicates(["record_id"])
        .join(verdict_counts, "record_id", "left")
        .groupBy("name_trimmed", "anomaly_score")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("source_id").alias("sources_n"),
            F.count("verdicts").alias("judged_n"),
        )
        .filter(F.col("judged_n") == 0)
        .drop("judged_n")
    )
    priority_order = [F.desc("anomaly_score"), F.desc("n"), F.asc("name_trimmed")]
    totals = {"place": F.lit(1), "cumulative_n": F.col("n")}
    return with_running_totals(pending_names, priority_order, totals)


def category_review_sample(
    records: DataFrame, size: int = 100, seed: int = 0, oversampling: float = 4
) -> DataFrame:
    """Draw a stratified sample of `size` records per category, with sampling weights.

    The records with the lowest ID hashes are selected, so sampling is uniform within a category and
    independent of row order. Only about `oversampling * size` candidates per category are sorted.
    If there are too few, the hash cutoff is raised, so `oversampling` does not affect the result.
    """
    if size < 1 or oversampling <= 0:
        raise ValueError("size and oversampling must be positive")
    population = deduplicate_records(score_names(records), "anomaly_category")
    category_sizes = dict(population.groupBy("anomaly_category").count().collect())
    category_n = F.map_from_arrays(
        F.lit(list(CATEGORIES)),
        F.lit([category_sizes.get(category, 0) for category in CATEGORIES]),
    )[F.col("anomaly_category")]
    hashed = records.select(
        "record_id", "name", uniform_hash(F.lit(seed), "record_id").alias("lot")
    )
    rank = F.row_number().over(
        Window.partitionBy("anomaly_category").orderBy("lot", "record_id")
    )

    num_candidates = size * oversampling
    while True:
        # The smallest category has the highest hash cutoff, so rows above it need not be scored.
        candidates = hashed.filter(
            F.col("lot") < num_candidates / min(category_sizes.values(), default=1)
        )
        sampled = reliable_checkpoint(
            score_names(candidates)
            .withColumn("category_n", category_n.cast("long"))
            .transform(
                where_computed, F.col("lot") * F.col("category_n") < num_candidates
            )
            .distinct()
            .withColumn("place", rank)
            .filter(F.col("place") <= size)
        )
        covers_population = num_candidates >= max(category_sizes.values(), default=0)
        if covers_population or sampled.count() >= sum(
            min(n, size) for n in category_sizes.values()
        ):
            break
        num_candidates *= 4
    weight = (F.col("category_n") / F.least("category_n", F.lit(size))).alias("weight")
    return sampled.select("record_id", "name", "anomaly_category", "category_n", weight)
