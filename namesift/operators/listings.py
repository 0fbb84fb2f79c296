"""Previews, samples and top-N lists of names for manual inspection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.common import ColumnOrName, as_column, comparable_columns
from namesift.functions.names import FEATURE_TYPES
from namesift.functions.scores import DEFAULT_PROFILE, ScoreParam
from namesift.operators.features import name_features, non_empty_names
from namesift.operators.scoring import filter_by_min_score

# Flags to sample example names for, mapped to their feature columns.
SAMPLED_FLAGS = {
    "chinese": "has_chinese",
    "arabic": "has_arabic",
    "periods": "period_count",
    "hyphens": "hyphen_count",
    "apostrophes": "apostrophe_count",
    "digits": "has_digits",
    "special": "has_special_chars",
    "accents": "has_accents",
}

MAX_SHORT_LENGTH = 2
WORST_NAMES_SHOWN = 10


def preview(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = 5,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return the first `n` rows, sorted by `order_by`, then the output columns for determinism."""
    output_cols = [
        as_column(column) for column in (df.columns if columns is None else columns)
    ]
    sort_cols = [
        *map(as_column, order_by or ()),
        *comparable_columns(df.select(output_cols)),
    ]
    return df.orderBy(sort_cols).limit(n).select(output_cols)


def sample_examples(
    df: DataFrame, column: str = "name", n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Sample `n` rows per group deterministically, using a hash of the name.

    A name repeats only if the group has fewer than `n` distinct names. Alphabetical order would
    give a poor sample, as the first names all start with whitespace or a symbol.
    """
    return _sample_with_copy_index(df, column, n, by).select(
        *map(as_column, df.columns)
    )


def _sample_with_copy_index(
    df: DataFrame, column: str, n: int, by: Sequence[str]
) -> DataFrame:
    """Return the `sample_examples` rows, numbering each name's duplicates per group in `_copy`."""
    name_hash = F.md5(as_column(column))
    # Spark applies this limit before the shuffle, so each task emits only `n` names per group.
    task_window = Window.partitionBy(*by, "_task").orderBy(name_hash)
    candidates = (
        df.withColumn("_task", F.spark_partition_id())
        .withColumn("_place", F.dense_rank().over(task_window))
        .filter(F.col("_place") <= n)
        .groupBy(*map(as_column, df.columns))
        .agg(F.least(F.count("*"), F.lit(n)).alias("_copies"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    )
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy("_copy", name_hash))
        return candidates.withColumn("_place", rank).filter(F.col("_place") <= n)
    return candidates.orderBy("_copy", name_hash).limit(n)


def example_candidates(
    features: DataFrame,
    column: str = "name",
    length_threshold: ScoreParam = DEFAULT_PROFILE.max_length,
    n: int = 5,
) -> DataFrame:
    """A few names, with features, that give the same flag, short and long examples as all rows.

    One scan finds the `n` of every list. The limit `over` may vary by row, so it is kept with the
    names as `max_length`.
    """
    flags = (F.col(feature).cast("boolean") for feature in SAMPLED_FLAGS.values())
    membership_flags = F.array(
        *flags, _is_short(MAX_SHORT_LENGTH), _is_long(length_threshold)
    )
    exploded = features.select(
        as_column(column).alias("name"),
        F.lit(length_threshold).alias("max_length"),
        F.posexplode(membership_flags).alias("list", "belongs"),
    )
    members = exploded.filter("belongs").drop("belongs")
    sampled = _sample_with_copy_index(members, "name", n, by=["list", "max_length"])
    # Deduplicate so that a name sampled for several lists does not gain extra rows.
    return name_features(
        sampled.select("name", "max_length", "_copy").distinct().drop("_copy")
    )


def short_names(features: DataFrame, max_length: int = MAX_SHORT_LENGTH) -> DataFrame:
    """Return the rows whose name is non-empty and has at most `max_length` characters."""
    return features.filter(_is_short(max_length))


def long_names(
    features: DataFrame, length_threshold: ScoreParam = DEFAULT_PROFILE.max_length
) -> DataFrame:
    """Return the rows whose name has more than `length_threshold` characters."""
    return features.filter(_is_long(length_threshold))


def flag_samples(
    features: DataFrame,
    column: str = "name",
    flags: Mapping[str, str] = SAMPLED_FLAGS,
    n: int = 5,
) -> DataFrame:
    """Sample `n` names per flag in a single scan, using `sample_examples`.

    `occurrences` is populated only for flags based on a character count.
    """
    flag_cols = (
        F.col(feature).cast("int").alias(flag) for flag, feature in flags.items()
    )
    flagged = (
        features.select(as_column(column).alias("name"), *flag_cols)
        .unpivot("name", list(flags), "flag", "value")
        .filter(F.col("value") > 0)
    )
    count_flags = [
        flag for flag, feature in flags.items() if FEATURE_TYPES[feature] == "int"
    ]
    occurrences = F.when(F.col("flag").isin(count_flags), F.col("value")).alias(
        "occurrences"
    )
    return sample_examples(flagged, n=n, by=["flag"]).select(
        "flag", "name", occurrences
    )


def top_anomalies(
    scored: DataFrame, column: str = "name", n: int = WORST_NAMES_SHOWN
) -> DataFrame:
    """Return the `n` rows with the highest positive scores, breaking ties by name, nulls first."""
    scores = scored.select(
        as_column(column).alias("name"), "anomaly_score", "anomaly_category"
    )
    top_scores = scores.orderBy(F.desc("anomaly_score"), "name").limit(n)
    return top_scores.filter(F.col("anomaly_score") > 0)


def top_anomalies_by_source(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` distinct names per source, ranked by score, record count, then name.

    The count shuffles by name and record, and each task keeps only `n` names per source before the
    final ranking, so a skewed source is never processed by a single task.
    """
    flagged = non_empty_names(filter_by_min_score(records, 1))
    name_counts = flagged.groupBy("source_id", "name_trimmed", "anomaly_score").agg(
        F.count_distinct("record_id").alias("n")
    )
    rank_window = Window.partitionBy("source_id").orderBy(
        F.desc("anomaly_score"), F.desc("n"), "name_trimmed"
    )
    ranked = name_counts.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= n).select(
        "source_id", "place", "name_trimmed", "anomaly_score", "n"
    )


def _is_short(max_length: int) -> Column:
    return F.col("name_length").between(1, max_length)


def _is_long(length_threshold: ScoreParam) -> Column:
    return F.col("name_length") > length_threshold
