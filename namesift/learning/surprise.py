"""Unsupervised detection of anomalous names using a character bigram model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesift.functions.text import code_points
from namesift.operators.features import non_empty_names
from namesift.operators.joins import Lookup
from namesift.workspace import reliable_checkpoint

# Sentinel for the start and end of a name, one past the last Unicode code point.
BOUNDARY_MARKER = 0x110000

# A bigram is packed into one integer, with the second code point in this many low bits.
CODE_POINT_BITS = 21


def name_surprise_scores(records: DataFrame) -> DataFrame:
    """Return each distinct name with its record count `n` and `surprise` in bits per character.

    The model is trained on deduplicated names, so a placeholder does not score as normal just
    because it is frequent.
    """
    names = non_empty_names(records).groupBy("name_trimmed")
    names = names.agg(F.count_distinct("record_id").alias("n"))
    # Key bigrams by a surrogate id, so a long name is not copied for each of its characters.
    names = reliable_checkpoint(names.withColumn("id", F.monotonically_increasing_id()))
    bigrams = _extract_bigrams(names)
    scored_bigrams = Lookup(_compute_bigram_surprisal(bigrams), ["pair"]).attach(
        bigrams, "inner"
    )
    mean_surprisal = scored_bigrams.groupBy("id").agg(F.avg("bits").alias("surprise"))
    return names.join(mean_surprisal, "id").drop("id")


def _extract_bigrams(names: DataFrame) -> DataFrame:
    padding = F.array(F.lit(None).cast("string"))
    adjacent_chars = F.arrays_zip(
        F.concat(padding, "characters"), F.concat("characters", padding)
    )
    bigrams = names.select(
        "id", code_points("name_trimmed").alias("characters")
    ).select("id", F.inline(adjacent_chars).alias("first", "second"))
    first, second = (
        F.coalesce(F.ascii(column), F.lit(BOUNDARY_MARKER))
        for column in ("first", "second")
    )
    packed = F.shiftleft(first.cast("long"), CODE_POINT_BITS) + second
    return bigrams.select("id", packed.alias("pair"))


def _compute_bigram_surprisal(bigrams: DataFrame) -> DataFrame:
    """Compute each bigram's surprisal in `bits`, -log2 P(second | first), with add-one smoothing."""
    first = F.shiftright("pair", CODE_POINT_BITS)
    counts = bigrams.groupBy("pair").count().withColumn("first", first)
    # Each window partition has at most one row per character of the alphabet.
    counts = reliable_checkpoint(
        counts.withColumn("first_n", F.sum("count").over(Window.partitionBy("first")))
    )
    # Every character starts a bigram, so `first` covers the alphabet plus the boundary marker.
    vocab_size = counts.agg(F.count_distinct("first")).scalar()
    surprisal = F.log2((F.col("first_n") + vocab_size) / (F.col("count") + 1))
    return counts.select("pair", surprisal.alias("bits"))
