"""Checks for source system defects that the anomaly score alone does not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import percent
from namesift.functions.encodings import is_mojibake, fix_mojibake
from namesift.functions.names import name_key
from namesift.functions.scores import name_score
from namesift.operators.joins import Lookup
from namesift.operators.rows import deduplicate_records, where_computed
from namesift.workspace import reliable_checkpoint


def truncated_name_rates(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the rate of likely truncated names for each source with a known length limit.

    A name exactly at the limit is treated as truncated. `unflagged_n` counts those that score 0,
    which no other report would show.
    """
    limits = sources.select("source_id", "max_name_length").dropna(
        subset="max_name_length"
    )
    joined = records.filter(F.col("name").isNotNull()).join(limits, "source_id")
    length = F.length("name")
    max_length = F.col("max_name_length")
    flags = {
        "at_limit_n": length == max_length,
        "over_limit_n": length > max_length,
        "unflagged_n": F.when(length == max_length, name_score() == 0).otherwise(False),
    }
    deduped = deduplicate_records(
        joined, "source_id", *(flag.alias(name) for name, flag in flags.items())
    )
    counts = deduped.groupBy("source_id").agg(
        F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in flags)
    )
    rates = limits.join(counts, "source_id", "left").fillna(0, ["n", *flags])
    return rates.withColumn("at_limit_pct", percent("at_limit_n", "n"))


def garbled_names(records: DataFrame) -> DataFrame:
    """Return records whose name was decoded with the wrong encoding (mojibake).

    `restored_name` is the repaired name, or null if it is unrecoverable. `anomaly_score` is
    included to show that scoring misses most of these records.
    """
    garbled = deduplicate_records(
        records.filter(is_mojibake("name")), "source_id", "name"
    )
    return garbled.withColumns(
        {"anomaly_score": name_score(), "restored_name": fix_mojibake("name")}
    )


def placeholder_names(
    records: DataFrame, min_records: int = 5, min_pct: float = 1
) -> DataFrame:
    """Find names that are too frequent in a source to be genuine, ignoring case and padding.

    A high `accounts_n` indicates a form default; a low one indicates a single high-volume account.
    """
    keyed = records.withColumn("name_key", name_key("name"))
    keyed = keyed.withColumn("digest", F.xxhash64("name_key"))
    is_frequent = (F.col("n") >= min_records) & (
        F.col("n") * 100 >= F.col("total") * min_pct
    )

    # Count records per source and per (source, digest) in one pass over a narrow projection. Hash
    # collisions can only overcount, and about 100 / min_pct candidates per source remain to be
    # counted exactly.
    deduped = deduplicate_records(keyed, "source_id", "digest")
    grouped = deduped.groupingSets(
        [["source_id", "digest"], ["source_id"]], "source_id", "digest"
    )
    counts = reliable_checkpoint(
        grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_records)
    )
    totals = counts.filter("digest IS NULL").select(
        "source_id", F.col("n").alias("total")
    )
    candidates = (
        Lookup(totals, ["source_id"], null_is_key=True)
        .attach(counts.filter("digest IS NOT NULL"), "inner")
        .filter(is_frequent)
        .select("source_id", "digest", "total")
    )
    return (
        Lookup(candidates, ["source_id", "digest"], null_is_key=True)
        .attach(
            keyed.select("record_id", "source_id", "person_id", "name_key", "digest"),
            "inner",
        )
        .groupBy("source_id", "name_key", "total")
        .agg(
            F.count_distinct("record_id").alias("n"),
            F.count_distinct("person_id").alias("accounts_n"),
        )
        .transform(where_computed, is_frequent & (F.col("name_key") != ""))
        .select(
            "source_id",
            "name_key",
            "n",
            "accounts_n",
            percent("n", "total").alias("pct"),
        )
    )
