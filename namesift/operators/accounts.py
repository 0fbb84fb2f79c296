"""Checks that compare an account's name with its other records or with the full people table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import null_if_empty
from namesift.functions.names import name_key, name_trimmed
from namesift.functions.parts import is_middle_initial
from namesift.functions.scores import name_score
from namesift.operators.joins import Lookup, hot_keys, salted_join
from namesift.operators.rows import deduplicate_records, where_computed


def best_name_per_person(records: DataFrame) -> DataFrame:
    """Return each account's lowest-scoring record (the latest on ties) with summary statistics.

    Records are shuffled once, by account. Shared accounts that hold a large fraction of all records
    would skew that shuffle, so these hot keys are processed separately, with partial aggregation
    before each shuffle. This costs one scan of the account ids, plus another scan of the records if
    there are hot keys. Both paths produce the same result.
    """
    account_records = records.filter(F.col("person_id").isNotNull())
    is_hot_key = F.col("person_id").isin(hot_keys(account_records, "person_id"))
    non_skewed = account_records.filter(~is_hot_key).repartition("person_id")
    return _select_best_names(non_skewed).union(
        _select_best_names(account_records.filter(is_hot_key))
    )


def _select_best_names(records: DataFrame) -> DataFrame:
    """Deduplicate records, aggregate by account and trimmed name, then aggregate by account."""
    trimmed = name_trimmed("name").alias("name_trimmed")
    per_name = (
        deduplicate_records(
            records, "person_id", trimmed, "name", "received_at", by_sorting=True
        )
        .groupBy("person_id", "name_trimmed")
        .agg(
            F.max(F.struct("received_at", "record_id", "name")).alias("newest"),
            F.count("*").alias("n"),
        )
    )
    # Trimming does not affect the score, so each account's distinct names are scored only once.
    scored = per_name.withColumn("score", name_score("name_trimmed"))
    best_record = F.max(F.struct((-F.col("score")).alias("merit"), "newest"))["newest"]
    return scored.groupBy("person_id").agg(
        best_record["record_id"].alias("record_id"),
        best_record["name"].alias("name"),
        F.min("score").alias("anomaly_score"),
        F.sum("n").alias("n"),
        F.count_if(F.col("name_trimmed") != "").alias("distinct_names"),
        F.max("score").alias("worst_score"),
    )


def name_part_mismatches(records: DataFrame, people: DataFrame) -> DataFrame:
    """Return records whose name does not contain the account's last name, ignoring case."""
    names = records.select("record_id", "person_id", "name").dropna()
    registered_names = people.select("person_id", "first_name", "last_name")
    joined = salted_join(names, registered_names, ["person_id"], "inner").withColumns(
        {
            f"{column}_key": _key(column)
            for column in ("name", "first_name", "last_name")
        }
    )
    name = F.col("name_key")
    # Deduplicate last, so that only the mismatches go through that shuffle.
    return deduplicate_records(
        where_computed(joined, ~name.contains(F.col("last_name_key"))),
        "person_id",
        "name",
        "last_name",
        name.contains(F.col("first_name_key")).alias("has_first_name"),
    )


def middle_initial_expansions(people: DataFrame) -> DataFrame:
    """Expand middle initials using people with the same first name, last name and age.

    `expansion` is set only when all matching full middle names agree. Candidates are aggregated
    rather than joined pairwise, so a very common name costs no more than a rare one.
    """
    middle = F.col("middle_name")
    is_initial = is_middle_initial(middle)
    is_full = (F.length(middle) >= 2) & ~middle.contains(".")
    join_keys = ["first_name", "last_name", "age", "letter"]
    with_letter = people.withColumn("letter", F.substring(middle, 1, 1))

    spellings = with_letter.filter(is_initial | is_full).dropna(subset=join_keys)
    candidates = (
        spellings.groupBy(*join_keys, middle)
        .count()
        .groupBy(*join_keys)
        .agg(
            F.bool_or(is_initial).alias("wanted"),
            F.sum(F.when(is_full, F.col("count"))).alias("candidates_n"),
            F.count_if(is_full).alias("spellings_n"),
            F.max(F.when(is_full, middle)).alias("spelling"),
        )
        .filter(F.col("wanted") & (F.col("spellings_n") > 0))
    )
    initials = with_letter.filter(is_initial).select("person_id", middle, *join_keys)
    matched = Lookup(candidates, join_keys).attach(initials)
    matched = matched.fillna(0, ["candidates_n", "spellings_n"])
    expansion = F.when(F.col("spellings_n") == 1, F.col("spelling")).alias("expansion")
    return matched.select("person_id", middle, "candidates_n", "spellings_n", expansion)


def swapped_name_parts(people: DataFrame, min_ratio: float = 10) -> DataFrame:
    """Return people whose first and last names are at least `min_ratio` times likelier if swapped.

    `swap_ratio` compares each name's frequency in the opposite column of `people`, plus one, with
    its frequency in its current column.
    """
    keyed = people.select(
        "person_id",
        "first_name",
        "last_name",
        _key("first_name").alias("first"),
        _key("last_name").alias("last"),
    )
    keyed = where_computed(
        keyed, F.col("first").isNotNull() & F.col("last").isNotNull()
    )
    occurrences = keyed.select(
        F.posexplode(F.array("first", "last")).alias("position", "key")
    )
    name_counts = occurrences.groupBy("key").agg(
        F.count_if(F.col("position") == 0).alias("as_first"),
        F.count_if(F.col("position") == 1).alias("as_last"),
    )
    # Exclude the long tail of names that occur only once; the defaults below cover them.
    name_counts = Lookup(
        name_counts.filter(F.col("as_first") + F.col("as_last") > 1), ["key"]
    )

    def with_name_counts(df: DataFrame, part: str, opposite: str) -> DataFrame:
        counts = {
            f"{part}_here": F.coalesce(f"as_{part}", F.lit(1.0)),
            f"{part}_opposite": F.coalesce(f"as_{opposite}", F.lit(0.0)) + 1,
        }
        joined = name_counts.attach(df.withColumnRenamed(part, "key"))
        return joined.withColumns(counts).drop("key", "as_first", "as_last")

    with_counts = with_name_counts(
        with_name_counts(keyed, "first", "last"), "last", "first"
    )
    swapped = F.col("first_opposite") * F.col("last_opposite")
    ratio = (swapped / (F.col("first_here") * F.col("last_here"))).alias("swap_ratio")
    with_ratio = with_counts.select("person_id", "first_name", "last_name", ratio)
    return with_ratio.filter(F.col("swap_ratio") >= min_ratio)


def _key(column: str) -> Column:
    return null_if_empty(name_key(column))
