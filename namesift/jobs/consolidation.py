"""Build a master register with one row per person, and map accounts and records to it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesift.functions.common import null_as_false
from namesift.functions.parts import NAME_PARTS
from namesift.functions.scores import HIGH_SCORE, name_score
from namesift.operators.joins import Lookup
from namesift.operators.registrations import (
    normalize_name_part,
    is_initials,
    registration_groups,
)
from namesift.sources.exports import save
from namesift.validation import require_no_input_overlap


@dataclass(frozen=True)
class MasterRegister:
    """Saved consolidation outputs: the register and the `master_id` of each account and record."""

    register: DataFrame
    accounts: DataFrame
    records: DataFrame


def consolidate_people(
    people: DataFrame, records: DataFrame, output: str
) -> MasterRegister:
    """Merge duplicate accounts from `registration_groups`, using their lowest id as `master_id`.

    Records with no matching account get a null `master_id` and are excluded from the counts. Each
    folder under `output` is fully overwritten, so the job is safe to rerun after any interruption.
    """
    for input_df in (people, records):
        require_no_input_overlap(input_df, output)
    duplicate_lookup = Lookup(
        registration_groups(people)["person_id", "original_id"], ["person_id"]
    )
    accounts = duplicate_lookup.attach(people).select(
        "person_id",
        F.coalesce("original_id", "person_id").alias("master_id"),
        *(normalize_name_part(part).alias(part) for part in NAME_PARTS),
        "age",
        F.col("original_id").isNull().alias("stands_alone"),
    )
    id_mapping = save(accounts.select("person_id", "master_id"), f"{output}/accounts")
    mapped_records = save(
        Lookup(id_mapping, ["person_id"]).attach(records).distinct(),
        f"{output}/records",
    )

    singletons = accounts.filter("stands_alone").withColumn("accounts_n", F.lit(1))
    canonical_names = select_canonical_names(accounts.filter(~F.col("stands_alone")))
    record_counts = mapped_records.dropna(subset="master_id").groupBy("master_id")
    record_counts = record_counts.agg(
        F.count("*").alias("records_n"),
        F.count_if(name_score() >= HIGH_SCORE).alias("high_n"),
    )
    register = canonical_names.union(singletons.select(canonical_names.columns)).join(
        record_counts, "master_id", "left"
    )
    register = save(register.fillna(0, ["records_n", "high_n"]), f"{output}/register")
    return MasterRegister(register, id_mapping, mapped_records)


def select_canonical_names(accounts: DataFrame) -> DataFrame:
    """Select each name part's most frequent value per `master_id`, breaking ties by lowest id.

    Non-null values always take precedence over nulls, and full middle names over initials.
    """
    unpivoted = accounts.unpivot(
        ["master_id", "age", "person_id"], list(NAME_PARTS), "part", "value"
    )
    value_counts = unpivoted.groupBy("master_id", "age", "part", "value").agg(
        F.count("*").alias("n"), F.min("person_id").alias("lowest_id")
    )
    part, value = F.col("part"), F.col("value")
    is_middle_initial = (part == "middle_name") & null_as_false(is_initials(value))
    sort_key = F.struct(value.isNull(), is_middle_initial, -F.col("n"), "lowest_id")
    return (
        value_counts.groupBy("master_id", "age")
        .agg(
            *(
                F.min_by(value, F.when(part == name, sort_key)).alias(name)
                for name in NAME_PARTS
            ),
            F.sum(F.when(part == "first_name", F.col("n"))).alias("accounts_n"),
        )
        .select("master_id", *NAME_PARTS, "age", "accounts_n")
    )
