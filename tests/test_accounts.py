"""Tests for selecting the best name per account, covering regular and shared (hot key) accounts."""

import re

import pytest
from pyspark.sql import functions as F

from namesift.operators import accounts
from namesift.workspace import reliable_checkpoint
from tests.support import assert_same_rows, timestamp_at, create_df, get_physical_plan


def create_account_records(spark, person_id_expr):
    """Create 20,000 records with the same name, deriving `person_id` from a SQL expression over `id`."""
    # Spark knows that a range is partitioned by `id`; a stored table has no such partitioning.
    return spark.range(20_000).select(
        (F.col("id") + 1).alias("record_id"),
        F.lit("Ida").alias("name"),
        F.expr(person_id_expr).alias("person_id"),
        F.timestamp_seconds("id").alias("received_at"),
    )


def test_regular_accounts_are_shuffled_and_sorted_once(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    records_df = create_account_records(spark, "id % 500").withColumn(
        "name", F.hex("record_id")
    )
    plan = get_physical_plan(accounts.best_name_per_person(records_df))
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


def test_hot_key_is_partitioned_by_record_id_without_hash_aggregate(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    best_names_df = accounts.best_name_per_person(
        reliable_checkpoint(create_account_records(spark, "if(id % 5 = 0, 0, id)"))
    )
    regular_plan, hot_key_plan, _ = get_physical_plan(best_names_df).split(
        "Scan ExistingRDD"
    )
    assert re.search(r"Filter .*NOT \(person_id#\d+L = 0\)", regular_plan)
    assert re.search(
        r"Exchange .*record_id.*\n.*WindowGroupLimit .*Partial", hot_key_plan
    )
    assert "HashAggregate" not in hot_key_plan
    assert best_names_df.count() == 16_001
    assert_same_rows(best_names_df.filter("n > 1"), [(0, 19_996, "Ida", 0, 4000, 1, 0)])


@pytest.mark.parametrize("shared", [[], [1, 3], [1, 2, 3, 4]])
def test_duplicates_and_nulls_are_counted_identically_for_regular_and_hot_keys(
    spark, monkeypatch, shared
):
    monkeypatch.setattr(accounts, "hot_keys", lambda *_: shared)
    early, late = timestamp_at(), timestamp_at(days=1)
    # Synthetic data: padded, missing and invalid names, plus duplicate and null ids.
    records_by_person = {
        1: [(1, "Ida", late), (1, "Ida", late), (2, " Ida", late), (3, "Tam", early)],
        2: [(4, None, early), (4, None, early), (5, "", late), (6, " ", late)],
        3: [(7, "Ida", early), (7, "Tam", early), (8, "Uma", None), (None, "a#", late)],
        4: [(7, "Ida", early)],
        None: [(9, "Ida", early)],
    }
    rows = [
        (i, name, person, 1, None, ts)
        for person in records_by_person
        for i, name, ts in records_by_person[person]
    ]
    assert_same_rows(
        accounts.best_name_per_person(create_df(spark, "name_records", rows)),
        [
            (1, 2, " Ida", 0, 3, 2, 0),
            (2, 4, None, 10, 3, 0, 13),
            (3, 7, "Tam", 0, 4, 4, 4),
            (4, 7, "Ida", 0, 1, 1, 0),
        ],
    )
