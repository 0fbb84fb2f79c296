"""Tests comparing sketch-based and sample-based estimates with exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from namesift.operators.reviews import category_review_sample
from namesift.operators.sketches import approx_distinct_names, approx_frequent_names
from namesift.plans import profiles
from namesift.sources.tables import read_table
from tests import naive
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_names_df,
    collect_rows,
    read_rows,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_names_is_within_five_percent(spark, data_dir):
    names_by_day = defaultdict(list)
    for record in read_rows(data_dir, "name_records"):
        names_by_day[record["received_at"].date()].append(naive.trim(record["name"]))
    estimates = sorted(
        collect_rows(approx_distinct_names(read_table(spark, data_dir, "name_records")))
    )
    assert [day for day, *_ in estimates] == sorted(names_by_day)
    seen = set()
    for day, row_count, daily_estimate, cumulative_estimate in estimates:
        names = set(filter(None, names_by_day[day]))
        seen |= names
        assert row_count == len(names_by_day[day])
        assert daily_estimate == pytest.approx(len(names), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(len(seen), rel=0.05, abs=2)


def test_approx_distinct_names_is_invariant_to_duplicates_and_partitioning(spark):
    records_df = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias("name"),
        F.timestamp_seconds(F.col("id") * 3).alias("received_at"),
    )
    expected_df = approx_distinct_names(records_df.coalesce(1)).drop("n")
    assert_same_rows(
        approx_distinct_names(records_df.union(records_df).repartition(7)).drop("n"),
        expected_df,
    )


def test_approx_distinct_names_is_zero_for_null_and_blank_names(spark):
    [row] = approx_distinct_names(create_names_df(spark, [None, "", " "])).collect()
    assert (row.n, row.names_on_day, row.names_to_date) == (3, 0, 0)


def assert_frequent_names_are_found(records_df):
    names = [name for (name,) in collect_rows(records_df.select("name"))]
    counts = Counter(filter(None, map(naive.trim, names)))
    total = counts.total()
    frequent_rows = collect_rows(approx_frequent_names(records_df))
    assert {name for name, n in counts.items() if n * 1000 >= total} <= {
        row[0] for row in frequent_rows
    }
    for name, estimate, score in frequent_rows:
        assert counts[name] * 2000 >= total
        assert 0 <= estimate - counts[name] <= total / 2000
        assert score == naive.score(name)


def test_approx_frequent_names_is_within_error_bounds(spark, data_dir):
    assert_frequent_names_are_found(read_table(spark, data_dir, "name_records"))


def test_names_at_frequency_threshold_are_found_among_many_rare_names(spark):
    row_id = F.col("id")
    name = (
        F.when(row_id % 1000 < 20, row_id % 1000)
        .when(row_id % 2001 == 77, -1)
        .otherwise(row_id + 1000)
    )
    assert_frequent_names_are_found(
        spark.range(400_000).select(name.cast("string").alias("name"))
    )


def test_sampled_profile_is_within_sampling_error(spark, data_dir):
    exact = {
        row.metric: row for row in profiles.quality_profile(spark, data_dir).collect()
    }
    sampled = profiles.sampled_quality_profile(spark, data_dir).collect()
    assert {row.metric for row in sampled} == set(exact)
    for row in sampled:
        total = exact[row.metric].total_records
        proportion = exact[row.metric].pct / 100
        assert abs(row.sample_n - total / 10) <= 1.5 * math.sqrt(total) + 1
        tolerance = (
            5 * math.sqrt(proportion * (1 - proportion) / row.sample_n)
            + 3 / row.sample_n
        )
        assert row.pct == pytest.approx(100 * row.hits / row.sample_n)
        assert abs(row.pct / 100 - proportion) <= tolerance


def test_sampled_profile_is_invariant_to_file_splits(spark, setting, tmp_path):
    names_df = spark.range(40_000).select(
        F.concat(F.lit("a"), F.col("id") % 7).alias("name")
    )
    names_df.coalesce(1).write.option("parquet.block.size", 2048).parquet(
        f"{tmp_path}/name_records.parquet"
    )
    expected = collect_rows(profiles.sampled_quality_profile(spark, str(tmp_path)))
    setting("spark.sql.files.maxPartitionBytes", 1024)
    assert_same_rows(profiles.sampled_quality_profile(spark, str(tmp_path)), expected)


def test_review_sample_expands_candidates_when_oversampling_is_too_low(
    spark, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "name_records")
    assert_same_rows(
        category_review_sample(records_df, size=20, oversampling=0.2),
        category_review_sample(records_df, size=20, oversampling=1000),
    )


def test_review_sample_is_uniform_per_category_weighted_and_deterministic(
    spark, data_dir
):
    names_by_id = {
        row["record_id"]: row["name"] for row in read_rows(data_dir, "name_records")
    }
    ids_by_category = defaultdict(list)
    for record_id in sorted(names_by_id):
        ids_by_category[naive.category(naive.score(names_by_id[record_id]))].append(
            record_id
        )
    records_df = read_table(spark, data_dir, "name_records")
    sample = category_review_sample(records_df).collect()

    assert len({row.record_id for row in sample}) == len(sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(names_by_id))
    for category, ids in ids_by_category.items():
        category_sample = [row for row in sample if row.anomaly_category == category]
        assert len(category_sample) == min(100, len(ids))
        assert all(
            (row.name, row.category_n) == (names_by_id[row.record_id], len(ids))
            for row in category_sample
        )
        mean_rank = sum(ids.index(row.record_id) for row in category_sample) / len(
            category_sample
        )
        assert abs(mean_rank - (len(ids) - 1) / 2) <= 0.15 * len(ids)
    repartitioned_sample_df = category_review_sample(records_df.repartition(5, "name"))
    assert_same_rows(repartitioned_sample_df, list(map(tuple, sample)))


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    # The files are identical, so sampling keyed on file name would select the same rows from each.
    rows = [
        (i, "Ida" if i % 2 else "7", 1, 1, None, timestamp_at()) for i in range(100)
    ]
    for partition in range(200):
        write_tables(
            tmp_path / "name_records.parquet" / f"part={partition}",
            {"name_records": rows},
        )
        file = next((tmp_path / "name_records.parquet" / f"part={partition}").iterdir())
        file.rename(file.with_name("part-0.parquet"))
    digits_df = profiles.sampled_quality_profile(spark, str(tmp_path)).filter(
        "metric = 'with_digits'"
    )
    [(_, sample_n, _, pct)] = digits_df.collect()
    assert abs(sample_n - 2000) <= 213 and abs(pct - 50) < 5.7
