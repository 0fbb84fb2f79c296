"""Tests for the query plans and shared operators that keep queries fast on large, skewed data."""

import gc
import re
import time
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from namesift.operators.bloom import BLOCK_BYTES, BloomFilter, compute_num_blocks
from namesift.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, salted_join
from namesift.operators.rows import with_running_totals
from namesift.plans.catalog import all_plans
from namesift.workspace import (
    SHARED_FOLDER_SETTING,
    reliable_checkpoint,
    unique_run_folder,
    shared_folder,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)

PLANS = all_plans()


def get_final_plan(spark, name, data_dir):
    """Return the executed plan and its subqueries, excluding the AQE "Initial Plan" sections."""
    lines, skip_depth = [], None
    for line in get_physical_plan(PLANS[name](spark, data_dir)).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("anomaly_distribution", {"name"}),
        ("approx_frequent_names", {"name"}),
        ("clipped_length_bounds", {"first_name", "middle_name", "last_name"}),
        ("daily_quality_trend", {"record_id", "name", "entered_at"}),
        ("flag_overlap", {"name"}),
        ("flag_samples", {"name"}),
        ("length_density", {"first_name"}),
        ("length_histogram", {"first_name"}),
        ("middle_name_patterns", {"middle_name"}),
        ("quality_profile", {"name"}),
        ("quality_profile_by_source", {"name", "source_id"}),
        ("rule_contributions", {"name"}),
        ("top_anomalies", {"name"}),
    ],
)
def test_summaries_use_one_column_pruned_scan_and_no_python_udfs(
    spark, awkward_dir, name, columns
):
    plan = get_final_plan(spark, name, awkward_dir)
    scans = [
        set(re.findall(r"(\w+)#", s))
        for s in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert [scan for scan in scans if "source_code" not in scan] == [columns]
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_top_anomalies_avoids_global_sort(spark, awkward_dir):
    plan = get_final_plan(spark, "top_anomalies", awkward_dir)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["flag_samples", "top_anomalies_by_source"])
def test_group_limits_apply_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(spark, name, awkward_dir)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_too_large_to_broadcast_salts_hot_key(spark, setting, hot_key):
    setting(BROADCAST_LIMIT_SETTING, 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", 20)
    row_id = F.col("id")
    facts_df = spark.range(90_000).withColumn(
        "key", F.when(row_id % 3 == 0, hot_key).otherwise(row_id + 10)
    )
    lookup = Lookup(facts_df.groupBy("key").count(), ["key"], null_is_key=True)
    assert not lookup.fits_in_memory
    by_partition = lookup.attach(facts_df, "inner").groupBy(F.spark_partition_id())
    row_counts, count_sums = zip(
        *(row[1:] for row in by_partition.agg(F.count("*"), F.sum("count")).collect())
    )
    assert (sum(row_counts), sum(count_sums)) == (90_000, 30_000**2 + 60_000)
    assert max(row_counts) < 1.2 * 90_000 / 20


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "int"), ("decimal(9, 1)", "int")]
)
def test_salted_join_matches_hot_keys_of_different_types(spark, types):
    facts_df = spark.range(20_000).withColumn("key", (F.col("id") % 2).cast(types[0]))
    lookup_df = spark.range(2).select(F.col("id").cast(types[1]).alias("key"))
    assert salted_join(facts_df, lookup_df, ["key"], "inner").count() == 20_000


@pytest.mark.parametrize(("max_bytes", "passing"), [(10**6, 0.012), (13_000, 0.17)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, passing
):
    num_blocks = compute_num_blocks(20_000, max_bytes)
    bloom_filter = BloomFilter(spark.range(20_000), F.xxhash64("id"), num_blocks)
    assert bloom_filter.words.count() * BLOCK_BYTES <= max_bytes
    candidates_df, rejected_df = bloom_filter.split(spark.range(120_000))
    assert rejected_df.filter("id < 20000").isEmpty()
    assert (
        candidates_df.count()
        == 120_000 - rejected_df.count()
        < 20_000 + passing * 100_000
    )


def test_bloom_filter_is_skipped_when_false_positive_rate_is_too_high():
    assert (
        compute_num_blocks(20_000, 12_000)
        == compute_num_blocks(1, 0)
        == compute_num_blocks(0, 1000)
        == 0
    )


@pytest.mark.parametrize(("how", "null_is_key"), [("left", False), ("inner", True)])
def test_sparse_lookup_shuffles_only_candidates_and_matches_regular_join(
    spark, setting, monkeypatch, how, null_is_key
):
    row_id = F.col("id")
    join_key = F.when(row_id % 100 > 0, F.when(row_id % 10 == 1, 20).otherwise(row_id))
    facts_df = spark.range(10_000).withColumn("key", join_key.cast("int"))
    lookup_df = spark.range(0, 10_000, 20).select(
        F.nullif(row_id, F.lit(0)).alias("key"), F.array(row_id)
    )
    expected_df = Lookup(lookup_df, ["key"], null_is_key).attach(facts_df, how)

    shuffled_counts = []

    def spy_salted_join(df, *args):
        shuffled_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr("namesift.operators.joins.salted_join", spy_salted_join)
    setting(BROADCAST_LIMIT_SETTING, 2000)
    joined_df = Lookup(lookup_df, ["key"], null_is_key).attach_sparse(facts_df, how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)
    assert len(shuffled_counts) == 1 and 1500 <= shuffled_counts[0] < 1700


def test_salted_join_splits_every_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 300)
    facts_df = spark.range(1_000_000).select((F.col("id") % 250).alias("key"), "id")
    joined_df = salted_join(facts_df, spark.range(250).toDF("key"), ["key"], "inner")
    partitions_per_key = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
        .collect()
    )
    assert len(partitions_per_key) == 250 and all(n > 1 for _, n in partitions_per_key)


@pytest.mark.parametrize(
    "name",
    ["incremental_analysis_export", "learned_invalid_names", "placeholder_names"],
)
def test_jobs_scan_records_twice_and_avoid_shuffle_joins(
    spark, setting, awkward_dir, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans(spark) as plan_nodes:
        PLANS[name](spark, awkward_dir).collect()
    assert (
        sum(
            node.startswith("FileScan") and "name_records" in node
            for node in plan_nodes
        )
        == 2
    )
    assert not any(
        re.match("SortMergeJoin|ShuffledHashJoin", node) for node in plan_nodes
    )


def test_profiles_use_sort_merge_join_without_collect_or_broadcast(spark, awkward_dir):
    plan = get_final_plan(spark, "profile_category_shifts", awkward_dir)
    assert "SortMergeJoin" in plan and not re.search(
        "collect_list|Subquery|Broadcast", plan
    )


def test_unreferenced_checkpoints_are_cleaned_up(spark):
    def list_checkpoints():
        return set(Path(shared_folder(spark)).glob("*/rdd-*"))

    existing = list_checkpoints()
    checkpointed_df = reliable_checkpoint(spark.range(3))
    [folder] = list_checkpoints() - existing
    del checkpointed_df
    for _ in range(50):
        gc.collect()
        spark._jvm.System.gc()
        if not folder.exists():
            return
        time.sleep(0.2)
    pytest.fail(f"{folder} is still there")


def test_lookup_size_estimate_accounts_for_row_width(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 10_000)
    narrow_df, wide_df = (
        spark.range(5).withColumn("text", F.repeat(F.lit("a"), n)) for n in (10, 5000)
    )
    assert Lookup(narrow_df, ["id"]).fits_in_memory
    assert not Lookup(wide_df, ["id"]).fits_in_memory
    assert not Lookup(
        wide_df.withColumn("text", F.array(F.struct("text"))), ["id"]
    ).fits_in_memory


def test_running_totals_continue_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 9)
    totals = {"place": F.lit(1), "so_far": F.col("id")}
    ranked_df = with_running_totals(spark.range(1000), [F.desc("id")], totals)
    ids = range(999, -1, -1)
    expected = zip(ids, range(1, 1001), accumulate(ids), strict=True)
    assert sorted(collect_rows(ranked_df), reverse=True) == list(expected)
    assert not re.search(
        "SinglePartition|hashpartitioning", get_physical_plan(ranked_df)
    )


def test_runs_get_unique_folders_under_shared_folder(spark):
    first = unique_run_folder(spark, "audit")
    second = unique_run_folder(spark, "audit")
    assert first != second
    assert first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
