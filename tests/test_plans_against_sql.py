"""Check that each query with a SQL equivalent returns the same columns, types and rows."""

from functools import partial

import pytest

from namesift.operators.joins import BROADCAST_LIMIT_SETTING
from namesift.plans.catalog import all_plans, get_plan_sql
from namesift.sources.exports import run_concurrently
from tests.support import assert_matches_sql

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if get_plan_sql(plan)]
PLANS_WITH_JOINS = (
    "category_rollup",
    "clipped_source_outliers",
    "configured_scores",
    "correction_outcomes",
    "delivery_quality_gate",
    "high_priority_backlog",
    "learned_market_cutoffs",
    "lookalike_letter_repairs",
    "market_length_outliers",
    "merge_name_corrections",
    "middle_initial_expansions",
    "name_part_mismatches",
    "name_surprise_scores",
    "placeholder_names",
    "swapped_name_parts",
    "truncated_name_rates",
)


def compare(spark, name, data_dir):
    try:
        assert_matches_sql(
            PLANS[name](spark, data_dir), get_plan_sql(PLANS[name]), data_dir
        )
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


@pytest.mark.parametrize("name", WITH_SQL)
def test_result_matches_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    run_concurrently(
        spark, *(partial(compare, spark, name, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize("name", PLANS_WITH_JOINS)
def test_result_matches_sql_with_broadcast_disabled(spark, setting, sample_dir, name):
    setting(BROADCAST_LIMIT_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    compare(spark, name, sample_dir)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_distinct_names", 0),
        ("approx_frequent_names", 0),
        ("category_review_sample", 0),
        ("consolidate_people", 0),
        ("flag_pattern_clusters", 0),
        ("garbled_names", 0),
        ("invalid_name_model_quality", 0),
        ("learned_invalid_names", 0),
        ("learned_name_repairs", 0),
        ("learned_rule_weights", 8),
        ("name_repair_accuracy", 0),
        ("repeated_registrations", 0),
        ("sampled_quality_profile", 13),
        ("spelling_variant_roots", 0),
    ],
)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, name, rows):
    assert len(PLANS[name](spark, empty_dir).collect()) == rows
