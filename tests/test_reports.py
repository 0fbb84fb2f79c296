"""Tests for profiles, listings and length statistics on tables small enough to verify by hand."""

import math
import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namesift.operators import distributions, listings, outliers, parts, trends
from namesift.operators.clipping import clip_lengths
from namesift.operators.features import name_features
from namesift.operators.scoring import anomaly_distribution, score_names
from namesift.operators.source_defects import placeholder_names
from namesift.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    create_names_df,
    create_people_df,
    collect_rows,
)


def create_people_with_name_lengths(spark, lengths):
    return create_people_df(
        spark, [(None if n is None else "a" * n, None, "Velt") for n in lengths]
    )


def test_anomaly_distribution_is_sorted_alphabetically_and_omits_empty_categories(
    spark,
):
    scored_df = score_names(create_names_df(spark, ["Ida", "a_b", None, "Li", ""]))
    assert collect_rows(anomaly_distribution(scored_df)) == [
        ("HIGH", 2),
        ("MEDIUM", 1),
        ("NORMAL", 2),
    ]


def test_top_anomalies_are_sorted_and_exclude_normal_names(spark):
    scored_df = score_names(
        create_names_df(spark, ["b_b", "Ida", None, "a_b", "", "a_b"])
    ).repartition(3)
    assert [row.name for row in listings.top_anomalies(scored_df).collect()] == [
        *("", None, "a_b", "a_b", "b_b")
    ]


def test_null_part_makes_space_flag_null_unless_another_part_has_space(spark):
    names = [("Ida", None, "Velt"), ("Ida", None, "van Li"), ("a", "M.", "b\tc")]
    people_df = create_people_df(spark, names)
    flags_df = parts.part_features(people_df).select(
        "name_has_space", "is_middle_initial"
    )
    assert collect_rows(flags_df) == [(None, None), (True, None), (False, True)]


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([None], (None, None, None)),
        ([4, None], (4.0, None, None)),
        ([7, 7, 7], (7.0, 0.0, 7.0)),
        ([0, 2, 4], (2.0, 2.0, 6.0)),
    ],
)
def test_outlier_bounds_on_small_samples(spark, lengths, expected):
    people_df = create_people_with_name_lengths(spark, lengths)
    assert collect_rows(outliers.outlier_bounds(people_df, ["first_name"])) == [
        expected
    ]
    assert outliers.length_outliers(people_df).collect() == []
    assert outliers.two_sided_length_outliers(people_df, "person_id").collect() == []


def test_length_equal_to_bound_is_not_an_outlier(spark):
    lengths = [4, 4, 5, 5, 5, 5, 7]
    assert statistics.mean(lengths) + 2 * statistics.stdev(lengths) == 7
    assert (
        outliers.length_outliers(
            create_people_with_name_lengths(spark, lengths)
        ).collect()
        == []
    )
    outliers_df = outliers.length_outliers(
        create_people_with_name_lengths(spark, [*lengths, 5])
    )
    assert collect_rows(outliers_df) == [("a" * 7, "Velt", 7, 4)]


def test_histogram_includes_empty_bins(spark):
    people_df = create_people_with_name_lengths(spark, [3, 0, 3])
    bins_df = distributions.length_histogram(
        distributions.value_length_counts(people_df, "first_name")
    )
    assert sorted(collect_rows(bins_df)) == [(0, 1), (1, 0), (2, 0), (3, 2)]


def test_density_with_explicit_bandwidth(spark):
    counts_df = create_small_df(spark, [(2, 1), (4, 3)], "length int, n bigint")
    kernel = statistics.NormalDist().pdf
    expected = [(i, 2.0 + i, kernel(i) + 3 * kernel(2 - i)) for i in range(3)]
    assert_same_rows(
        distributions.length_density(counts_df, points=3, bandwidth=1), expected
    )


@pytest.mark.parametrize("rows", [1, 5])
def test_density_is_empty_for_single_distinct_length(spark, rows):
    counts_df = create_small_df(spark, [(4, rows)], "length int, n bigint")
    assert distributions.length_density(counts_df).collect() == []


def clip_iteratively(lengths):
    bounds = []
    while len(lengths) >= 2:
        bound = statistics.mean(lengths) + 2 * statistics.stdev(lengths)
        if max(lengths) <= bound + 1e-9:
            break
        bounds.append(bound)
        lengths = [length for length in lengths if length <= bound + 1e-9]
    return bounds, lengths


LENGTH_COUNTS = st.dictionaries(
    st.integers(0, 30) | st.integers(0, 30_000),
    st.sampled_from([1, 1, 1, 2, 9, 60]),
    min_size=1,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(LENGTH_COUNTS, min_size=25, max_size=25))
def test_sigma_clipping_matches_iterative_reference(spark, groups):
    groups = [*groups, {5: 200} | {3**power: 1 for power in range(2, 19)}]
    rows = [
        (key, length, n)
        for key, group in enumerate(groups)
        for length, n in group.items()
    ]
    clipped_df = clip_lengths(
        create_small_df(spark, rows, "key int, length int, n bigint"), ["key"]
    )
    results = {row.key: row for row in clipped_df.collect()}
    for key, group in enumerate(groups):
        bounds, inliers = clip_iteratively(
            [length for length, n in group.items() for _ in range(n)]
        )
        assert results[key].pass_bounds == pytest.approx(bounds)
        assert (results[key].kept.length, results[key].kept.sums.n) == (
            max(inliers),
            len(inliers),
        )
        assert set(results[key].dropped) == set(group) - set(inliers)


def test_alert_requires_seven_days_of_history_within_four_weeks(spark):
    def make_rows(source_id, baseline_days, spike_day):
        entries = [(day, "Ida") for day in baseline_days] + [
            (spike_day, "#"),
            (spike_day, "Ida"),
        ]
        return [
            (100 * source_id + i, name, None, source_id, None, timestamp_at(days=day))
            for i, (day, name) in enumerate(entries)
        ]

    rows = (
        make_rows(1, range(7), 28)
        + make_rows(2, range(7), 29)
        + make_rows(3, range(6), 7)
    )
    alerts_df = trends.source_quality_alerts(create_df(spark, "name_records", rows))
    assert collect_rows(alerts_df) == [
        (1, timestamp_at(days=28).date(), 2, 50.0, 7, 0.0)
    ]


@pytest.mark.parametrize(("total", "listed"), [(500, 100), (501, 0)])
def test_placeholder_requires_at_least_one_percent_of_records(spark, total, listed):
    names = [f"Filler {i % 100}" for i in range(500)] + [None] * (total - 500)
    records_df = create_names_df(spark, names)
    placeholders = placeholder_names(records_df.union(records_df.limit(7))).collect()
    assert len(placeholders) == listed
    assert all(row.n == 5 and math.isclose(row.pct, 1) for row in placeholders)


def test_preview_breaks_ties_independently_of_input_order(spark):
    df = spark.range(20).withColumns(
        {"tie": F.lit(0), "notes": F.create_map("id", "id")}
    )
    for input_df in (df, df.orderBy(F.desc("id"))):
        preview_rows = listings.preview(input_df, order_by=["tie"]).collect()
        assert [row.id for row in preview_rows] == [0, 1, 2, 3, 4]


def test_flag_samples_include_duplicates_only_to_reach_five_rows(spark):
    hyphenated = [f"Ida-{letter}" for letter in "abcdef"]
    names = hyphenated * 9 + ["O'Ne"] * 9 + ["D'Arcy"] + ["7"] * 2
    samples = Counter(
        collect_rows(
            listings.flag_samples(name_features(create_names_df(spark, names)))
        )
    )
    assert (
        sorted(n for (flag, *_), n in samples.items() if flag == "hyphens") == [1] * 5
    )
    assert (samples["apostrophes", "O'Ne", 1], samples["apostrophes", "D'Arcy", 1]) == (
        4,
        1,
    )
    assert samples["digits", "7", None] == 2
