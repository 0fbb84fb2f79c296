"""Tests for per-name features and scores. Names are synthetic, many intentionally malformed."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namesift.functions.names import FEATURE_TYPES, char_count, has_title
from namesift.functions.scores import DEFAULT_PROFILE, Rule, ScoreProfile
from namesift.operators.features import name_features
from namesift.operators.scoring import score_features, score_names, with_score
from namesift.sources.tables import create_small_df
from namesift.validation import InputError
from tests import naive
from tests.awkward import EDGE_CASE_NAMES
from tests.support import WHITESPACE_CHARS, create_names_df, collect_rows

EDGE_CASE_CHARACTERS = (
    WHITESPACE_CHARS + "aZmrDS.-'@,7٣é王яل\xa0\x85\x00\x1f\U00020000ſ"
)


def assert_matches_python_reference(spark, names):
    names_df = create_small_df(spark, [(name,) for name in names], "name string")
    for row in score_features(name_features(names_df)).toArrow().to_pylist():
        name, score = row["name"], naive.score(row["name"])
        score_fields = {
            "anomaly_score": score,
            "anomaly_category": naive.category(score),
        }
        assert row == {"name": name, **naive.features(name), **score_fields}
        assert 0 <= score <= 13


def test_edge_case_names_match_reference(spark):
    assert_matches_python_reference(spark, EDGE_CASE_NAMES)


def test_first_three_unicode_planes_match_reference(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x30000), sys.maxunicode]
    assert_matches_python_reference(spark, map(chr, code_points))


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(EDGE_CASE_CHARACTERS, max_size=55), min_size=40, max_size=60
    )
)
def test_random_names_match_reference(spark, names):
    assert_matches_python_reference(spark, names)


def test_scores_at_category_boundaries(spark):
    expected = {
        "Li": (0, "NORMAL"),
        "x" * 50: (0, "NORMAL"),
        "Dr. O'Velt-Osk": (0, "NORMAL"),
        "김민수": (0, "NORMAL"),
        "x" * 51: (2, "LOW"),
        "J.R. Li": (2, "LOW"),
        "\xa0": (3, "LOW"),
        "王Ольга": (3, "LOW"),
        "a_b": (4, "MEDIUM"),
        "Ida٣": (5, "MEDIUM"),
        "a#1": (6, "MEDIUM"),
        "@": (7, "HIGH"),
        None: (10, "HIGH"),
        " \t": (13, "HIGH"),
        "王1@.." + "x" * 46: (13, "HIGH"),
    }
    scored_rows = score_names(create_names_df(spark, list(expected))).collect()
    assert {
        row.name: (row.anomaly_score, row.anomaly_category) for row in scored_rows
    } == expected


def test_feature_columns_are_appended_in_fixed_order(spark):
    input_df = create_small_df(spark, [(1, "Ida")], "id int, `full.name` string")
    assert name_features(input_df, "full.name").dtypes == [
        *input_df.dtypes,
        *FEATURE_TYPES.items(),
    ]


@pytest.mark.parametrize(
    ("column", "complaint"), [("nick", "missing"), ("record_id", "bigint")]
)
def test_error_identifies_missing_or_non_string_column(spark, column, complaint):
    with pytest.raises(InputError, match=f"'{column}'.*{complaint}"):
        name_features(create_names_df(spark, ["Ida"]), column)


def test_titles_and_counted_characters_are_configurable(spark):
    names_df = create_names_df(spark, ["Mme. D’Osk", "Dr. Li", None])
    result_df = names_df.select(
        has_title("name", ["mme"]).alias("title"), char_count("name", "’")
    )
    assert collect_rows(result_df) == [(True, 1), (False, 0), (False, 0)]


def test_score_profile_overrides_weights_thresholds_and_limits(spark):
    profile = ScoreProfile(non_latin_weight=0, max_length=4, high_from=2)
    scored_df = score_names(
        create_names_df(spark, ["王芳", "Ida Velt"]), profile=profile
    )
    actual = collect_rows(scored_df.select("anomaly_score", "anomaly_category"))
    assert actual == [(0, "NORMAL"), (2, "HIGH")]


def test_custom_rules_add_to_score(spark):
    placeholder_rule = Rule("filler", F.col("name_trimmed") == "Unknown", 5)
    features_df = name_features(create_names_df(spark, [" Unknown", "Ida", None]))
    scored_df = with_score(features_df, [*DEFAULT_PROFILE.rules(), placeholder_rule])
    assert [row.anomaly_score for row in scored_df.collect()] == [5, 0, 10]
