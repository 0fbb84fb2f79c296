"""Tests comparing suffix arrays and quality rules with brute-force implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from namesift.llm.quality import QualityRules, drop_low_quality, measure_quality
from namesift.llm.suffix_array import lcp_array, maximal_repeats, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, max_examples=200)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffixes = [symbols[start:] for start in order]
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes, strict=False)
    ]
    array = np.array(symbols, dtype=np.int64)
    assert suffix_array(array).tolist() == order
    assert lcp_array(array, suffix_array(array)).tolist() == expected_lcp


@settings(deadline=None, max_examples=200)
@given(SEQUENCES)
def test_maximal_repeats_match_brute_force(symbols):
    spans = [(a, b) for b in range(len(symbols) + 1) for a in range(b)]
    counts = Counter(tuple(symbols[a:b]) for a, b in spans)
    repeated = {(a, b) for a, b in spans if counts[tuple(symbols[a:b])] > 1}
    maximal = {
        (a, b - a) for a, b in repeated if not {(a - 1, b), (a, b + 1)} & repeated
    }
    assert (
        set(zip(*maximal_repeats(np.array(symbols, dtype=np.int64)), strict=True))
        == maximal
    )


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_edge_case_metrics_match_reference(spark):
    metrics_df = measure_quality(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *expected_base_metrics(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(metrics_df.select("doc_id", *columns), expected)


def test_repetition_limits_reject_documents_that_pass_base_rules(spark):
    def make_text(repeat_words: int, total_words: int) -> str:
        return f"{random_text(0, repeat_words)} {random_text(1, total_words - 2 * repeat_words)} {random_text(0, repeat_words)}"

    texts = [
        make_text(100, 2000),
        make_text(101, 2000),
        make_text(18, 200),
        make_text(14, 150),
        random_text(2),
    ]
    rows = (
        measure_quality(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.longest_repeat for row in rows[:4]] == [100, 101, 18, 14]
    assert [round(row.covered_fraction, 2) for row in rows] == [0.1, 0.1, 0.18, 0, 0]
    assert [row.kept for row in rows] == [True, False, False, True, True]


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    filtered_df = drop_low_quality(docs, QualityRules(min_words=61))
    assert_columns_unchanged(filtered_df, docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [-12, 7]
