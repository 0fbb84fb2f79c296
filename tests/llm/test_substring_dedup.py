"""Tests comparing substring deduplication with a brute-force sliding-window scan."""

import random

import pytest

from namesift.llm.substring_dedup import find_path_endpoints, remove_repeated_passages
from namesift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    create_documents_df,
    null_last,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows, k: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: null_last(row[0])):
        tokens, removed = words(row[1]), set()
        for start in range(len(tokens) - k + 1):
            window = tuple(tokens[start : start + k])
            if window in seen:
                removed.update(range(start, start + k))
            seen.add(window)
        results[row] = len(removed), [
            token for i, token in enumerate(tokens) if i not in removed
        ]
    return [(row[0], *results[row]) for row in rows]


def collect_results(result_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_removed, words(row.kept_text)) for row in result_df.collect()
    ]


def overlapping_documents() -> list[tuple]:
    """Generate texts from a three-word vocabulary (to force branching) and from shared passages."""
    rng = random.Random(0)
    word_pool = random_text(0, 300).split()

    def concat_random_passages() -> str:
        starts = (rng.randrange(300) for _ in range(4))
        return " ".join(
            word
            for start in starts
            for word in word_pool[start : start + rng.randrange(25)]
        )

    texts = [random_text(seed, seed, vocabulary=3) for seed in range(40)] + [
        concat_random_passages() for _ in range(40)
    ]
    return list(zip(rng.sample(range(-40, 40), 80), texts, strict=True))


@pytest.mark.parametrize(("k", "hash_bits"), [(7, 63), (2, 63), (7, 7)])
def test_removes_exactly_the_later_occurrences_despite_hash_collisions(
    spark, k, hash_bits
):
    rows = overlapping_documents()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows).coalesce(2), k, hash_bits
    )
    assert_same_rows(collect_results(result_df), brute_force_dedup(rows, k))


def test_handles_edge_case_rows_with_broadcast_disabled(spark, setting):
    setting("spark.namesift.maxBroadcastBytes", 0)
    overlapping_rows = [
        (100 + n, f"{random_text(100 + n, 9)} {random_text(0, 19 + n % 3)} end{n}")
        for n in range(30)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *overlapping_rows]
    docs = with_conflicting_columns(create_documents_df(spark, rows).coalesce(2))
    result_df = remove_repeated_passages(docs)
    assert_columns_unchanged(
        result_df.drop("kept_text", "removed_spans", "n_removed"), docs
    )
    assert_same_rows(collect_results(result_df), brute_force_dedup(rows, 20))


def test_preserves_whitespace_around_removed_passage(spark):
    docs = create_documents_df(
        spark, [(1, "a b\tc d"), (2, " first\n\nb c  d\nlast\xa0word \n")]
    )
    first, second = (
        remove_repeated_passages(docs, window_words=3).orderBy("doc_id").collect()
    )
    assert (first.kept_text, first.removed_spans) == (first.text, [])
    assert (second.kept_text, second.removed_spans) == (
        " first\n\nlast\xa0word \n",
        [(1, 4)],
    )


def test_finds_path_endpoints_where_walks_branch_start_or_end(spark):
    walks = [[1, 3, 5, 7, 9, 11], [1, 3, 5, 7, 9, 13], [7, 9]]
    transitions = [
        pair for walk in walks for pair in zip(walk, [*walk[1:], 0], strict=True)
    ]
    endpoints_df = find_path_endpoints(
        create_small_df(spark, transitions, "edge bigint, next bigint")
    )
    expected = [(1, True, False), (5, False, True), (7, True, False), (9, False, True)]
    assert_same_rows(endpoints_df, expected)
