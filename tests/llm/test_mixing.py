"""Tests for water-filling allocation and for mixing sources to their target sizes."""

from collections import Counter, defaultdict

import pytest

from namesift.llm.mixing import (
    Mixture,
    count_copies,
    mix_sources,
    named_weights,
    water_fill,
)
from namesift.llm.queries import TRAINING_MIXTURE
from namesift.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    random_text,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    ("epochs", "targets"),
    [
        # With a budget of 600, a is capped at 20. Redistributing the excess raises b from 150
        # to 193, above its own cap, so c gets the remainder.
        (1.5, {"a": 20, "b": 180, "c": 400, "unwanted": 0}),
        (0.05, {"a": 10, "b": 5, "c": 5, "unwanted": 0}),
        (9, {"a": 20, "b": 180, "c": 500, "unwanted": 0}),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, epochs, targets
):
    rows = [("a", 10, 2.0), ("b", 90, 1.0), ("c", 250, 1.0), ("unwanted", 50, None)]
    sources_df = create_small_df(
        spark, rows, "source string, source_size bigint, weight double"
    )
    allocation_df = water_fill(sources_df, epochs, max_epochs=2)
    assert dict(allocation_df.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark):
    source_names = ["hot", "hot", "hot", "Z", "é", None]
    rows = [(i, random_text(i, i % 50), source_names[i % 6]) for i in range(600)] + [
        (600, None, "empty")
    ]
    copy_count_rows = count_copies(
        create_small_df(spark, rows, SCHEMA), TRAINING_MIXTURE
    ).collect()

    sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in copy_count_rows:
        sizes[row.source] += len(words(rows[row.doc_id][1]))
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
    # In code point order, Z, empty, hot, é and null have weights 3, 1, 2, 3 and 1; Z and é are capped.
    remaining_budget = 1.5 * sizes.total() - 2 * (sizes["Z"] + sizes["é"])
    targets = {"Z": 2 * sizes["Z"], "é": 2 * sizes["é"], "empty": 0}
    targets |= {"hot": remaining_budget * 2 / 3, None: remaining_budget / 3}
    assert {row.source: row.target for row in copy_count_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in copy_count_rows} == sizes
    assert all(
        abs(sampled_sizes[source] - target) <= 25 for source, target in targets.items()
    )
    assert copies["Z"] == {2} and copies["hot"] == copies[None] == {1, 2}

    reordered_df = create_small_df(spark, rows[::-1], SCHEMA).repartition(3)
    mixed_counts = Counter(
        row.doc_id for row in mix_sources(reordered_df, TRAINING_MIXTURE).collect()
    )
    assert mixed_counts == Counter({row.doc_id: row.copies for row in copy_count_rows})


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    docs = with_conflicting_columns(
        create_small_df(spark, [*rows, (0, "not named", "other")], SCHEMA)
    )
    mixed_df = mix_sources(
        docs, Mixture(named_weights({None: 1}), epochs=3, max_epochs=3)
    )
    assert_columns_unchanged(mixed_df, docs)
    assert Counter(tuple(row)[:3] for row in mixed_df.collect()) == Counter(rows * 3)
