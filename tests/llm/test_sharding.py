"""Tests that shards are balanced, ordered and have contiguous slots, even with skewed data."""

from collections import Counter, defaultdict

import pytest

from namesift.llm.queries import shard_assignments
from namesift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def imbalance(sizes: Counter) -> float:
    return (max(sizes.values()) - min(sizes.values())) * len(sizes) / sizes.total()


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir):
    rows = shard_assignments(spark, sample_dir).collect()
    sizes = sum((Counter({row.shard: row.size}) for row in rows), Counter())
    assert sorted(sizes) == list(range(8)) and imbalance(sizes) < 0.08
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    assert_contiguous_slots(rows)


def test_skewed_duplicate_and_null_texts_are_split_across_shards(spark):
    texts = (
        [random_text(0)] * 2000
        + [None] * 2000
        + [random_text(seed, seed % 90) for seed in range(2000)]
    )
    docs = create_documents_df(spark, list(enumerate(texts)))
    rows = assign_shards(docs, 5).collect()
    sizes = sum(
        (Counter({row.shard: len(row.text or "") + 1}) for row in rows), Counter()
    )
    assert len(sizes) == 5 and imbalance(sizes) < 0.05
    assert_contiguous_slots(rows)
    assert sorted(assign_shards(docs.repartition(3), 5).collect()) == sorted(rows)


def test_written_shards_are_ordered_by_custom_key(spark, tmp_path):
    docs = create_documents_df(
        spark, [(seed, random_text(seed, 3)) for seed in range(300)]
    )
    write_shards(assign_shards(docs, 3, key="text"), str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.text for row in written_rows] == sorted(
        random_text(seed, 3) for seed in range(300)
    )
    assert {row.shard for row in written_rows} == {0, 1, 2}


def test_every_edge_case_row_is_assigned_a_slot(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    sharded_df = assign_shards(docs, 40)
    assert_columns_unchanged(sharded_df.drop("shard", "slot"), docs)
    rows = sharded_df.collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.shard < 40 for row in rows)
    assert_contiguous_slots(rows)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, []), 0)
