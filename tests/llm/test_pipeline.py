"""Tests for the corpus pipeline, using documents with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from namesift.llm.tables import DOCUMENTS_SCHEMA
from namesift.sources.tables import create_small_df
from namesift.workspace import reliable_checkpoint
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    random_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def table(spark, rows):
    full_rows = [
        (doc_id, text, None, f"s{(doc_id or 0) % 2}", None) for doc_id, text in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(2)


def test_each_stage_removes_only_its_target_defect(spark):
    clean_rows = [(n, random_text(n, 80)) for n in range(20)]
    too_short = (20, "three words only")
    repetitive = (21, random_text(21, 10) * 8)
    whitespace_variant = (22, random_text(3, 80).replace(" ", "", 1))
    case_variant = (23, random_text(4, 80).upper())
    docs = table(
        spark, [*clean_rows, too_short, repetitive, whitespace_variant, case_variant]
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = reliable_checkpoint(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["quality_rules"] == Counter([*range(20), 22, 23])
    assert ids_by_stage["exact_dedup"] == Counter([*range(20), 23])
    assert ids_by_stage["simhash_near_dedup"] == Counter(range(20))
    # The higher-weighted source is capped at two epochs, leaving exactly one epoch for the other.
    assert (
        ids_by_stage["mix_sources"]
        == ids_by_stage["byte_bpe"]
        == Counter({n: 2 - n % 2 for n in range(20)})
    )
    assert all(len(row.packed_ids) == 4 * row.n_tokens > 0 for row in docs.collect())


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark):
    original_df = docs = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = reliable_checkpoint(stage(spark, docs, ""))
        assert_columns_unchanged(docs, original_df)
    assert encode(spark, original_df, "").count() == len(EDGE_CASE_DOCUMENTS)


def test_returns_no_rows_when_first_stage_drops_all_documents(spark, tmp_path):
    table(spark, [(1, None), (2, "short")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
