"""Tests for streaming exact deduplication against a pure Python reference implementation."""

import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from namesift.llm.exact_dedup import ExactDedupStream, drop_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_unchanged,
    create_documents_df,
    null_last,
    with_conflicting_columns,
    words,
    write_documents,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def groups(rows) -> list[list]:
    rows_by_content = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), null_last(row[0]))):
        rows_by_content["".join(words(row[1]))].append(row)
    return list(rows_by_content.values())


def expected_dedup_results(rows) -> list[tuple]:
    return [
        (row[0], group[0][0], len(group), rank == 0)
        for group in groups(rows)
        for rank, row in enumerate(group)
    ]


def test_deduplicates_across_batches_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_job() -> ExactDedupStream:
        return ExactDedupStream(spark, str(tmp_path / "job"))

    def run_job(job: ExactDedupStream) -> ExactDedupStream:
        return job.catch_up(*job.open_inputs(str(tmp_path)))

    first_batch = EDGE_CASE_DOCUMENTS[:9]
    second_batch = EDGE_CASE_DOCUMENTS[9:]
    write_documents(
        tmp_path / "documents.parquet" / "first 100% [a].parquet", first_batch
    )
    assert_same_rows(
        run_job(make_job()).read().select(RESULT_COLUMNS),
        expected_dedup_results(first_batch),
    )

    write_documents(tmp_path / "documents.parquet" / "second.parquet", second_batch)
    failing_job = make_job()
    monkeypatch.setattr(failing_job.collisions, "write", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run_job(failing_job)
    assert_same_rows(
        make_job().read().select(RESULT_COLUMNS), expected_dedup_results(first_batch)
    )
    assert_same_rows(
        run_job(make_job()).read().select(RESULT_COLUMNS),
        expected_dedup_results(EDGE_CASE_DOCUMENTS),
    )

    checkpoint = tmp_path / "job" / "checkpoints" / "digests"
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    state = spark.read.format("statestore").load(str(checkpoint))
    assert state.count() == len(groups(EDGE_CASE_DOCUMENTS))
    assert {"doc_id", "file", "row"} <= set(
        re.findall(r"\w+", state.schema.simpleString())
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    # Lengths are unique within each file, so detecting these collisions needs the stored locator.
    rows_per_file = [
        [(1, "ab"), (2, "abc"), (3, "long one")],
        [(4, "cd"), (5, "a b c")],
        [(6, "c d")],
    ]
    for file_index, rows in enumerate(rows_per_file):
        write_documents(tmp_path / "in" / f"{file_index}.parquet", rows)
    job = ExactDedupStream(
        spark, str(tmp_path), digest=lambda text: F.length(text).cast("string")
    )
    job.catch_up(job.open_files(str(tmp_path / "in"), files_per_batch=1))
    assert_same_rows(
        job.read().select(RESULT_COLUMNS),
        expected_dedup_results(sum(rows_per_file, [])),
    )
    assert {row.digest for row in job.collisions.read().collect()} == {"2"}


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).withColumn("_metadata", F.lit(1))
    deduplicated = drop_exact_duplicates(docs)
    assert_columns_unchanged(deduplicated, docs)
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [group[0] for group in groups(EDGE_CASE_DOCUMENTS)],
    )
