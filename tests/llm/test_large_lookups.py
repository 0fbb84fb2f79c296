"""Tests that operators return the same rows when their lookup tables are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from namesift.llm.exact_dedup import drop_exact_duplicates
from namesift.llm.simhash import drop_near_duplicates
from namesift.llm.substring_dedup import remove_repeated_passages
from namesift.llm.warc import index_captures, read_warc, write_warc
from namesift.operators.bloom import BLOCK_BYTES, BloomFilter
from namesift.operators.joins import BROADCAST_LIMIT_SETTING
from namesift.workspace import unique_run_folder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, random_text
from tests.support import assert_same_rows, collect_rows

DUPLICATE_DOCUMENTS = [(100 + n, random_text(100 + n % 10)) for n in range(30)]


def archived(docs):
    pages_df = docs.toDF("page_id", "html", "_hash").withColumn(
        "url", F.lit("//example.org")
    )
    return index_captures(
        read_warc(write_warc(pages_df, unique_run_folder(docs.sparkSession, "warc")))
    )


@pytest.mark.parametrize(
    "operator",
    [archived, drop_exact_duplicates, drop_near_duplicates, remove_repeated_passages],
)
def test_bloom_filter_fallback_returns_same_rows(spark, setting, monkeypatch, operator):
    docs = (
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + DUPLICATE_DOCUMENTS)
        .coalesce(2)
        .withColumn("_hash", F.lit("own"))
    )
    expected = collect_rows(operator(docs))

    bloom_filters = []

    def bloom_filter_spy(*args):
        bloom_filters.append(BloomFilter(*args))
        return bloom_filters[-1]

    monkeypatch.setattr("namesift.operators.joins.BloomFilter", bloom_filter_spy)
    setting(BROADCAST_LIMIT_SETTING, BLOCK_BYTES)
    assert_same_rows(operator(docs), expected)
    assert bloom_filters
