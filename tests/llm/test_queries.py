"""Tests that full-table queries match their reference SQL and handle empty input."""

import duckdb
import pyarrow as pa
import pytest

from namesift.llm import queries, sql
from namesift.llm.tables import DOCUMENTS_SCHEMA, PAGES_SCHEMA
from namesift.sources.tables import create_small_df
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.quality_verdicts: sql.BASE_QUALITY_SQL,
    queries.exact_duplicates: sql.EXACT_DUPLICATES_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.repeated_passages: sql.REPEATED_PASSAGES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.page_texts,
    queries.language_predictions,
    queries.shard_assignments,
    queries.source_mix,
    queries.token_digests,
    queries.near_duplicates,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("pages", PAGES_SCHEMA)):
        create_small_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, sample_dir).select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
