"""Schemas and readers for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesift.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's `documents.parquet`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `pages.parquet` from `data_dir`."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))
