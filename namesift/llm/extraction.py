"""Main text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.functions.common import ColumnOrName, as_column
from namesift.llm.dom import Node, parse_page
from namesift.llm.texts import CHUNK_BYTES, iter_chunks, encode_utf8
from namesift.llm.wrappers import (
    MIN_PAGES_FOR_INLINE_TEMPLATE,
    distinct_page_indices,
    extract_main_texts,
)
from namesift.operators.joins import Lookup

COHORT_PAGES = 32

# A task holds one cohort in memory at a time. Cohorts over either limit are processed in parts.
MAX_COHORT_PAGES = 128
MAX_COHORT_BYTES = 2**25

_RESULT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("text", pa.string()),
        ("rows", pa.int32()),
    ]
)


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(
        as_column(url), r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#\s]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url` and `text`.

    Each host's pages are hashed into cohorts of about `cohort_pages`, and a wrapper is induced per
    cohort. Every page is therefore parsed once, and large hosts are distributed across tasks. An
    oversized cohort is processed in parts, each aligned with reference pages from earlier parts.

    Text blocks are separated by a blank line. HTML that is null or has no article yields empty
    text. Pages without a host are processed individually. Duplicate rows and rows with null ids
    each get a result, and duplicate pages do not cause their article to be treated as template.
    Other columns are ignored, empty input produces no rows, and pages are never truncated.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").alias("url"),
        encode_utf8("html").alias("html"),
        extract_host("url").alias("host"),
    )
    # Duplicate rows hash to the same cohort, so counting them would leave other cohorts too small.
    page_count = F.approx_count_distinct("page_id") + F.count_if(
        F.col("page_id").isNull()
    )
    cohort_count = F.ceil(page_count / cohort_pages).alias("cohorts")
    large_hosts = Lookup(
        pages.groupBy("host").agg(cohort_count).where("cohorts > 1"), ["host"]
    )
    row_hash = F.xxhash64("page_id", "url", "html")
    bucketed = large_hosts.attach(pages).withColumn("lot", row_hash)
    bucketed = bucketed.withColumn(
        "cohort", F.pmod("lot", F.coalesce("cohorts", F.lit(1)))
    )
    bucketed = bucketed.drop("cohorts").repartition("host", "cohort")
    bucketed = bucketed.sortWithinPartitions("host", "cohort", "lot")
    texts = bucketed.mapInArrow(_extract_batches, from_arrow_schema(_RESULT_SCHEMA))
    return texts.withColumn("rows", F.explode(F.array_repeat(F.lit(0), "rows"))).drop(
        "rows"
    )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for cohort in _iter_cohorts(batches):
        for page in _extract_cohort_texts(cohort):
            buffer.append(page)
            buffer_bytes += len(page["html"]) + 256
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)


def _extract_cohort_texts(cohort: Iterable[dict]) -> Iterator[dict]:
    """Yield each page of a cohort once, with its extracted `text` added."""
    page_sizes: dict[Node, int] = {}
    for part in _split_cohort(cohort):
        page_sizes = _select_reference_pages(page_sizes)
        for page in part:
            page_sizes[parse_page(page["html"].decode(errors="replace"))] = len(
                page["html"]
            )
        texts = extract_main_texts(list(page_sizes))[-len(part) :]
        yield from (
            page | {"text": text} for page, text in zip(part, texts, strict=True)
        )


def _select_reference_pages(page_sizes: dict[Node, int]) -> dict[Node, int]:
    """Return the latest distinct pages with their byte sizes. Selects enough to infer a template,
    then more within the limits, to detect boilerplate that appears on only some pages.
    """
    pages = list(page_sizes)
    selected = []
    remaining_bytes = MAX_COHORT_BYTES // 2
    for page in (pages[index] for index in reversed(distinct_page_indices(pages))):
        if len(selected) < MIN_PAGES_FOR_INLINE_TEMPLATE:
            selected.append(page)
        elif len(selected) < COHORT_PAGES and page_sizes[page] <= remaining_bytes:
            selected.append(page)
            remaining_bytes -= page_sizes[page]
    return {page: page_sizes[page] for page in reversed(selected)}


def _split_cohort(cohort: Iterable[dict]) -> Iterator[list[dict]]:
    """Split a cohort at the page and byte limits. The first part has no reference pages, so it
    takes enough pages to infer a template, and its largest page is exempt from the byte limit.
    """
    part, page_sizes, is_first = [], [], True
    for page in cohort:
        part.append(page)
        page_sizes.append(len(page["html"]))
        part_bytes = sum(page_sizes) - max(page_sizes) if is_first else sum(page_sizes)
        is_full = len(part) >= MAX_COHORT_PAGES or part_bytes >= MAX_COHORT_BYTES
        if is_full and (not is_first or len(part) >= MIN_PAGES_FOR_INLINE_TEMPLATE):
            yield part
            part, page_sizes, is_first = [], [], False
    if part:
        yield part


def _iter_cohorts(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterable[dict]]:
    """Group sorted pages into cohorts, collapsing adjacent duplicates into one row with a count."""
    pages = (
        page
        for batch in batches
        for chunk in iter_chunks(batch["html"])
        for page in batch[chunk].to_pylist()
    )
    for (host, _), group in groupby(pages, itemgetter("host", "cohort")):
        cohort = (
            page | {"rows": sum(1 for _ in duplicates)}
            for page, duplicates in groupby(group)
        )
        if host:
            yield cohort
        else:
            yield from ([page] for page in cohort)
