"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesift.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key id size claim code draw copies digest file kept others version _salt".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int = 60, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


# Covers nulls, blanks, whitespace variants, a very long text, duplicate rows and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, " two\x0bWords "),
    (6, "no\xa0break here \x1c \x00 \U0001f600 İstanbul ß <|endoftext|> # a|b"),
    (7, random_text(7, 30_000)),
    (8, "echo " * 3000),
    (9, random_text(9)),
    (9, random_text(9)),
    (10, random_text(10)),
    (10, random_text(11)),
    (-12, "line one\n\n \nline one\n" + random_text(12) + "\n \nline one"),
    (2**63 - 1, random_text(9).replace(" ", "\n\n")),
    (None, random_text(10)),
    (None, random_text(13)),
    (None, None),
]


def create_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def assert_columns_unchanged(result: DataFrame, original: DataFrame) -> None:
    assert result.dtypes == original.dtypes
    assert set(map(tuple, result.select(CONFLICTING_COLUMNS).collect())) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def null_last(row_id: int | None) -> tuple[bool, int]:
    return row_id is None, row_id or 0


def write_documents(path: Path, rows: Sequence[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    pq.write_table(pa.Table.from_struct_array(pa.array(rows, pa.struct(schema))), path)
