"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from namesift.functions.characters import WHITESPACE
from namesift.sources.schemas import TABLE_SCHEMAS
from namesift.sources.tables import create_small_df

SCHEMAS = {**TABLE_SCHEMAS, "customer": "c_name string", "supplier": "s_name string"}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 UTC."""
    return BASE_TIMESTAMP + timedelta(**offset)


def arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[table_name])


def create_names_df(spark: SparkSession, names: Sequence[str | None]) -> DataFrame:
    """Create a single-source `name_records` DataFrame from the given names, with ids starting at 0."""
    rows = [
        (i, name, i, 1, timestamp_at(minutes=i), timestamp_at(minutes=i))
        for i, name in enumerate(names)
    ]
    return create_df(spark, "name_records", rows)


def create_people_df(spark: SparkSession, name_parts: Sequence[Sequence]) -> DataFrame:
    """Create a `people` DataFrame from (first, middle, last) names.

    Ids start at 0, and all rows have the same age and source.
    """
    return create_df(
        spark, "people", [(i, *names, 40, 1) for i, names in enumerate(name_parts)]
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in their existing order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(result: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Collect and sort rows, comparing floats last so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        timestamps = [value for value in row if isinstance(value, datetime)]
        return (
            exact_values,
            timestamps,
            [value for value in row if isinstance(value, float)],
        )

    rows = collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results contain the same rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, one operator per line."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().replace(WHITESPACE, " ")


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the node descriptions of all plans executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    node_descriptions = []
    baseline_id = get_last_execution_id()
    yield node_descriptions
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        node_descriptions += [nodes.apply(i).desc() for i in range(nodes.size())]
