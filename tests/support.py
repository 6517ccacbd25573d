"""Shared test helpers for source tables, DuckDB, failure injection and result comparison."""

import io
import math
from contextlib import redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martkit import plain_sql
from martkit.sources.files import Journal
from martkit.sources.schemas import SCHEMAS


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source schema. Omitted columns are null."""
    assert all(set(row) <= set(SCHEMAS[name].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def source(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_into_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Copy the source tables into DuckDB. Views would rely on file statistics that omit NaN."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create(name)
    return connection


def run_reference_sql(source_dir: str, name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    with load_into_duckdb(source_dir) as connection:
        return connection.sql(plain_sql.build_query(name)).to_arrow_table()


def add_source_file(source_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a new Parquet file to a source table."""
    folder = source_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def inject_commit_failure(
    monkeypatch, table_name: str, commit_number: int, after: bool = False
) -> None:
    """Raise a RuntimeError once, just before or just after a table's nth commit."""
    original_append = Journal.append
    counter = count(1)

    def failing_append(journal, *args):
        should_fail = (
            journal.folder.path.endswith(f"/{table_name}/_commits")
            and next(counter) == commit_number
        )
        entry = original_append(journal, *args) if after or not should_fail else None
        if should_fail:
            raise RuntimeError("stopped by the test")
        return entry

    monkeypatch.setattr(Journal, "append", failing_append)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def _sorted_records(
    table: pa.Table, exact_cols: list[str], float_cols: list[str]
) -> list[dict]:
    def sort_key(row: dict) -> list:
        float_keys = [
            "" if row[name] is None else f"{row[name] + 0.0:.7g}" for name in float_cols
        ]
        return [repr(row[name]) for name in exact_cols] + float_keys

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch, if any, ignoring row order and floating-point error."""
    if set(actual.column_names) != set(expected.column_names):
        return (
            f"columns differ: {set(actual.column_names) ^ set(expected.column_names)}"
        )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    for row, expected_row in zip(
        *[_sorted_records(t, exact_cols, float_cols) for t in (actual, expected)]
    ):
        if mismatches := {
            c: (row[c], expected_row[c])
            for c in row
            if not _values_equal(row[c], expected_row[c])
        }:
            return f"{len(actual)} rows for {len(expected)}; (got, expected) {mismatches} in {row}"
    return (
        None
        if len(actual) == len(expected)
        else f"{len(actual)} rows for {len(expected)}"
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    mismatch = difference(*tables)
    assert mismatch is None, mismatch
