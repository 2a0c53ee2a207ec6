"""Run the SQL statements in DuckDB and compare results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from darkhour.plans import sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(statement))


def expected_result(data_dir: str, query_name: str) -> pa.Table:
    """Return the result of running the named query's SQL against ``data_dir``."""
    return run_sql(data_dir, sql.statement(query_name))


def diff_results(actual: pa.Table, expected: pa.Table) -> list:
    """Return up to three differences between two results, comparing doubles with a tolerance."""
    if actual.column_names != expected.column_names:
        return [(actual.column_names, expected.column_names)]
    row_count_diff = (
        []
        if actual.num_rows == expected.num_rows
        else [f"{actual.num_rows} rows for {expected.num_rows}"]
    )
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    return (
        row_count_diff
        + [
            (actual_row, expected_row)
            for actual_row, expected_row in row_pairs
            if not all(map(_values_match, actual_row, expected_row))
        ]
    )[:3]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
