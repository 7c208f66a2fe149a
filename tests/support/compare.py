"""Helpers for reading job results and comparing them regardless of row order."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from docglean.sources.store import COMMIT_MARKER, StoredTable, VersionedFolder
from docglean.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def stored(spark, output_dir, name: str):
    """Read a table that a job wrote under ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


def documents(spark, output_dir, name: str) -> dict[str, str]:
    """Return the text of each document last published under ``output_dir``, keyed by path."""
    root = Path(
        VersionedFolder(spark, f"{output_dir}/{name}")
        .current()[-1]
        .path.removeprefix("file:")
    )
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and COMMIT_MARKER not in path.name
    )
    return {str(path.relative_to(root)): path.read_text() for path in files}


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(_normalize_value(row) for row in collect_rows(actual))
    expected_counts = Counter(_normalize_value(row) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(f"{value:.10g}") if isinstance(value, float) else value


def evaluate_column(spark, column, schema: str, *rows) -> list:
    """Evaluate ``column`` on each input row, preserving order. A row may be a single value."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(tuples, schema).select(column)
        )
    ]
