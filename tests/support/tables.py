"""Helpers for building small input tables from Python rows."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docglean.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)


def at(**offset) -> datetime:
    """Return ``START_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return START_TIME + timedelta(**offset)


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def responses(*specs) -> list[dict]:
    """Build a response log with one row per spec, timestamped one minute apart.

    Each spec is ``(url, body)`` for status 200, ``(url, status)`` or ``(url, status, location)``.
    """
    return [_build_response_row(index, *spec) for index, spec in enumerate(specs)]


def _build_response_row(index, url, body_or_status, redirect_to=None) -> dict:
    row = {
        "response_id": index,
        "product_id": 1,
        "url": url,
        "fetched_at": at(minutes=index),
    }
    if isinstance(body_or_status, str):
        body_or_status = body_or_status.encode()
    if isinstance(body_or_status, bytes):
        return row | {"status": 200, "content": body_or_status}
    return row | {"status": body_or_status, "redirect_to": redirect_to}
