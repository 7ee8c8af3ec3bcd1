"""Helpers for building small input tables in tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterbook.sources.schemas import SCHEMAS

GIB = 2**30

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,9)": pa.decimal128(38, 9),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "struct<place:string,storey:int>": pa.struct(
        [("place", pa.string()), ("storey", pa.int32())]
    ),
}


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file. Tuples must follow the schema's column order."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in SCHEMAS[table_name].items()
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, **rows: Sequence[tuple]) -> str:
    """Write every input table to ``directory``. Tables not in ``rows`` are written empty."""
    assert set(rows) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(directory)


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_storage_row(
    database_name: str,
    usage_date: str,
    database_gib: float | None,
    failsafe_gib: float | None = 0,
    account: str = "A",
    loaded: str | None = None,
) -> tuple:
    """Build a ``storage_usage`` row."""
    byte_sizes = [
        None if size is None else int(size * GIB)
        for size in (database_gib, failsafe_gib)
    ]
    return (
        account,
        day(usage_date),
        database_name,
        *byte_sizes,
        at(loaded or usage_date),
    )


def metered(
    warehouse_name: str,
    start_time: str,
    credits: object,
    account: str = "A",
    loaded: str | None = None,
) -> tuple:
    """Build a ``warehouse_metering`` row."""
    credits_used = None if credits is None else Decimal(str(credits))
    return (
        account,
        at(start_time),
        warehouse_name,
        credits_used,
        at(loaded or start_time),
    )


def make_ticket_row(row_id: int, table_id: int, width: int) -> tuple:
    """Build a ``ticket_rows`` row that serializes to a line of exactly ``width`` characters."""
    return (
        row_id,
        table_id,
        None,
        "x" * (width - len(',"",,,,\n')),
        None,
        None,
        None,
        None,
    )


def list_parquet_files(path: Path) -> set[Path]:
    return {
        file.relative_to(path) for file in path.rglob("*.parquet") if file.is_file()
    }
