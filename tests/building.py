"""Helpers for writing small Parquet extracts in tests."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.sources.schema import AMOUNT, DATE, EXTRACTS, ID, INT, PRICE, TEXT, TIME

_ARROW_TYPES = {
    ID: pa.int64(),
    INT: pa.int32(),
    TEXT: pa.string(),
    DATE: pa.date32(),
    TIME: pa.timestamp("us"),
    PRICE: pa.decimal128(10, 2),
    AMOUNT: pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}
_TEXT_PARSERS = {
    DATE: date.fromisoformat,
    TIME: datetime.fromisoformat,
    PRICE: Decimal,
    AMOUNT: Decimal,
}


def rows(columns: str, *values: object) -> list[dict]:
    """Build records from space-separated column names and one tuple per row (or a bare value for a single column)."""
    names = columns.split()
    return [
        dict(zip(names, row if len(names) > 1 else (row,), strict=True))
        for row in values
    ]


def add_extract_file(folder: str | Path, name: str, records: list[dict]) -> Path:
    """Append one Parquet file to an extract.

    Omitted keys default to the 1-based row number and other omitted columns to null. Strings are parsed to the
    column's type.
    """
    table = EXTRACTS[name]
    records = [
        {table.key: row_number, **record}
        for row_number, record in enumerate(records, 1)
    ]
    assert all(
        set(record) <= set(table.columns) for record in records
    ), f"unknown column for {name}"
    columns = {}
    for field in table.fields:
        parse = _TEXT_PARSERS.get(field.type, str)
        values = [record.get(field.name) for record in records]
        typed_values = [
            parse(value) if isinstance(value, str) else value for value in values
        ]
        columns[field.name] = pa.array(typed_values, _ARROW_TYPES[field.type])
    path = Path(folder) / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(EXTRACTS)
    for name in EXTRACTS:
        add_extract_file(folder, name, tables.get(name, []))
    return str(folder)


def read_extract(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
