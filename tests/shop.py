"""Builders for small, hand-written input tables. All people and products in the tests are fictional."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.sources.schemas import EXTRACTS, FEEDS, STAR, STOCK, Table

FEED_START = datetime(2026, 1, 1, tzinfo=timezone.utc)


class Shop:
    """A test data directory that simulates a source system by appending Parquet files to its tables."""

    def __init__(self, folder: Path):
        self.folder = folder
        self._deliveries = 0

    def add(self, **rows_by_table: Iterable[dict]) -> str:
        """Append one file to each given table and return the directory. Other missing tables are created empty."""
        self._deliveries += 1
        for table in (*STAR, *EXTRACTS, *FEEDS, STOCK):
            path = self.folder / f"{table.name}.parquet"
            if table.name in rows_by_table or not path.exists():
                path.mkdir(parents=True, exist_ok=True)
                arrow_table = _to_arrow_table(table, rows_by_table.get(table.name, []))
                pq.write_table(
                    arrow_table, path / f"part-{self._deliveries:03d}.parquet"
                )
        return str(self.folder)


def make_sale(
    order: str | None = "A",
    product: int | None = 1,
    customer: int | None = 1,
    **values: object,
) -> dict:
    keys = {"order_number": order, "product_key": product, "customer_key": customer}
    defaults = {
        "order_date": "2025-01-10",
        "shipping_date": "2025-01-12",
        "sales_amount": 10,
        "quantity": 1,
        "price": 10,
    }
    return {**keys, **defaults, **values}


def customer(key: int | None = 1, **values: object) -> dict:
    defaults = {
        "first_name": "Ann",
        "last_name": f"No{key}",
        "country": "Northland",
        "birthdate": "1990-06-15",
    }
    return {"customer_key": key, **defaults, **values}


def product(key: int | None = 1, **values: object) -> dict:
    defaults = {
        "product_name": f"Paddle {key}",
        "category": "Gear",
        "subcategory": "Paddles",
        "maintenance": "No",
    }
    return {"product_key": key, "cost": 4, **defaults, **values}


def make_reading(
    stock_date: str | date | None, units: int | None, product: int | None = 1
) -> dict:
    return {"product_key": product, "stock_date": stock_date, "units_on_hand": units}


def make_change(
    change_id: int, op: str, row: dict, hour: float = 0, delay_hours: float = 0
) -> dict:
    """Build a CDC event for `row`, changed `hour` hours after `FEED_START` and published `delay_hours` later."""
    changed_at = FEED_START + timedelta(hours=hour)
    published_at = changed_at + timedelta(hours=delay_hours)
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "published_at": published_at,
        **row,
    }


def make_csv_lines(
    lines: Iterable[str], file_name: str = "extract.csv", first_id: int = 1
) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table. Date columns accept ISO strings and decimal columns accept any number."""

    def convert(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(data_type)
            else value
        )

    schema = to_arrow_schema(table.schema)
    converted = [
        {field.name: convert(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(converted, schema)
