"""Source row factories for tests. Rows pass every validation rule unless a test overrides fields.

All names, addresses and amounts here and in the tests are synthetic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.models import staging
from tillhouse.sources import declared
from tillhouse.sources.declared import Source

SOURCES = (
    *declared.ENTITIES,
    declared.ORDER_UPDATES,
    declared.CUSTOMER_UPDATES,
    declared.LANDED_ORDERS,
)

at = datetime.fromisoformat

_serial = count(1)


def customer(customer_id: str = "ann", **changes: object) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": customer_id.title(),
        "last_name": "Example",
        "email": f"{customer_id}@example.com",
        "country": "US",
        "currency": "USD",
        "city": "Boston",
        "registered_at": at("2023-01-01"),
        "is_active": True,
    } | changes


def product(product_id: str = "mug", **changes: object) -> dict:
    return {
        "product_id": product_id,
        "name": "Mug",
        "category": "Kitchen",
        "base_price_usd": 10.0,
        "is_active": True,
    } | changes


def order(order_id: str, customer_id: str | None = "ann", **changes: object) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "country": "US",
        "currency": "USD",
        "status": "delivered",
        "placed_at": at("2024-03-01 12:00"),
        "delivered_at": at("2024-03-05 12:00"),
    } | changes


def line(
    order_id: str | None, line_total: float | None = 10.0, **changes: object
) -> dict:
    return {
        "order_line_id": f"line-{next(_serial)}",
        "order_id": order_id,
        "product_id": "mug",
        "product_name": "Mug",
        "category": "Kitchen",
        "quantity": 1,
        "unit_price": line_total,
        "line_total": line_total,
    } | changes


def payment(
    order_id: str | None, amount: float | None = 10.0, **changes: object
) -> dict:
    return {
        "payment_id": f"payment-{next(_serial)}",
        "order_id": order_id,
        "customer_id": "ann",
        "amount": amount,
        "currency": "USD",
        "payment_method": "paypal",
        "paid_at": at("2024-03-01 12:00"),
        "status": "completed",
    } | changes


def version(row: dict, update_id: int, extracted_at: str) -> dict:
    """Return an order or customer row with update feed metadata added."""
    return row | {"update_id": update_id, "extracted_at": at(extracted_at)}


def clean_sources() -> dict[Source, list[dict]]:
    """Return source rows for a single sale that passes every data quality test and rule."""
    return {
        declared.CUSTOMERS: [customer()],
        declared.PRODUCTS: [product()],
        declared.ORDERS: [order("first")],
        declared.ORDER_LINES: [line("first")],
        declared.PAYMENTS: [payment("first")],
    }


def to_arrow_table(source: Source, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))


def write_sources(source_dir: Path, tables: Mapping[Source, Sequence[dict]]) -> str:
    """Write each source to `source_dir` as Parquet. Sources missing from `tables` have no rows."""
    source_dir.mkdir(exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            to_arrow_table(source, tables.get(source, [])), source.path(str(source_dir))
        )
    return str(source_dir)


def append_source_file(source_dir: Path, source: Source, rows: Sequence[dict]) -> None:
    """Write a new Parquet part file to a source's landing directory."""
    landing_dir = Path(source.path(str(source_dir)))
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(source, rows), landing_dir / f"part-{next(_serial)}.parquet"
    )


@dataclass(frozen=True)
class StagedDataFactory:
    """Build staged DataFrames from source rows."""

    spark: SparkSession

    def raw(self, source: Source, rows: Sequence[dict]) -> DataFrame:
        return self.spark.createDataFrame(to_arrow_table(source, rows), source.schema)

    def customers(self, *rows: dict) -> DataFrame:
        return staging.CUSTOMERS.stage(self.raw(declared.CUSTOMERS, rows))

    def products(self, *rows: dict) -> DataFrame:
        return staging.PRODUCTS.stage(self.raw(declared.PRODUCTS, rows))

    def orders(self, *rows: dict) -> DataFrame:
        return staging.ORDERS.stage(self.raw(declared.ORDERS, rows))

    def lines(self, *rows: dict) -> DataFrame:
        return staging.ORDER_LINES.stage(self.raw(declared.ORDER_LINES, rows))

    def payments(self, *rows: dict) -> DataFrame:
        return staging.PAYMENTS.stage(self.raw(declared.PAYMENTS, rows))

    def order_updates(self, *rows: dict) -> DataFrame:
        raw_df = self.raw(declared.ORDER_UPDATES, rows)
        return staging.ORDERS.stage(raw_df, "update_id", "extracted_at")

    def customer_updates(self, *rows: dict) -> DataFrame:
        raw_df = self.raw(declared.CUSTOMER_UPDATES, rows)
        return staging.CUSTOMERS.stage(raw_df, "update_id", "extracted_at")
