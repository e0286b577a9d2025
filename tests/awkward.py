"""Generate a small synthetic shop dataset with frequent data quality issues.

The issues are deliberate: nulls in every nullable column, unknown codes, orphaned foreign keys,
ties, timestamps on reporting date boundaries, skewed keys that cover a third of a table, and
heavily duplicated rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.rows import at
from tillhouse.shop import CATEGORIES
from tillhouse.sources import declared
from tillhouse.sources.declared import Source

_EDGE_CASE_TIMESTAMPS = (
    "1970-01-01",
    "2022-12-31 23:59:59.999999",
    "2023-01-01",
    "2023-10-01 02:15",
    "2024-01-01",
    "2024-02-29 23:45",
    "2024-10-02 23:59:59",
    "2024-10-03",
    "2024-12-31 23:59:59.999999",
    "2025-01-01",
)
_OFFSET_SECONDS = (0, 0, 1800, 1800.000001, 3600, 86400, 86400.000001, -0.000001)

_AMOUNTS = (
    0.1,
    0.2,
    0.3,
    0.0,
    -19.99,
    4.99,
    5.0,
    7.6,
    9.88,
    12.5,
    120.0,
    120.01,
    250.0,
)
_VALUES_BY_COLUMN = {
    "first_name": ("Ann", "ann ", "Anne", "Nan", "Zoë", "ZOË", "𠮷", ""),
    "last_name": ("Lee", "Le", "Lea", "O'Neil", "e Lee"),
    "city": ("Perth", " PERTH", "Leeds", 'New\n"York"', ""),
    "country": ("AU", "US", "US", "US", "UK", "GB", "us"),
    "currency": ("AUD", "USD", "USD", "GBP", "usd", "EUR"),
    "is_active": (True, False),
    "name": ("Mug", "Mat", "M" * 1700),
    "product_name": ("Mug", "Mat"),
    "category": (*CATEGORIES, "kitchen", " Home", "Garden", "Éclairage", ""),
    "quantity": (1, 1, 2, 3, 4, 0, -2, 2**31 - 1),
    "payment_method": (
        "paypal",
        "PayPal",
        "CREDIT_CARD",
        "debit_card",
        "cash",
        " paypal",
    ),
    **dict.fromkeys(("base_price_usd", "unit_price", "line_total", "amount"), _AMOUNTS),
}
_ORDER_STATUSES = (
    *["delivered"] * 6,
    "DELIVERED",
    "cancelled",
    "Cancelled",
    "delivered ",
    "",
)
_PAYMENT_STATUSES = ("completed", "COMPLETED", "completed", "Refunded", "failed")
_TIMESTAMP_STRINGS = (
    "2024-03-14 09:30:00",
    " 2024-03-14T09:30:00.25 ",
    "2024-02-29",
    "2023-02-29",
    "2024-03-14 24:00:00",
    "14/03/2024",
    "NaT",
    "",
)

_ROW_COUNTS = {
    declared.CUSTOMERS: 70,
    declared.PRODUCTS: 25,
    declared.ORDERS: 300,
    declared.ORDER_LINES: 1500,
    declared.PAYMENTS: 400,
    declared.ORDER_UPDATES: 150,
    declared.CUSTOMER_UPDATES: 120,
    declared.LANDED_ORDERS: 40,
}
_SOURCES_BY_ID_COLUMN = {source.id_column: source for source in declared.ENTITIES}


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.4:
        return at("2023-01-01") + timedelta(days=rng.uniform(0, 730))
    return at(rng.choice(_EDGE_CASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(_OFFSET_SECONDS)
    )


def _random_value(rng: Random, source: Source, column: str) -> object:
    if column in _SOURCES_BY_ID_COLUMN:
        foreign_key_index = rng.randrange(
            _ROW_COUNTS[_SOURCES_BY_ID_COLUMN[column]] + 5
        )
        return f"{column[0]}{0 if rng.random() < 1 / 3 else foreign_key_index}"
    if column.endswith("_at"):
        return (
            rng.choice(_TIMESTAMP_STRINGS)
            if source is declared.LANDED_ORDERS
            else _random_timestamp(rng)
        )
    if column == "status":
        return rng.choice(
            _PAYMENT_STATUSES if source is declared.PAYMENTS else _ORDER_STATUSES
        )
    if column == "email":
        address = f"élise{rng.randrange(50)}@example.com"
        return rng.choice((address, address, address.upper(), f" {address}", ""))
    return rng.choice(_VALUES_BY_COLUMN[column])


def _generate_rows(rng: Random, source: Source) -> list[dict]:
    is_change_feed = source.id_column == "update_id"
    _, *columns = source.columns
    required_columns = (columns[0], "extracted_at") if is_change_feed else ()
    rows = []
    for index in range(_ROW_COUNTS[source]):
        row = {
            source.id_column: (
                index if is_change_feed else f"{source.id_column[0]}{index}"
            )
        }
        for column in columns:
            is_null = column not in required_columns and rng.random() < 0.06
            row[column] = None if is_null else _random_value(rng, source, column)
        if is_change_feed and rows and rng.random() < 0.4:
            # Simulate a no-op update or a revert to earlier values.
            row = rng.choice(rows) | {
                "update_id": index,
                "extracted_at": row["extracted_at"],
            }
        rows.append(row)
    if source is not declared.PRODUCTS:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def generate_edge_case_sources(seed: int = 7) -> dict[Source, list[dict]]:
    rng = Random(seed)
    return {source: _generate_rows(rng, source) for source in _ROW_COUNTS}
