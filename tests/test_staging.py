"""Tests that staging only casts and lowercases source columns."""

from __future__ import annotations

import pytest
from pyspark.errors import NumberFormatException

from tests.compare import collect_as_map, collect_records
from tests.rows import at, customer, line, order
from tillhouse.models import staging
from tillhouse.sources import declared
from tillhouse.sources.declared import SourceError

VALID_TIMESTAMPS = {
    "2024-03-14 09:30:00": at("2024-03-14 09:30"),
    "  2024-03-14T09:30:00.5 ": at("2024-03-14 09:30:00.5"),
    "2024-02-29": at("2024-02-29"),
    "0001-01-01": at("0001-01-01"),
    "9999-12-31 23:59:59.999999": at("9999-12-31 23:59:59.999999"),
    "2023-10-01 02:15:00": at("2023-10-01 02:15"),
    " NaT": None,
    "": None,
    None: None,
}
# Intentionally malformed test inputs.
INVALID_TIMESTAMPS = (
    "2024-05",
    "2024-5-1",
    "14/03/2024",
    "0000-01-01",
    "2023-02-29 10:15:00",
    "2024-03-14 24:00:00",
    "2024-03-14 09:30",
    "2024-03-14 09:30:60",
    "2024-03-14  09:30:00",
    "2024-03-14 09:30:00.",
    "2024-03-14 09:30:00.1234567",
    "2024-03-14 09:30:00Z",
    "2024-03-14\n",
    "２０２４-03-14",
    "nat",
    "now",
)


def test_emails_are_lowercased_using_unicode_rules_and_not_trimmed(shop):
    emails = [
        " IDA@Example.com ",
        "ÉLISE@example.com",
        "İPEK@example.com",
        "ΟΔΟΣ@example.com",
        "",
    ]
    staged = shop.customers(
        *(customer(str(i), email=email) for i, email in enumerate(emails))
    )
    assert [row["email"] for row in collect_records(staged, "customer_id")] == [
        email.lower() for email in emails
    ]
    assert dict(staged.dtypes)["email"] == "string"


def test_staging_preserves_duplicates_and_nulls(shop):
    row = order("1", None, status=None, placed_at=None)
    assert collect_records(shop.orders(row, row)) == [row, row]


def test_staging_is_idempotent(shop):
    staged = shop.customers(customer(email="ÉLISE@Example.com"))
    assert collect_records(staging.CUSTOMERS.stage(staged)) == collect_records(staged)


def test_string_columns_are_cast_to_declared_types(spark):
    raw_row = customer(registered_at="2023-10-01 02:15:00", is_active="false")
    (staged,) = collect_records(
        staging.CUSTOMERS.stage(spark.createDataFrame([raw_row]))
    )
    assert (staged["registered_at"], staged["is_active"]) == (
        at("2023-10-01 02:15"),
        False,
    )


def test_quantity_is_rounded_and_non_numeric_string_raises(spark):
    def stage_line(quantity):
        return staging.ORDER_LINES.stage(
            spark.createDataFrame([line("1", quantity=quantity)])
        )

    assert stage_line("2.6").first().quantity == 3
    with pytest.raises(NumberFormatException):
        stage_line("a few").collect()


def test_staging_job_registers_view(spark, awkward_dir):
    staged = staging.stg_orders(spark, awkward_dir)
    assert spark.sql("SELECT count(*) FROM stg_orders").first()[0] == staged.count()


def test_landed_timestamps_are_parsed_only_in_full_iso_format(shop):
    timestamp_strings = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    rows = [
        order(repr(text), placed_at=text, delivered_at="2024-03-20")
        for text in timestamp_strings
    ]
    staged = staging.stage_landed_orders(shop.raw(declared.LANDED_ORDERS, rows))
    assert collect_as_map(
        staged, "order_id", ("placed_at", "is_readable", "delivered_at")
    ) == {
        repr(text): (
            VALID_TIMESTAMPS.get(text),
            text in VALID_TIMESTAMPS,
            at("2024-03-20"),
        )
        for text in timestamp_strings
    }


def test_strict_staging_error_identifies_unparseable_order(shop):
    valid_order = order("good", placed_at="2024-03-14", delivered_at="NaT")
    invalid_order = order("bad", placed_at="2024-03-14", delivered_at="14/03/2024")
    assert (
        staging.stage_landed_orders(
            shop.raw(declared.LANDED_ORDERS, [valid_order]), True
        ).count()
        == 1
    )
    with pytest.raises(SourceError, match="order bad"):
        staging.stage_landed_orders(
            shop.raw(declared.LANDED_ORDERS, [valid_order, invalid_order]), strict=True
        )
