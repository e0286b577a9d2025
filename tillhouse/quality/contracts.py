"""Data contract checks: count violations of the business rules agreed with the source systems.

Every row is counted, including duplicates. Parent tables are deduplicated on the join key, so a
duplicate parent never causes join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import shop
from tillhouse.functions.dates import days_between, is_in_period
from tillhouse.functions.money import to_cents, cents_per_usd, multiply_cents
from tillhouse.models.orders import (
    deduplicate_customers,
    deduplicate_orders,
    deduplicate_payments,
    is_delivered,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import flag_matched_keys, lookup
from tillhouse.quality.rules import check_rules, check_unique, if_present
from tillhouse.session import scratch_table
from tillhouse.shop import TRADING_PERIOD, Period

# Inclusive contract ranges: catalogue price in US dollars, and quantity per order line.
PRICE_RANGE_USD = (5, 120)
QUANTITY_RANGE = (1, 3)

# Soft expectations, reported as warnings rather than errors.
_WARNING_RULES = ("delivery_2_to_14_days",)


def _severity() -> Column:
    return (
        F.when(F.col("rule").isin(*_WARNING_RULES), "warn")
        .otherwise("error")
        .alias("severity")
    )


def _match_flag(name: str) -> Column:
    """Return a lookup table indicator column, which is null for unmatched rows after the join."""
    return F.lit(True).alias(name)


def _with_entity(entity: str, report: DataFrame) -> DataFrame:
    return report.select(F.lit(entity).alias("entity"), "*")


def check_customers(customers: DataFrame, period: Period) -> DataFrame:
    """Check that customers are unique, use valid market codes and registered within `period`."""
    market = F.array("country", "currency")
    valid_markets = [
        F.array(*map(F.lit, pair)) for pair in shop.CURRENCY_BY_COUNTRY.items()
    ]
    rules = {
        "country_accepted": F.col("country").isin(*shop.COUNTRIES),
        "currency_accepted": F.col("currency").isin(*shop.CURRENCIES),
        "currency_matches_country": if_present(
            market.isin(valid_markets), "country", "currency"
        ),
        "registered_in_range": is_in_period("registered_at", period),
    }
    return union_by_name(
        [
            check_unique(customers, "customer_id"),
            check_unique(customers, "email", "email_unique"),
            check_rules(customers, rules),
        ]
    )


def check_products(products: DataFrame) -> DataFrame:
    """Check that products are unique, have an accepted category and are priced within range."""
    rules = {
        "category_accepted": F.col("category").isin(*shop.CATEGORIES),
        "price_in_range": F.col("base_price_usd").between(*PRICE_RANGE_USD),
    }
    return union_by_name(
        [check_unique(products, "product_id"), check_rules(products, rules)]
    )


def with_account(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `registered_at` and a `has_account` flag, null if no customer matches."""
    accounts = deduplicate_customers(
        customers, "registered_at", _match_flag("has_account")
    )
    return lookup(orders, accounts, "customer_id")


def header_rules() -> dict[str, Column]:
    """Return the rules for staged order headers. Requires the columns added by `with_account`."""
    placed_at = F.col("placed_at")
    delivered_at = F.col("delivered_at")
    expected_days = (shop.MIN_DELIVERY_DAYS, shop.MAX_DELIVERY_DAYS)
    return {
        "customer_known": if_present(F.col("has_account").isNotNull(), "customer_id"),
        "country_accepted": F.col("country").isin(*shop.COUNTRIES),
        "currency_accepted": F.col("currency").isin(*shop.CURRENCIES),
        "status_accepted": F.col("status").isin(*shop.ORDER_STATUSES),
        "placed_after_registration": placed_at >= F.col("registered_at"),
        "delivered_at_matches_status": is_delivered() == delivered_at.isNotNull(),
        "delivered_after_placed": delivered_at > placed_at,
        "delivery_2_to_14_days": days_between(placed_at, delivered_at).between(
            *expected_days
        ),
    }


def summarise_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a lookup table with one row per order: its status, currency, `lines` and `cents`."""
    return get_orders_with_values(orders, lines, "status", "currency")


def check_orders(
    orders: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Check that orders are unique, satisfy the header rules and have at least one line.

    Only `order_id` is read from `lines`, so one row per order that has lines is sufficient.
    """
    joined_df = flag_matched_keys(
        with_account(orders, customers), lines, "order_id", "has_lines"
    )
    rules = header_rules() | {"has_lines": if_present(F.col("has_lines"), "order_id")}
    return union_by_name(
        [check_unique(orders, "order_id"), check_rules(joined_df, rules)]
    )


def check_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Check lines for uniqueness, a known order, correct totals and catalogue consistency."""
    catalogue = products.select(
        "product_id",
        F.col("product_name").alias("listed_name"),
        F.col("category").alias("listed_category"),
        "base_price_usd",
        _match_flag("has_product"),
    )
    # Compare the string columns before the second join, so that they are shuffled only once.
    enriched_lines = lookup(lines, catalogue, "product_id").withColumns(
        {
            "same_name": F.col("product_name") == F.col("listed_name"),
            "same_category": F.col("category") == F.col("listed_category"),
        }
    )
    joined_df = lookup(
        enriched_lines,
        deduplicate_orders(orders, "currency", _match_flag("has_header")),
        "order_id",
    )
    price_cents = to_cents("unit_price")
    # Compare in hundredths of a cent, where the converted price is an integer and half a cent is 50.
    price_error = F.abs(
        price_cents * 100 - to_cents("base_price_usd") * cents_per_usd()
    )
    rules = {
        "order_known": if_present(F.col("has_header").isNotNull(), "order_id"),
        "product_known": if_present(F.col("has_product").isNotNull(), "product_id"),
        "quantity_1_to_3": F.col("quantity").between(*QUANTITY_RANGE),
        "unit_price_positive": price_cents > 0,
        "unit_price_converted": price_error <= 50,
        "line_total_matches": to_cents("line_total")
        == multiply_cents(price_cents, "quantity"),
        "product_name_matches": F.col("same_name"),
        "category_matches": F.col("same_category"),
    }
    return union_by_name(
        [check_unique(lines, "order_line_id"), check_rules(joined_df, rules)]
    )


def check_payments(payments: DataFrame, order_summaries: DataFrame) -> DataFrame:
    """Check that payments are unique and settle a delivered order in full, in its currency.

    Partial payments are allowed, so their sum must match the order total. A payment fails if it
    has no order or amount, or if its order has no status.
    `order_summaries` is the output of `summarise_orders`.
    """
    paid_totals = (
        deduplicate_payments(payments, "order_id")
        .groupBy("order_id")
        .agg(F.sum("cents").alias("paid"))
    )
    order_totals = order_summaries.join(paid_totals, "order_id").select(
        "order_id",
        "cents",
        "paid",
        is_delivered().eqNullSafe(True).alias("is_due"),
        F.col("currency").alias("order_currency"),
    )
    has_header = F.col("is_due").isNotNull()
    is_settled = F.col("amount").isNotNull() & (F.col("paid") == F.col("cents"))
    same_currency = F.col("currency").eqNullSafe(F.col("order_currency"))
    rules = {
        "order_known": has_header,
        "order_delivered": F.col("is_due"),
        "amount_matches_lines": F.when(has_header, is_settled),
        "currency_matches_order": F.when(has_header, same_currency),
        "method_accepted": F.col("payment_method").isin(*shop.PAYMENT_METHODS),
        "status_accepted": F.col("status").isin(*shop.PAYMENT_STATUSES),
    }
    joined_df = lookup(payments, order_totals, "order_id")
    return union_by_name(
        [check_unique(payments, "payment_id"), check_rules(joined_df, rules)]
    )


def contract_check_master_data(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Count the customers and products that violate each rule of their data contracts."""
    staged = StagedTables(spark, source_dir)
    return union_by_name(
        [
            _with_entity("customers", check_customers(staged.customers, period)),
            _with_entity("products", check_products(staged.products)),
        ]
    )


def contract_check_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders with unknown customers, invalid codes, inconsistent timestamps or no lines."""
    staged = StagedTables(spark, source_dir)
    report = check_orders(staged.orders, staged.customers, staged.lines)
    return report.select("rule", _severity(), "checked", "violations")


def contract_check_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count lines with orphaned keys, invalid quantities, wrong prices or stale product fields."""
    staged = StagedTables(spark, source_dir)
    return check_order_lines(staged.lines, staged.orders, staged.products)


def contract_check_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count payments that do not settle a delivered order in full, or use invalid codes."""
    staged = StagedTables(spark, source_dir)
    return check_payments(
        staged.payments, summarise_orders(staged.orders, staged.lines)
    )


def contract_report(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Check the contracts of all five entities and return one report for the source systems."""
    staged = StagedTables(spark, source_dir)
    order_summaries = scratch_table(summarise_orders(staged.orders, staged.lines))
    orders_with_lines = order_summaries.filter(F.col("lines") > 0)
    reports = [
        _with_entity("customers", check_customers(staged.customers, period)),
        _with_entity("products", check_products(staged.products)),
        _with_entity(
            "orders", check_orders(staged.orders, staged.customers, orders_with_lines)
        ),
        _with_entity(
            "order_lines",
            check_order_lines(staged.lines, order_summaries, staged.products),
        ),
        _with_entity("payments", check_payments(staged.payments, order_summaries)),
    ]
    return union_by_name(reports).select(
        "entity", "rule", _severity(), "checked", "violations"
    )
