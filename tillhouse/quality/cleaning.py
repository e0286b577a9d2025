"""Identify records that would fail a data test, and cascade rejections to dependent records.

Violations and duplicates are first detected using only key columns. Full rows are shuffled and
validated only if they may match one of those keys; all other rows pass through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.staging import STAGING_MODELS
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import flag_matched_keys, lookup
from tillhouse.operators.sifting import (
    hash_keys,
    find_duplicate_hashes,
    split_by_bloom_filter,
)
from tillhouse.quality.data_tests import ACCEPTED_VALUES, NOT_NULL
from tillhouse.quality.suites import STAGING_TESTS
from tillhouse.session import scratch_table, run_concurrently
from tillhouse.sources.declared import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Source,
)

_MODEL_BY_SOURCE = {model.source: model for model in STAGING_MODELS}


def validate_sources(raw_dfs: Mapping[Source, DataFrame]) -> dict[Source, DataFrame]:
    """Deduplicate the raw records of all five entities and add the first rejection `reason`, if any.

    'invalid' records have a missing or unaccepted value. Among valid customers sharing an email,
    all but the earliest registered are a 'duplicate_email'. An 'orphan' references an unknown or
    rejected record. An order whose market differs from its customer's is a 'customer_mismatch'.
    One with no lines or an invalid line is 'incomplete', so orders are never partially accepted.
    """
    spark = raw_dfs[ORDERS].sparkSession
    staged = {
        source: _stage_with_validity(source, raw_dfs[source])
        for source in _MODEL_BY_SOURCE
    }
    customers = _validate_customers(staged[CUSTOMERS])
    products = _validate_products(staged[PRODUCTS])
    irregular_orders = _find_irregular_orders(staged, filter_accepted(products))
    clean_orders, checked_orders = _validate_orders(
        staged[ORDERS], filter_accepted(customers), irregular_orders
    )
    orphaned_ids = _find_orphaned_order_ids(checked_orders, irregular_orders)

    # No product check is needed here: an unknown or rejected product already rejects the line's order.
    def validate_order_children(source: Source) -> DataFrame:
        df, key = staged[source], source.id_column
        duplicate_hashes = scratch_table(find_duplicate_hashes(df, key))
        suspect_hashes = {
            key: duplicate_hashes,
            "order_id": hash_keys(orphaned_ids, "order_id"),
        }
        clean_df, suspect_df = _split_suspect_records(source, df, suspect_hashes)
        flagged_df = flag_matched_keys(
            suspect_df, orphaned_ids, "order_id", "is_orphan"
        )
        return union_by_name(
            [clean_df, _with_rejection_reason(flagged_df, orphan=F.col("is_orphan"))]
        )

    lines, payments = run_concurrently(
        spark, validate_order_children, (ORDER_LINES, PAYMENTS)
    )
    return {
        CUSTOMERS: customers,
        PRODUCTS: products,
        ORDERS: union_by_name([clean_orders, checked_orders]),
        ORDER_LINES: lines,
        PAYMENTS: payments,
    }


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull())


def _stage_with_validity(source: Source, raw_df: DataFrame) -> DataFrame:
    """Stage the records, adding a `raw` struct of original values and an `is_invalid` flag."""
    model = _MODEL_BY_SOURCE[source]
    invalid_predicate = " OR ".join(
        f"({test.suspect})"
        for test in STAGING_TESTS
        if test.model == model.name and test.kind in (NOT_NULL, ACCEPTED_VALUES)
    )
    staged_df = model.stage(raw_df.withColumn("raw", F.struct("*")), "raw")
    return staged_df.withColumn(
        "is_invalid", F.expr(invalid_predicate).eqNullSafe(True)
    )


def _split_suspect_records(
    source: Source, staged_df: DataFrame, suspect_hashes: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return valid records with no suspect key in raw form, and the rest deduplicated and staged."""
    clean_df, suspect_df = split_by_bloom_filter(
        staged_df, suspect_hashes, also=F.col("is_invalid")
    )
    return clean_df.select("raw.*"), _stage_with_validity(
        source, suspect_df.select("raw.*").distinct()
    )


def _with_rejection_reason(staged_df: DataFrame, **conditions: Column) -> DataFrame:
    ordered_conditions = {"invalid": F.col("is_invalid")} | conditions
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in ordered_conditions.items())
    )
    return scratch_table(staged_df.select("raw.*", reason.alias("reason")))


def _validate_customers(customers: DataFrame) -> DataFrame:
    duplicate_hashes = scratch_table(find_duplicate_hashes(customers, "email"))
    clean_df, suspect_df = _split_suspect_records(
        CUSTOMERS, customers, {"email": duplicate_hashes}
    )
    sort_key = F.struct("registered_at", "customer_id")
    valid_df = suspect_df.filter(~F.col("is_invalid"))
    joined_df = lookup(
        suspect_df,
        valid_df.groupBy("email").agg(F.min(sort_key).alias("first")),
        "email",
    )
    return union_by_name(
        [
            clean_df,
            _with_rejection_reason(
                joined_df, duplicate_email=sort_key != F.col("first")
            ),
        ]
    )


def _validate_products(products: DataFrame) -> DataFrame:
    return _with_rejection_reason(
        _stage_with_validity(PRODUCTS, products.select("raw.*").distinct())
    )


def _find_invalid_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines that are invalid or reference a product missing from `products`."""
    unmatched_ids = (
        lines.select("product_id").distinct().join(products, "product_id", "anti")
    )
    _, suspect_df = split_by_bloom_filter(
        lines,
        {"product_id": hash_keys(unmatched_ids, "product_id")},
        F.col("is_invalid"),
    )
    flagged_df = flag_matched_keys(suspect_df, products, "product_id", "is_listed")
    return flagged_df.filter(F.col("is_invalid") | ~F.col("is_listed"))


def _find_irregular_orders(
    staged: Mapping[Source, DataFrame], products: DataFrame
) -> DataFrame:
    """Return each referenced `order_id` whose `headers` count is not 1 or `is_complete` is false."""
    order_references = {
        "header": staged[ORDERS],
        "line": staged[ORDER_LINES],
        "unusable": _find_invalid_lines(staged[ORDER_LINES], products),
        "payment": staged[PAYMENTS],
    }
    is_complete = (F.count("line") > 0) & (F.count("unusable") == 0)
    order_stats = (
        union_by_name(
            df.select("order_id", F.lit(True).alias(kind))
            for kind, df in order_references.items()
        )
        .groupBy("order_id")
        .agg(F.count("header").alias("headers"), is_complete.alias("is_complete"))
    )
    return scratch_table(
        order_stats.filter((F.col("headers") != 1) | ~F.col("is_complete"))
    )


def _validate_orders(
    orders: DataFrame, customers: DataFrame, irregular_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the clean orders, and the suspect orders with their rejection `reason`, if any."""
    account_key = ["customer_id", "country", "currency"]
    unmatched_accounts = (
        union_by_name(
            [
                orders.select(account_key),
                customers.select(*account_key, F.lit(True).alias("is_home")),
            ]
        )
        .groupBy(account_key)
        .agg(F.count("is_home").alias("homes"))
        .filter(F.col("homes") == 0)
    )
    customer_hashes = union_by_name(
        [
            hash_keys(unmatched_accounts, "customer_id"),
            find_duplicate_hashes(customers, "customer_id"),
        ]
    )
    suspect_hashes = {
        "order_id": hash_keys(irregular_orders, "order_id"),
        "customer_id": scratch_table(customer_hashes),
    }
    clean_df, suspect_df = _split_suspect_records(ORDERS, orders, suspect_hashes)

    market = F.struct("country", "currency")
    customer_markets = customers.select("customer_id", market.alias("home"))
    return clean_df, _with_rejection_reason(
        lookup(
            suspect_df.join(irregular_orders, "order_id", "left"),
            customer_markets,
            "customer_id",
        ),
        orphan=F.col("home").isNull(),
        customer_mismatch=market != F.col("home"),
        incomplete=~F.col("is_complete"),
    )


def _find_orphaned_order_ids(
    checked_orders: DataFrame, irregular_orders: DataFrame
) -> DataFrame:
    """Return each referenced `order_id` that has no header, or only rejected headers."""
    rejection_flags = checked_orders.groupBy("order_id").agg(
        F.every(F.col("reason").isNotNull()).alias("is_lost")
    )
    orphaned_dfs = [
        rejection_flags.filter("is_lost"),
        irregular_orders.filter(F.col("headers") == 0),
    ]
    return scratch_table(union_by_name(df.select("order_id") for df in orphaned_dfs))
