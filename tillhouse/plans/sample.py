"""Create a development sample: a subset of customers with all their related records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import validate_no_path_overlap, validate_safe_to_overwrite
from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.models.orders import deduplicate_customers
from tillhouse.operators.joins import semi_join
from tillhouse.session import new_run_folder, write_and_read
from tillhouse.sources import declared
from tillhouse.sources.declared import Source, get_entity_paths, read_sources

_SAMPLE_BUCKETS = 1_000_000
_COUNT_COLUMNS = ("order_rows", "line_rows", "payment_rows")


def _is_sampled(share: float, seed: int) -> Column:
    """Sample by a hash of the ID and seed, so a customer stays in the sample as the data grows."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(_SAMPLE_BUCKETS))
        < share * _SAMPLE_BUCKETS
    )


def write_sample(
    spark: SparkSession, source_dir: str, target: str, share: float, seed: int
) -> dict[Source, DataFrame]:
    """Write the sample as a standalone source directory, and return its five tables.

    Each related table is semi-joined to one already written, so every source is read only once.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must be from 0 to 1, not {share}")
    source_paths = get_entity_paths(source_dir)
    output_paths = get_entity_paths(target).values()
    source_dfs = read_sources(spark, source_paths)
    validate_no_path_overlap(spark, output_paths, source_paths.values())
    validate_safe_to_overwrite(spark, output_paths)

    def write_related(
        source: Source, sampled_df: DataFrame, join_key: str
    ) -> DataFrame:
        return write_and_read(
            semi_join(source_dfs[source], sampled_df, join_key), source.path(target)
        )

    sampled_customers = source_dfs[declared.CUSTOMERS].filter(_is_sampled(share, seed))
    customers = write_and_read(sampled_customers, declared.CUSTOMERS.path(target))
    orders = write_related(declared.ORDERS, customers, "customer_id")
    lines = write_related(declared.ORDER_LINES, orders, "order_id")
    return {
        declared.CUSTOMERS: customers,
        declared.ORDERS: orders,
        declared.ORDER_LINES: lines,
        declared.PAYMENTS: write_related(declared.PAYMENTS, orders, "order_id"),
        declared.PRODUCTS: write_related(declared.PRODUCTS, lines, "product_id"),
    }


def dev_customer_sample(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic sample of customers and their records; return row counts per customer.

    `target` becomes a source directory with the raw tables for building the DEV environment.
    """
    sample_dfs = write_sample(
        spark, source_dir, target or new_run_folder(spark), share, seed
    )

    def count_rows_by(source: Source, count_column: str, *keys: str) -> DataFrame:
        return sample_dfs[source].groupBy(*keys).agg(F.count("*").alias(count_column))

    counts_per_customer = (
        count_rows_by(declared.ORDERS, "order_rows", "order_id", "customer_id")
        .join(
            count_rows_by(declared.ORDER_LINES, "line_rows", "order_id"),
            "order_id",
            "left",
        )
        .join(
            count_rows_by(declared.PAYMENTS, "payment_rows", "order_id"),
            "order_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(*(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS))
    )
    customers = deduplicate_customers(sample_dfs[declared.CUSTOMERS], "country")
    return customers.join(counts_per_customer, "customer_id", "left").fillna(
        0, _COUNT_COLUMNS
    )
