"""Staging models: rename columns, cast types and lowercase codes for each source.

Staging does not filter, join or deduplicate, so the data tests see what the source sent. The
casts accept strings as well as native types, and fail on strings they cannot parse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import is_missing_timestamp, lower_sql, parse_timestamp
from tillhouse.sources import declared
from tillhouse.sources.declared import Source, SourceError


def _cast_expr(column: str, sql_type: str) -> str:
    return f"CAST({column} AS {sql_type}) AS {column}"


def _lower_expr(column: str) -> str:
    return f"{lower_sql(column)} AS {column}"


@dataclass(frozen=True)
class StagingModel:
    """A source and the SQL expressions that stage it, as a DataFrame or as a catalog view."""

    source: Source
    expressions: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"stg_{self.source.entity}"

    def stage(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Apply the staging expressions to raw source rows, passing `extra_columns` through."""
        return raw_df.selectExpr(*self.expressions, *extra_columns)

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return self.stage(self.source.read(spark, source_dir))

    def stream(
        self, spark: SparkSession, source_dir: str, batch_bytes: int
    ) -> DataFrame:
        return self.stage(self.source.stream(spark, source_dir, batch_bytes))

    def reader(self, spark: SparkSession, source_dir: str) -> Callable[[], DataFrame]:
        """Validate the source eagerly and return a function that rereads it on each call."""
        self.read(spark, source_dir)
        return lambda: self.read(spark, source_dir)

    def query(self, raw_table: str) -> str:
        return f"SELECT {', '.join(self.expressions)} FROM {raw_table}"


CUSTOMERS = StagingModel(
    declared.CUSTOMERS,
    (
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "currency",
        "city",
        _cast_expr("registered_at", "TIMESTAMP_NTZ"),
        _cast_expr("is_active", "BOOLEAN"),
        _lower_expr("email"),
    ),
)
PRODUCTS = StagingModel(
    declared.PRODUCTS,
    (
        "product_id",
        "name AS product_name",
        "category",
        _cast_expr("base_price_usd", "DOUBLE"),
        _cast_expr("is_active", "BOOLEAN"),
    ),
)
ORDERS = StagingModel(
    declared.ORDERS,
    (
        "order_id",
        "customer_id",
        "country",
        "currency",
        _cast_expr("placed_at", "TIMESTAMP_NTZ"),
        _cast_expr("delivered_at", "TIMESTAMP_NTZ"),
        _lower_expr("status"),
    ),
)
ORDER_LINES = StagingModel(
    declared.ORDER_LINES,
    (
        "order_line_id",
        "order_id",
        "product_id",
        "product_name",
        "category",
        "CAST(round(quantity) AS INT) AS quantity",
        _cast_expr("unit_price", "DOUBLE"),
        _cast_expr("line_total", "DOUBLE"),
    ),
)
PAYMENTS = StagingModel(
    declared.PAYMENTS,
    (
        "payment_id",
        "order_id",
        "customer_id",
        _cast_expr("amount", "DOUBLE"),
        "currency",
        _cast_expr("paid_at", "TIMESTAMP_NTZ"),
        _lower_expr("payment_method"),
        _lower_expr("status"),
    ),
)
STAGING_MODELS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES, PAYMENTS)


@dataclass(frozen=True)
class StagedTables:
    """The staged tables of one source directory. Each source is opened once, on first access."""

    spark: SparkSession
    source_dir: str

    @cached_property
    def customers(self) -> DataFrame:
        return CUSTOMERS.read(self.spark, self.source_dir)

    @cached_property
    def products(self) -> DataFrame:
        return PRODUCTS.read(self.spark, self.source_dir)

    @cached_property
    def orders(self) -> DataFrame:
        return ORDERS.read(self.spark, self.source_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return ORDER_LINES.read(self.spark, self.source_dir)

    @cached_property
    def payments(self) -> DataFrame:
        return PAYMENTS.read(self.spark, self.source_dir)

    @cached_property
    def order_updates(self) -> DataFrame:
        raw_df = declared.ORDER_UPDATES.read(self.spark, self.source_dir)
        return ORDERS.stage(raw_df, "update_id", "extracted_at")

    @cached_property
    def customer_updates(self) -> DataFrame:
        raw_df = declared.CUSTOMER_UPDATES.read(self.spark, self.source_dir)
        return CUSTOMERS.stage(raw_df, "update_id", "extracted_at")


def stage_landed_orders(landed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Stage order headers whose timestamps are strings.

    A timestamp that is present but cannot be parsed becomes null and sets `is_readable` to false.
    With `strict`, all rows are validated eagerly and such a value raises `SourceError`.
    """
    timestamp_columns = ("placed_at", "delivered_at")
    placed_ok, delivered_ok = (
        is_missing_timestamp(column) | parse_timestamp(column).isNotNull()
        for column in timestamp_columns
    )
    is_readable = placed_ok & delivered_ok
    if strict and (
        invalid_row := landed_df.filter(~is_readable)
        .select("order_id", *timestamp_columns)
        .first()
    ):
        raise SourceError(
            f"Unreadable timestamp in order {invalid_row.order_id}: {invalid_row.placed_at!r}, {invalid_row.delivered_at!r}"
        )
    parsed_df = landed_df.withColumns(
        {
            "is_readable": is_readable,
            **{column: parse_timestamp(column) for column in timestamp_columns},
        }
    )
    return ORDERS.stage(parsed_df, "is_readable")


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register `df` as the temporary view `view_name` and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage customers with typed columns and lowercase emails."""
    return register_temp_view(CUSTOMERS.read(spark, source_dir), CUSTOMERS.name)


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage products with typed columns and `name` renamed to `product_name`."""
    return register_temp_view(PRODUCTS.read(spark, source_dir), PRODUCTS.name)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order headers with timezone-naive timestamps and a lowercase status."""
    return register_temp_view(ORDERS.read(spark, source_dir), ORDERS.name)


def stg_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order lines with an integer quantity and floating-point amounts."""
    return register_temp_view(ORDER_LINES.read(spark, source_dir), ORDER_LINES.name)


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage payments with a typed amount and timestamp, and a lowercase method and status."""
    return register_temp_view(PAYMENTS.read(spark, source_dir), PAYMENTS.name)


def stg_landed_orders(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Stage landed orders, flagging rows whose string timestamps cannot be parsed."""
    landed_df = declared.LANDED_ORDERS.read(spark, source_dir)
    return register_temp_view(
        stage_landed_orders(landed_df, strict), "stg_landed_orders"
    )
