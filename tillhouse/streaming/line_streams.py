"""Daily category sales from a stream of order lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import day_of
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.models import staging
from tillhouse.models.orders import deduplicate_orders, is_delivered
from tillhouse.operators.joins import lookup, bloom_semi_join
from tillhouse.sinks.totals import merge_increments
from tillhouse.streaming.runner import BATCH_BYTES, StreamJob

_GROUP_KEYS = ("day", "country", "currency", "category")
_GROUP_KEY_SCHEMA = "day date, country string, currency string, category string"
_SOLD_LINES_SCHEMA = (
    f"{_GROUP_KEY_SCHEMA}, order_line_id string, quantity int, cents bigint"
)
_TOTALS_SCHEMA = f"{_GROUP_KEY_SCHEMA}, lines bigint, items_sold bigint, cents bigint"


def _get_sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of delivered orders with their grouping keys."""
    # Filter to the orders referenced by this batch before shuffling them.
    referenced_orders = bloom_semi_join(
        orders.filter(is_delivered()), lines, "order_id"
    )
    headers = deduplicate_orders(
        referenced_orders, day_of("placed_at").alias("day"), "country", "currency"
    )
    sold_lines = lookup(lines, headers, "order_id", "inner")
    return sold_lines.select(
        *_GROUP_KEYS, "order_line_id", "quantity", to_cents("line_total").alias("cents")
    )


def stream_category_sales(
    job: StreamJob, lines: DataFrame, read_orders: Callable[[], DataFrame]
) -> DataFrame:
    """Maintain and return delivered sales by order date, country, currency and line category.

    Orders are re-read as a static table for each batch. Lines with no order header are dropped.
    """
    lines = lines.select(
        "order_line_id", "order_id", "category", "quantity", "line_total"
    )
    dedup_table = job.ledger(
        StructType.fromDDL(_SOLD_LINES_SCHEMA), ["order_line_id"], "day"
    )
    table = job.table(StructType.fromDDL(_TOTALS_SCHEMA), _GROUP_KEYS, day="day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = (
            dedup_table.admit(_get_sold_lines(batch_df, read_orders()), batch_id)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count("*").alias("lines"),
                sum_or_zero("quantity").alias("items_sold"),
                sum_or_zero("cents").alias("cents"),
            )
        )
        merge_increments(table, sales)

    totals = job.keep_current(table, lines, process_batch)
    return totals.withColumn("revenue", from_cents("cents")).drop("cents")


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update daily sales per category as order lines arrive."""
    job = StreamJob.named("category_sales", spark, target, poll_seconds)
    lines = job.arrivals(staging.ORDER_LINES, source_dir, batch_bytes)
    return stream_category_sales(job, lines, staging.ORDERS.reader(spark, source_dir))
