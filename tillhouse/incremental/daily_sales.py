"""Incrementally maintained daily sales aggregates.

When an order changes, its previous contribution is retracted and the new one is added. Sums use
integer cents, so this is exact, and only the order's old and new dates are updated. Other orders
on those dates are not reread, and order lines are read only when new lines arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import day_of, start_of_day, year_month_key
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.incremental.feed import (
    DEFAULT_BATCHES,
    to_initial_versions,
    split_into_batches,
    get_newer_updates,
)
from tillhouse.incremental.intake import IngestionLog
from tillhouse.models import staging
from tillhouse.models.categories import CONTENT_COLUMNS, summarise_order_contents
from tillhouse.models.orders import is_delivered
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import bloom_semi_join
from tillhouse.session import scratch_table, new_run_folder
from tillhouse.sinks.table import KeyedTable
from tillhouse.sinks.totals import merge_increments

_GROUP_KEYS = ("date", "country", "currency", "primary_category")
_GROUP_SCHEMA = (
    "date timestamp_ntz, country string, currency string, primary_category string"
)

# `under` holds an order's dimensions (date, country, currency) and is null unless it is delivered.
# `contents` holds its line aggregates, stored even if the header has not arrived. `before` holds
# the values of both prior to the row's last write.
_DIMENSIONS_FIELD = "under struct<date timestamp_ntz, country string, currency string>"
_CONTENTS_FIELD = "contents struct<primary_category string, cents bigint, items bigint>"
_SALE_TYPE = f"struct<{_DIMENSIONS_FIELD}, {_CONTENTS_FIELD}>"
_ORDERS_SCHEMA = f"""
    order_id string, update_id bigint, extracted_at timestamp_ntz, has_header boolean,
    {_DIMENSIONS_FIELD}, {_CONTENTS_FIELD}, before {_SALE_TYPE}
"""

# Track non-null counts so that a sum is reported as null rather than 0 when no order has a value.
_SALES_SCHEMA = f"""
    {_GROUP_SCHEMA}, total_orders bigint,
    cents bigint, orders_with_cents bigint, items bigint, orders_with_items bigint
"""


def _aggregate_order_contents(lines: DataFrame) -> DataFrame:
    contents = F.struct(
        "primary_category",
        to_cents("order_total").alias("cents"),
        F.col("total_items").alias("items"),
    )
    distinct_lines = lines.select(*CONTENT_COLUMNS).distinct()
    return summarise_order_contents(distinct_lines).select(
        "order_id", contents.alias("contents")
    )


def _to_order_headers(versions: DataFrame) -> DataFrame:
    dimensions = F.struct(
        start_of_day(day_of("placed_at")).alias("date"), "country", "currency"
    )
    return versions.withColumns(
        {"has_header": F.lit(True), "under": F.when(is_delivered(), dimensions)}
    )


def _sale_struct() -> Column:
    return F.struct("under", "contents")


def _compute_sales_delta(orders: DataFrame) -> DataFrame:
    """Compute per-group deltas by adding each order's new values and retracting its old ones."""
    entries = [
        {"sign": F.lit(1), "entry": _sale_struct()},
        {"sign": F.lit(-1), "entry": F.col("before")},
    ]
    sign = F.col("sign")

    def sum_deltas(metric: str) -> list[Column]:
        count_delta = F.when(F.col(metric).isNotNull(), sign)
        return [
            sum_or_zero(sign * F.col(metric)).alias(metric),
            sum_or_zero(count_delta).alias(f"orders_with_{metric}"),
        ]

    return (
        orders.select(explode_records(entries))
        .filter(F.col("entry.under").isNotNull())
        .select("sign", "entry.under.*", "entry.contents.*")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(sign).alias("total_orders"),
            *sum_deltas("cents"),
            *sum_deltas("items"),
        )
    )


class DailySales:
    """The persisted daily sales table and the orders table it is aggregated from.

    Each orders commit is followed by a sales commit with the same version. An interruption between
    the two leaves the sales table one version behind, so the next write catches it up first.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        orders_schema = StructType.fromDDL(_ORDERS_SCHEMA)
        sales_schema = StructType.fromDDL(_SALES_SCHEMA)
        self.orders = KeyedTable(
            spark, f"{target}/daily_sales/orders", orders_schema, ["order_id"]
        )
        month = year_month_key(day_of("date"))
        self.sales = KeyedTable(
            spark, f"{target}/daily_sales/sales", sales_schema, _GROUP_KEYS, part=month
        )

    def start(self, orders: DataFrame, lines: DataFrame) -> None:
        """Run the initial load from staged orders and lines. Neither table may exist yet."""
        headers = _to_order_headers(to_initial_versions(orders, "order_id"))
        joined = headers.join(_aggregate_order_contents(lines), "order_id", "full")
        self._write(joined.withColumn("before", F.lit(None).cast(_SALE_TYPE)))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of staged updates and refresh sales for the orders' old and new dates."""
        existing_values = {
            name: F.col(f"replaced.{name}") for name in ("under", "contents")
        }
        changed = get_newer_updates(self.orders, updates).withColumns(existing_values)
        self._write(_to_order_headers(changed.withColumn("before", _sale_struct())))

    def add_originals(self, orders: DataFrame) -> None:
        """Add the staged orders that do not have a stored header yet."""
        existing = self.orders.read(keys=orders).select(
            "order_id", "has_header", "under", "contents"
        )
        joined = to_initial_versions(orders, "order_id").join(
            existing, "order_id", "left"
        )
        self._write(
            _to_order_headers(
                joined.filter(F.isnull("has_header")).withColumn(
                    "before", _sale_struct()
                )
            )
        )

    def add_lines(self, new_lines: DataFrame, all_lines: DataFrame) -> None:
        """Recompute the orders in `new_lines` from `all_lines` so duplicate lines count once."""
        affected_lines = bloom_semi_join(all_lines, new_lines, "order_id")
        recomputed = scratch_table(
            _aggregate_order_contents(affected_lines).withColumnRenamed(
                "contents", "fresh"
            )
        )
        joined = recomputed.join(self.orders.read(keys=recomputed), "order_id", "left")
        changed = joined.filter(~F.col("fresh").eqNullSafe(F.col("contents")))
        self._write(
            changed.withColumns({"before": _sale_struct(), "contents": F.col("fresh")})
        )

    def _write(self, orders: DataFrame) -> None:
        self.catch_up()
        self.orders.upsert(orders)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply the latest orders commit to the sales table if it has not been applied yet."""
        if self.sales.version < self.orders.version:
            delta = _compute_sales_delta(self.orders.last_written())
            merge_increments(self.sales, delta, remove_if=F.col("total_orders") == 0)

    def read(self) -> DataFrame:
        return self.sales.read().select(
            *_GROUP_KEYS,
            "total_orders",
            F.when(F.col("orders_with_cents") > 0, from_cents("cents")).alias(
                "total_revenue"
            ),
            F.when(F.col("orders_with_items") > 0, F.col("items")).alias(
                "total_items_sold"
            ),
        )


def incremental_sales_daily(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update delivered sales by day, country, currency and primary category.

    Only the dates affected by an update are written. Unlike in the daily mart, input rows are
    deduplicated.
    """
    staged = StagedTables(spark, source_dir)
    updates = staged.order_updates
    sales = DailySales(spark, target or new_run_folder(spark))
    ingestion_log = IngestionLog(spark, source_dir, sales.orders)
    with ingestion_log.new_rows(staging.ORDERS) as orders, ingestion_log.new_rows(
        staging.ORDER_LINES
    ) as lines:
        if not sales.orders.exists():
            sales.start(orders, lines)
        else:
            if orders is not None:
                sales.add_originals(orders)
            if lines is not None:
                sales.add_lines(lines, staged.lines)
    for batch in split_into_batches(updates, batches):
        sales.merge(batch)
    sales.catch_up()
    return sales.read()
