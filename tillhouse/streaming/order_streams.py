"""Streaming jobs over order headers: staging, customer summaries and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import day_of, days_between, month_of, seconds_between
from tillhouse.models import staging
from tillhouse.models.orders import has_buyer, is_cancelled, is_delivered
from tillhouse.operators.frames import union_by_name
from tillhouse.sinks.totals import merge_increments
from tillhouse.sources import declared
from tillhouse.streaming.runner import BATCH_BYTES, StreamJob

# Maximum gap, inclusive, between a customer's consecutive orders in the same session (burst).
SESSION_GAP_MINUTES = 30

_SUMMARIES_SCHEMA = """
    customer_id string, total_orders bigint, delivered_orders bigint, cancelled_orders bigint,
    first_order_at timestamp_ntz, last_order_at timestamp_ntz
"""
_SESSIONS_SCHEMA = """
    customer_id string, month date, started_at timestamp_ntz, ended_at timestamp_ntz,
    orders bigint, cancelled_orders bigint
"""


def ingest_orders(job: StreamJob, orders: DataFrame) -> DataFrame:
    """Append the first occurrence of each streamed order to a table, and return the table."""
    orders = orders.select(
        *declared.ORDERS.columns, day_of("placed_at").alias("placed_date")
    )
    dedup_table = job.ledger(orders.schema, ["order_id"], "placed_at")
    job.run(orders, dedup_table.admit)
    return dedup_table.read()


def stream_customer_summaries(job: StreamJob, orders: DataFrame) -> DataFrame:
    """Maintain and return a summary per customer_id. A batch upserts only its own customers."""
    orders = orders.filter(F.col("customer_id").isNotNull())
    orders = orders.select("order_id", "customer_id", "status", "placed_at")
    dedup_table = job.ledger(orders.schema, ["order_id"], "placed_at")
    table = job.table(StructType.fromDDL(_SUMMARIES_SCHEMA), ["customer_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries = (
            dedup_table.admit(batch_df, batch_id)
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("total_orders"),
                F.count_if(is_delivered()).alias("delivered_orders"),
                F.count_if(is_cancelled()).alias("cancelled_orders"),
                F.min("placed_at").alias("first_order_at"),
                F.max("placed_at").alias("last_order_at"),
            )
        )
        merge_increments(
            table, summaries, combine={"first_order_at": F.min, "last_order_at": F.max}
        )

    is_repeat = F.col("total_orders") > 1
    span_days = F.when(is_repeat, days_between("first_order_at", "last_order_at"))
    return job.keep_current(table, orders, process_batch).withColumns(
        {"is_repeat_buyer": is_repeat, "days_between_first_and_last_order": span_days}
    )


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("orders").alias("orders"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
    )


def _aggregate_by_half_hour(orders: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's orders into half-hour buckets, which never span sessions."""
    minute_of_day = F.hour("placed_at") * 60 + F.minute("placed_at")
    single_order_sessions = orders.select(
        "customer_id",
        "month",
        day_of("placed_at").alias("day"),
        F.floor(minute_of_day / SESSION_GAP_MINUTES).alias("slot"),
        F.col("placed_at").alias("started_at"),
        F.col("placed_at").alias("ended_at"),
        F.lit(1).alias("orders"),
        is_cancelled().eqNullSafe(True).cast("int").alias("cancelled_orders"),
    )
    return _aggregate_sessions(
        single_order_sessions.groupBy("customer_id", "month", "day", "slot")
    ).drop("day", "slot")


def _merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    """Merge sessions with the same `keys` that overlap or fall within the session gap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        seconds_between(max_previous_end, "started_at") > SESSION_GAP_MINUTES * 60
    )
    flagged_df = sessions.withColumn("follows_pause", exceeds_gap)
    sessionized_df = flagged_df.withColumn(
        "burst", F.count_if("follows_pause").over(window)
    )
    return _aggregate_sessions(sessionized_df.groupBy(*keys, "burst")).drop("burst")


def _merge_sessions_across_months(sessions: DataFrame) -> DataFrame:
    """Merge sessions across month boundaries. Only sessions near a boundary can be affected."""
    gap = F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))
    is_near_boundary = month_of(F.col("started_at") - gap) != month_of(
        F.col("ended_at") + gap
    )
    merged_sessions = _merge_sessions(sessions.filter(is_near_boundary), "customer_id")
    return union_by_name(
        [merged_sessions, sessions.filter(~is_near_boundary).drop("month")]
    )


def stream_order_sessions(job: StreamJob, orders: DataFrame) -> DataFrame:
    """Maintain each customer's order sessions and return those with multiple orders.

    Single-order sessions are stored too, since a late order may extend one or bridge two sessions.
    Sessions are stored by month and merged across months on read. However active a customer is, a
    window partition therefore holds only one month's half-hour buckets, or two sessions per month.
    """
    orders = orders.filter(has_buyer()).select(
        "order_id", "customer_id", "status", "placed_at"
    )
    dedup_table = job.ledger(orders.schema, ["order_id"], "placed_at")
    table = job.table(
        StructType.fromDDL(_SESSIONS_SCHEMA), ["customer_id", "month"], day="month"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = dedup_table.admit(batch_df, batch_id).withColumn(
            "month", month_of("placed_at")
        )
        table.upsert(
            _merge_sessions(
                union_by_name(
                    [table.read(keys=new_orders), _aggregate_by_half_hour(new_orders)]
                ),
                *table.key,
            )
        )

    return _merge_sessions_across_months(
        job.keep_current(table, orders, process_batch)
    ).filter(F.col("orders") > 1)


def stream_load_orders(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest incoming order files into a staging table that holds each order exactly once."""
    job = StreamJob.named("staged_orders", spark, target, poll_seconds)
    return ingest_orders(job, job.arrivals(staging.ORDERS, source_dir, batch_bytes))


def stream_customer_summary(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each customer's order counts, first and last order times and repeat-buyer flag."""
    job = StreamJob.named("customer_summary", spark, target, poll_seconds)
    return stream_customer_summaries(
        job, job.arrivals(staging.ORDERS, source_dir, batch_bytes)
    )


def stream_order_bursts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Detect customers who place several orders in quick succession, such as double submissions."""
    job = StreamJob.named("order_bursts", spark, target, poll_seconds)
    return stream_order_sessions(
        job, job.arrivals(staging.ORDERS, source_dir, batch_bytes)
    )
