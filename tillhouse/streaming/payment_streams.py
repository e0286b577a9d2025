"""Streaming jobs over payments: order matching and data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import or_zero
from tillhouse.functions.dates import day_of, seconds_between
from tillhouse.models import staging
from tillhouse.models.orders import is_delivered
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import flag_matched_keys, lookup, bloom_semi_join
from tillhouse.session import materialize
from tillhouse.shop import PAYMENT_METHODS, PAYMENT_STATUSES
from tillhouse.sinks.totals import merge_increments
from tillhouse.streaming.ledger import BATCH_COLUMN
from tillhouse.streaming.runner import BATCH_BYTES, StreamJob

# A payment matches if made between order placement and this many days later, inclusive.
PAYMENT_DUE_DAYS = 1

_MATCHES_SCHEMA = """
    order_id string, payment_id string, placed_at timestamp_ntz, paid_at timestamp_ntz,
    amount double, is_matched boolean
"""

_REQUIRED_COLUMNS = ("order_id", "amount", "payment_method", "status")
_COUNTS_SCHEMA = """
    day date, row_count bigint, repeated_rows bigint, null_rows bigint,
    bad_method_rows bigint, bad_status_rows bigint, orphan_rows bigint
"""


def _union_as_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union delivered orders and payments into one stream. Orders have a null `payment_id`."""
    order_events = orders.filter(is_delivered()).select(
        "order_id", F.col("placed_at").alias("time")
    )
    payment_events = payments.select(
        "order_id", "payment_id", "amount", F.col("paid_at").alias("time")
    )
    return union_by_name([order_events, payment_events]).dropna(
        subset=["order_id", "time"]
    )


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Join on-time payments to their orders, keeping pairs where either side has `is_new` set."""
    is_order = F.col("payment_id").isNull()
    orders = events.filter(is_order).select(
        "order_id",
        F.col("time").alias("placed_at"),
        F.col("is_new").alias("is_new_order"),
    )
    payments = events.filter(~is_order).withColumnRenamed("time", "paid_at")
    is_on_time = seconds_between("placed_at", "paid_at").between(
        0, PAYMENT_DUE_DAYS * 24 * 3600
    )
    return (
        lookup(payments, orders, "order_id", "inner")
        .filter(is_on_time & (F.col("is_new") | F.col("is_new_order")))
        .withColumn("is_matched", F.lit(True))
    )


def _build_unmatched_rows(new_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Build rows for new unmatched orders, and tombstones for earlier orders that now match."""
    new_orders = new_events.filter(F.col("payment_id").isNull()).withColumnRenamed(
        "time", "placed_at"
    )
    unmatched_orders = new_orders.join(
        matches.select("order_id").distinct(), "order_id", "anti"
    )
    paid_order_ids = (
        matches.filter(~F.col("is_new_order")).select("order_id").distinct()
    )
    changes = union_by_name(
        [unmatched_orders, paid_order_ids.withColumn("is_obsolete", F.lit(True))]
    )
    return changes.withColumn("is_matched", F.lit(False))


def match_payments(job: StreamJob, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Maintain and return the matches between delivered orders and their on-time payments.

    An order has one row per matching payment, or a single row with `is_matched` false until it has
    one. Either side may arrive first, with any delay. Matching events are close in event time, so
    only the monthly partitions around a batch are scanned.
    """
    events = _union_as_events(orders, payments)
    key_columns = ["order_id", "payment_id"]
    dedup_table = job.ledger(events.schema, key_columns, "time")
    table = job.table(StructType.fromDDL(_MATCHES_SCHEMA), key_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = dedup_table.admit(batch_df, batch_id)
        candidates = new_events.withColumn("is_new", F.lit(True))
        if batch_id > 0:
            prior_events = dedup_table.around(new_events, PAYMENT_DUE_DAYS).filter(
                F.col(BATCH_COLUMN) < batch_id
            )
            prior_candidates = bloom_semi_join(
                prior_events, new_events, "order_id"
            ).withColumn("is_new", F.lit(False))
            candidates = union_by_name([candidates, prior_candidates])
        matches = materialize(_find_new_matches(candidates))
        changes = union_by_name([matches, _build_unmatched_rows(new_events, matches)])
        table.upsert(changes, remove_if=F.col("is_obsolete"))

    return job.keep_current(table, events, process_batch)


def _count_failures(
    payments: DataFrame, new_payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count a batch's check failures per day. `new_payments` holds its distinct unseen payments."""
    referenced_orders = bloom_semi_join(orders, payments, "order_id")
    failure_counts = (
        flag_matched_keys(payments, referenced_orders, "order_id", "has_order")
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(reduce(or_, map(F.isnull, _REQUIRED_COLUMNS))).alias(
                "null_rows"
            ),
            F.count_if(~F.col("payment_method").isin(*PAYMENT_METHODS)).alias(
                "bad_method_rows"
            ),
            F.count_if(~F.col("status").isin(*PAYMENT_STATUSES)).alias(
                "bad_status_rows"
            ),
            F.count_if(F.col("order_id").isNotNull() & ~F.col("has_order")).alias(
                "orphan_rows"
            ),
        )
    )
    daily_counts = lookup(
        failure_counts, new_payments.groupBy("day").count(), "day", nulls_match=True
    )
    return daily_counts.withColumn(
        "repeated_rows", F.col("row_count") - or_zero("count")
    ).drop("count")


def follow_payment_quality(
    job: StreamJob, payments: DataFrame, read_orders: Callable[[], DataFrame]
) -> DataFrame:
    """Maintain and return data quality failure counts per payment date.

    Every incoming row is counted and may fail several checks. Orders are re-read for each batch.
    """
    payments = payments.select(
        "payment_id", day_of("paid_at").alias("day"), *_REQUIRED_COLUMNS
    )
    dedup_table = job.ledger(
        payments.select("payment_id", "day").schema, ["payment_id"], "day"
    )
    table = job.table(StructType.fromDDL(_COUNTS_SCHEMA), ["day"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments = dedup_table.admit(
            batch_df.select(*dedup_table.schema.names), batch_id
        )
        merge_increments(table, _count_failures(batch_df, new_payments, read_orders()))

    return job.keep_current(table, payments, process_batch)


def stream_order_payment_match(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match incoming orders and payments to identify orders that were not paid within a day."""
    job = StreamJob.named("payment_matches", spark, target, poll_seconds)
    orders = job.arrivals(staging.ORDERS, source_dir, batch_bytes)
    return match_payments(
        job, orders, job.arrivals(staging.PAYMENTS, source_dir, batch_bytes)
    )


def stream_payment_quality(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Run data quality checks on every incoming payment to detect a bad feed the same day."""
    job = StreamJob.named("payment_quality", spark, target, poll_seconds)
    payments = job.arrivals(staging.PAYMENTS, source_dir, batch_bytes)
    return follow_payment_quality(
        job, payments, staging.ORDERS.reader(spark, source_dir)
    )
