"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_sources
from tests.compare import assert_matches_sql_definition, collect_as_map, collect_records
from tests.rows import to_arrow_table, at, append_source_file, line, order, payment
from tests.stops import stopped_before_commit
from tillhouse.files import Location
from tillhouse.jobs import JOBS
from tillhouse.models import staging
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import ORDER_LINES, ORDERS, PAYMENTS
from tillhouse.streaming.ledger import COMPACTION_THRESHOLD
from tillhouse.streaming.line_streams import stream_category_sales
from tillhouse.streaming.order_streams import (
    stream_customer_summary,
    stream_order_bursts,
)
from tillhouse.streaming.payment_streams import stream_order_payment_match
from tillhouse.streaming.runner import StreamJob

# Streaming sources per job. Jobs that do not stream orders read them as a static table.
STREAMING_JOB_SOURCES = {
    "stream_load_orders": [ORDERS],
    "stream_customer_summary": [ORDERS],
    "stream_order_bursts": [ORDERS],
    "stream_daily_sales": [ORDER_LINES],
    "stream_order_payment_match": [ORDERS, PAYMENTS],
    "stream_payment_quality": [PAYMENTS],
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run each job over three batches, restarting between the second's write and checkpoint."""
    tables = generate_edge_case_sources()
    root = tmp_path_factory.mktemp("streams")
    original_run = StreamJob.run
    failed_job_dirs = set()

    def run_with_one_failure(job, stream, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and job.folder not in failed_job_dirs:
                failed_job_dirs.add(job.folder)
                raise OSError("stopped by the test")

        original_run(job, stream, process_then_fail)

    def run_with_restart(name):
        source_dir = root / name
        if ORDERS not in STREAMING_JOB_SOURCES[name]:
            append_source_file(source_dir, ORDERS, tables[ORDERS])
        for source in STREAMING_JOB_SOURCES[name]:
            for part in range(3):
                append_source_file(source_dir, source, tables[source][part::3])
        job_args = (spark, str(source_dir), str(source_dir / "tables"))
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            JOBS[name](*job_args, batch_bytes=1)
        return JOBS[name](*job_args, batch_bytes=1).toArrow()

    with patch.object(StreamJob, "run", run_with_one_failure):
        return dict(
            zip(
                STREAMING_JOB_SOURCES,
                run_concurrently(spark, run_with_restart, STREAMING_JOB_SOURCES),
            )
        )


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_restarted_stream_matches_sql_definition(interrupted_runs, awkward_dir, name):
    assert_matches_sql_definition(interrupted_runs[name], name, awkward_dir)


def test_uncommitted_batch_is_applied_on_restart(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "tables"))
    append_source_file(tmp_path, ORDERS, [order("1")])
    stream_customer_summary(*job_args)
    append_source_file(
        tmp_path, ORDERS, [order("1"), order("late", placed_at=at("2023-03-01"))]
    )
    with stopped_before_commit("table", version=1):
        stream_customer_summary(*job_args)
    summary = stream_customer_summary(*job_args)
    assert collect_as_map(
        summary, "customer_id", ("total_orders", "first_order_at")
    ) == {"ann": (2, at("2023-03-01"))}


def test_late_order_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_bursts(*times):
        append_source_file(
            tmp_path, ORDERS, [order(t, placed_at=at(f"2024-03-01 {t}")) for t in times]
        )
        bursts = stream_order_bursts(spark, str(tmp_path), str(tmp_path / "tables"))
        return [
            (str(r["started_at"].time()), r["orders"])
            for r in collect_records(bursts, "started_at")
        ]

    initial_bursts = ingest_and_get_bursts(
        "10:00", "10:30", "11:30", "11:40", "12:10:00.000001"
    )
    assert initial_bursts == [("10:00:00", 2), ("11:30:00", 2)]
    assert ingest_and_get_bursts("11:00", "10:05") == [("10:00:00", 6)]


def test_burst_can_span_multiple_months(spark, tmp_path):
    burst_times = [
        at("2024-01-31 23:30") + timedelta(minutes=30 * n) for n in range(29 * 48 + 2)
    ]
    isolated_times = [at("2024-03-31 23:59:59.999999"), at("2024-04-01 00:30")]
    append_source_file(
        tmp_path,
        ORDERS,
        [order(str(time), placed_at=time) for time in burst_times + isolated_times],
    )
    bursts = collect_as_map(
        stream_order_bursts(spark, str(tmp_path)), "orders", ("started_at", "ended_at")
    )
    assert bursts == {
        len(burst_times): (at("2024-01-31 23:30"), at("2024-03-01 00:00"))
    }


def test_payments_match_across_months_in_either_arrival_order(spark, tmp_path):
    def ingest_and_get_matches(order_ids, payments):
        month_end = at("2024-01-31 12:00")
        append_source_file(
            tmp_path,
            ORDERS,
            [order(order_id, placed_at=month_end) for order_id in order_ids],
        )
        append_source_file(
            tmp_path,
            PAYMENTS,
            [payment(order_id, paid_at=at(time)) for order_id, time in payments],
        )
        matches = stream_order_payment_match(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
        return collect_as_map(matches, "order_id", "is_matched")

    initial_matches = ingest_and_get_matches(
        ["order first", "paid late"], [("payment first", "2024-02-01 12:00")]
    )
    assert initial_matches == {"order first": False, "paid late": False}
    payments = [
        ("order first", "2024-02-01 12:00"),
        ("paid late", "2024-02-01 12:00:00.000001"),
    ]
    assert ingest_and_get_matches([], payments) == {
        "order first": True,
        "paid late": False,
    }
    assert ingest_and_get_matches(["payment first"], [])["payment first"]


def test_orders_are_reread_for_each_batch_of_lines(shop, tmp_path):
    duplicate_line = line("later order")
    for _ in range(2):
        append_source_file(tmp_path, ORDER_LINES, [duplicate_line, line("first order")])
    order_snapshots = iter([["first order"], ["first order", "later order"]])
    sales = stream_category_sales(
        StreamJob(shop.spark, str(tmp_path / "job")),
        staging.ORDER_LINES.stream(shop.spark, str(tmp_path), batch_bytes=1),
        read_orders=lambda: shop.orders(*map(order, next(order_snapshots))),
    )
    assert collect_as_map(sales, "category", "lines") == {"Kitchen": 3}


def test_ledger_lookup_reads_only_months_in_batch(shop, tmp_path):
    times = {"january": at("2024-01-10"), "march": at("2024-03-10"), "undated": None}
    orders = shop.orders(
        *(order(order_id, placed_at=time) for order_id, time in times.items())
    )
    ledger = StreamJob(shop.spark, str(tmp_path)).ledger(
        orders.schema, ["order_id"], "placed_at"
    )
    ledger.admit(orders, 0)
    candidates = ledger.around(shop.orders(order("1"), order("2", placed_at=None)))
    assert collect_as_map(candidates, "order_id", "batch") == {"march": 0, "undated": 0}


def test_ledger_compaction_bounds_directory_count_despite_failure(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 2).selectExpr(
            "id", "DATE '2024-03-01' AS day"
        )

    ledger = StreamJob(spark, str(tmp_path)).ledger(make_batch(0).schema, ["id"], "day")
    for batch_id in range(50):
        if batch_id == COMPACTION_THRESHOLD:
            with patch.object(Location, "touch", side_effect=OSError), pytest.raises(
                OSError
            ):
                ledger.admit(make_batch(batch_id), batch_id)
        ledger.admit(make_batch(batch_id), batch_id)
    assert [row["id"] for row in collect_records(ledger.read(), "id")] == list(
        range(51)
    )
    assert len(list(tmp_path.rglob("year_month=*"))) == COMPACTION_THRESHOLD + 1


def test_polling_stream_ingests_files_added_while_running(spark, tmp_path):
    def process_batch(batch_df, batch_id):
        if batch_id > 0:
            raise OSError(f"stopped by the test at {batch_df.first().order_id}")
        append_source_file(tmp_path, ORDERS, [order("the later order")])

    append_source_file(tmp_path, ORDERS, [order("first")])
    job = StreamJob(spark, str(tmp_path / "job"), poll_seconds=1)
    with pytest.raises(
        StreamingQueryException, match="stopped by the test at the later order"
    ):
        job.run(ORDERS.stream(spark, str(tmp_path), batch_bytes=1), process_batch)


def test_polling_stream_fails_on_new_file_with_missing_column(spark, tmp_path):
    def process_batch(batch_df, batch_id):
        processed_batch_ids.append(batch_id)
        incomplete = to_arrow_table(ORDERS, [order("later")]).drop_columns("status")
        pq.write_table(incomplete, f"{ORDERS.path(str(tmp_path))}/later.parquet")

    append_source_file(tmp_path, ORDERS, [order("first")])
    job = StreamJob(spark, str(tmp_path / "job"), poll_seconds=1)
    processed_batch_ids = []
    with pytest.raises(
        StreamingQueryException, match="column status of .*later.parquet"
    ):
        job.run(
            job.arrivals(staging.ORDERS, str(tmp_path), batch_bytes=1), process_batch
        )
    assert processed_batch_ids == [0]


def test_stream_fails_when_table_is_ahead_of_checkpoint(shop, tmp_path):
    append_source_file(tmp_path, ORDERS, [order("1")])
    job = StreamJob(shop.spark, str(tmp_path / "job"))
    existing_orders = shop.orders(order("2"))
    table = job.table(existing_orders.schema, ["order_id"])
    for _ in range(2):
        table.upsert(existing_orders)
    order_stream = ORDERS.stream(shop.spark, str(tmp_path), batch_bytes=1)
    with pytest.raises(
        StreamingQueryException, match="Batch 0 cannot follow version 1"
    ):
        job.keep_current(
            table, order_stream, lambda batch_df, _: table.upsert(batch_df)
        )


def test_batches_run_with_adaptive_execution(spark, tmp_path):
    append_source_file(tmp_path, ORDERS, [order("1")])
    aqe_settings = []
    StreamJob(spark, str(tmp_path / "job")).run(
        ORDERS.stream(spark, str(tmp_path), batch_bytes=1),
        lambda batch_df, _: aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        ),
    )
    assert aqe_settings == ["true"]
