"""Tests for per-file source schema validation and reading timestamps across storage types."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_sources
from tests.compare import (
    assert_matches_sql_definition,
    assert_tables_equal,
    collect_as_map,
    collect_records,
)
from tests.rows import to_arrow_table, at, clean_sources, line, order, write_sources
from tillhouse.jobs import JOBS
from tillhouse.plans.nightly import nightly_refresh
from tillhouse.quality.schemas import contract_schema_check
from tillhouse.sources import declared
from tillhouse.sources.declared import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    SourceError,
)

SAMPLE_ORDER = to_arrow_table(ORDERS, [order("1")])
LEGACY_SCHEMA_ORDER = SAMPLE_ORDER.append_column("order_total", [[1.0]])
SAMPLE_ORDER_LINE = to_arrow_table(ORDER_LINES, [line("1")])


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema({field.name: field.type for field in table.schema} | types)
    )


def cast_timestamp_columns(table: pa.Table, data_type: pa.DataType) -> pa.Table:
    return cast_columns(
        table,
        **{name: data_type for name in table.column_names if name.endswith("_at")},
    )


def write_source_files(
    source_dir: Path, tables_by_source: dict[declared.Source, list[pa.Table]]
) -> str:
    """Write each source as a directory of Parquet part files, defaulting to one clean file."""
    for source in (*declared.ENTITIES, declared.LANDED_ORDERS):
        tables = tables_by_source.get(
            source, [to_arrow_table(source, clean_sources().get(source, []))]
        )
        (path := Path(source.path(str(source_dir)))).mkdir(parents=True)
        for part_index, table in enumerate(tables):
            pq.write_table(table, path / f"part {part_index}.parquet")
    return str(source_dir)


@pytest.mark.parametrize(
    ("source", "files", "findings"),
    [
        (ORDERS, [cast_timestamp_columns(SAMPLE_ORDER, pa.timestamp("ns", "UTC"))], {}),
        (
            ORDER_LINES,
            [
                cast_columns(
                    SAMPLE_ORDER_LINE, quantity=pa.uint64(), unit_price=pa.float32()
                )
            ],
            {},
        ),
        (
            ORDERS,
            [SAMPLE_ORDER, cast_columns(SAMPLE_ORDER, placed_at=pa.string())],
            {"placed_at": "string"},
        ),
        (ORDERS, [SAMPLE_ORDER, LEGACY_SCHEMA_ORDER], {"order_total": "float"}),
        (
            ORDERS,
            [SAMPLE_ORDER, SAMPLE_ORDER.drop_columns("delivered_at")],
            {"delivered_at": "absent"},
        ),
        (
            ORDERS,
            [SAMPLE_ORDER] * 70 + [SAMPLE_ORDER.drop_columns("status")],
            {"status": "absent"},
        ),
    ],
)
def test_schema_check_validates_every_file(spark, tmp_path, source, files, findings):
    report = contract_schema_check(spark, write_source_files(tmp_path, {source: files}))
    failed = report.filter(f"table_name = '{source.name}' AND status != 'pass'")
    assert collect_as_map(failed, "column_name", "found_type") == findings


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("load_raw_tables", PAYMENTS),
        ("build_warehouse", ORDER_LINES),
        ("fct_orders", CUSTOMERS),
        ("dim_customers", ORDER_LINES),
        ("mart_sales_daily", ORDERS),
        ("export_entity_files", PAYMENTS),
        ("dev_customer_sample", ORDERS),
        ("quarantine_orders", ORDERS),
        ("upsert_orders", ORDERS),
        ("upsert_orders", declared.ORDER_UPDATES),
        ("incremental_sales_daily", ORDER_LINES),
        ("customer_history_snapshot", CUSTOMERS),
        ("stream_load_orders", ORDERS),
        ("stream_customer_summary", ORDERS),
        ("stream_order_bursts", ORDERS),
        ("stream_daily_sales", ORDERS),
        ("stream_order_payment_match", PAYMENTS),
        ("stream_payment_quality", ORDERS),
    ],
)
def test_missing_column_fails_job_before_any_write(
    spark, tmp_path, target, name, source
):
    source_dir = write_sources(tmp_path, clean_sources())
    last_column = list(source.columns)[-1]
    pq.write_table(
        to_arrow_table(source, []).drop_columns(last_column), source.path(source_dir)
    )
    with pytest.raises(SourceError, match=f"column {last_column} of .*{source.name}"):
        JOBS[name](spark, source_dir, target)
    assert not Path(target).exists()


def test_marts_are_identical_across_timestamp_storage_types(
    spark, awkward_dir, tmp_path, target
):
    data_types = (pa.timestamp("us"), pa.timestamp("ns"), pa.string())
    tables_by_source = {
        source: [
            cast_timestamp_columns(to_arrow_table(source, rows[i::3]), data_type)
            for i, data_type in enumerate(data_types)
        ]
        for source, rows in generate_edge_case_sources().items()
        if source in declared.ENTITIES
    }
    report = nightly_refresh(
        spark, write_source_files(tmp_path / "extract", tables_by_source), target
    )
    assert_matches_sql_definition(report, "nightly_refresh", awkward_dir)
    for mart in ("dim_customers", "mart_sales_daily"):
        assert_matches_sql_definition(
            spark.table(f"PROD_MARTS.{mart}"), mart, awkward_dir
        )


@pytest.mark.parametrize("kind", [pa.timestamp("ns"), pa.string()])
def test_stream_reads_nanosecond_and_string_timestamps(spark, tmp_path, kind):
    source_dir = write_source_files(
        tmp_path, {ORDERS: [cast_timestamp_columns(SAMPLE_ORDER, kind)]}
    )
    assert_tables_equal(
        JOBS["stream_load_orders"](spark, source_dir).drop("placed_date"), SAMPLE_ORDER
    )


def test_nanoseconds_are_rounded_down(spark, tmp_path):
    timestamps = pa.array([-1, 1999], pa.timestamp("ns"))
    orders = to_arrow_table(ORDERS, [order("1"), order("2")]).set_column(
        5, "placed_at", timestamps
    )
    actual = collect_records(
        ORDERS.read(spark, write_source_files(tmp_path, {ORDERS: [orders]})), "order_id"
    )
    expected = [at("1969-12-31 23:59:59.999999"), at("1970-01-01 00:00:00.000001")]
    assert [row["placed_at"] for row in actual] == expected


def test_unparseable_timestamp_fails_load_before_any_write(spark, tmp_path, target):
    orders = SAMPLE_ORDER.set_column(5, "placed_at", [["2024-02-30 10:00:00"]])
    with pytest.raises(SourceError, match="Unreadable placed_at in raw_orders 1"):
        nightly_refresh(
            spark, write_source_files(tmp_path / "extract", {ORDERS: [orders]}), target
        )
    assert not Path(target).exists()
