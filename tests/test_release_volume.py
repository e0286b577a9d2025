"""Tests that a release shuffles only keys and suspect records while producing exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import collect_as_map
from tests.rows import clean_sources, line, order
from tests.volumes import collect_shuffle_metrics, capture_scratch_tables
from tillhouse.operators.sifting import hash_keys, split_by_bloom_filter
from tillhouse.quality.cleaning import (
    filter_accepted,
    filter_rejected,
    validate_sources,
)
from tillhouse.quality.data_tests import run_tests_with_hash_precheck, declare_tests
from tillhouse.sinks.table import Table
from tillhouse.sources.declared import ORDER_LINES, ORDERS


def test_validation_avoids_shuffling_full_valid_records(shop, monkeypatch):
    lines = [line("first", product_name="x" * 1000) for _ in range(1000)]
    tables = clean_sources() | {
        ORDERS: [order("first"), order("odd")],
        ORDER_LINES: [
            *lines,
            lines[0],
            line("odd", order_line_id="unlisted", product_id="vase"),
            line("unknown", order_line_id="stray"),
        ],
    }
    scratch_tables = capture_scratch_tables(monkeypatch)
    validated = validate_sources(
        {source: shop.raw(source, rows) for source, rows in tables.items()}
    )[ORDER_LINES]
    assert sum(collect_shuffle_metrics(scratch_tables, "dataSize")) < 200_000
    assert sum(collect_shuffle_metrics([validated], "dataSize")) < 1000
    assert filter_accepted(validated).count() == 1000
    reasons = collect_as_map(filter_rejected(validated), "order_line_id", "reason")
    assert reasons == {"unlisted": "orphan", "stray": "orphan"}


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.sifting._FILTER_WORDS", 2)
    splits = split_by_bloom_filter(
        spark.range(500), {"id": hash_keys(spark.range(40), "id")}, F.col("id") == 499
    )
    unmatched_ids, candidate_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(unmatched_ids + candidate_ids) == list(range(500))
    assert unmatched_ids and set(candidate_ids) > {*range(40), 499}


def test_data_tests_with_hash_precheck_count_failures_exactly(spark):
    df = spark.range(10).selectExpr("id", "id % 7 AS again", "id + 2 AS link")
    tests = declare_tests(
        "child", unique=["id", "again"], relationships={"link": "parent"}
    )
    results = run_tests_with_hash_precheck(
        tests, {"child": df, "parent": df.selectExpr("id AS link")}
    )
    assert collect_as_map(results, "column_name", "failures") == {
        "id": 0,
        "again": 3,
        "link": 2,
    }


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    df = session.range(3)
    table = Table(session, str(tmp_path), df.schema)
    table.overwrite(df)
    assert table.read().inputFiles()[0].endswith(".zstd.parquet")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    table.overwrite(df)
    assert table.read().inputFiles()[0].endswith(".snappy.parquet")
