"""Tests that table writes are atomic."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_as_map, collect_records
from tests.stops import stopped_before_commit
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import CHECKPOINT_SETTING, scratch_table, get_shared_folder
from tillhouse.sinks import catalog
from tillhouse.sinks.table import KeyedTable
from tillhouse.sinks.totals import merge_increments


@pytest.fixture
def stock(spark):
    def make_stock_df(amounts):
        return spark.createDataFrame(
            pa.table({"key": [*amounts], "amount": [*amounts.values()]})
        )

    return make_stock_df


@pytest.fixture
def table(spark, stock, tmp_path):
    initial_df = stock({"a": 1, "b": 2, None: 3})
    table = KeyedTable(spark, str(tmp_path / "stock"), initial_df.schema, ["key"])
    table.upsert(initial_df)
    return table


def test_upsert_updates_inserts_and_deletes_rows(table, stock):
    table.upsert(stock({None: 30, "b": 0, "c": 4}), remove_if=F.col("amount") == 0)
    assert collect_as_map(table.read(), "key", "amount") == {"a": 1, None: 30, "c": 4}
    assert collect_as_map(
        table.read(keys=stock({None: 0, "b": 0})), "key", "amount"
    ) == {None: 30}
    assert collect_as_map(table.last_written(), "key", "amount") == {None: 30, "c": 4}


def test_uncommitted_upsert_is_invisible_and_retry_applies_once(table, stock):
    with stopped_before_commit("stock", version=1):
        merge_increments(table, stock({"a": 10}))
    assert collect_as_map(table.read(), "key", "amount")["a"] == 1
    merge_increments(table, stock({"a": 10}))
    assert collect_as_map(table.read(), "key", "amount") == {"a": 11, "b": 2, None: 3}


def test_compaction_preserves_rows_and_version(table, stock, monkeypatch):
    monkeypatch.setattr("tillhouse.sinks.table.FOLD_AFTER", 1)
    initial_folder, folder_differs = table.folder, []
    for updates in ({"a": 0}, {"c": 5}, {"c": 6}):
        table.upsert(stock(updates), remove_if=F.col("amount") == 0)
        folder_differs.append(table.folder != initial_folder)
    assert (folder_differs, table.version) == ([False, True, False], 3)
    assert collect_as_map(table.read(), "key", "amount") == {"b": 2, None: 3, "c": 6}


@pytest.mark.parametrize(("batch_rows", "folded_at"), [(1, 3), (2000, 1)])
def test_large_table_is_compacted_only_after_large_or_many_upserts(
    table, stock, monkeypatch, batch_rows, folded_at
):
    monkeypatch.setattr("tillhouse.sinks.table.FOLD_AFTER", 1)
    monkeypatch.setattr("tillhouse.sinks.table.MAX_UNFOLDED", 3)
    expected = {f"item {n}": n for n in range(8000)}
    table.overwrite(stock(expected))
    initial_folder = table.folder
    for batch in range(folded_at + 1):
        updates = {f"item {n}": batch - n for n in range(batch_rows)}
        table.upsert(stock(updates))
        expected |= updates
        assert (table.folder != initial_folder) == (batch == folded_at)
    assert collect_as_map(table.read(), "key", "amount") == expected


def test_readers_see_consistent_snapshot_after_two_consecutive_write_failures(
    spark, stock, target
):
    raw = Warehouse(spark, target).raw()
    raw.store("STOCK", stock({"a": 1}))
    with patch.object(catalog, "publish_table", side_effect=OSError), pytest.raises(
        OSError
    ):
        raw.store("STOCK", stock({"a": 2}))
    with stopped_before_commit("STOCK", version=2):
        raw.store("STOCK", stock({"a": 3}))
    assert collect_records(spark.table("RAW.STOCK")) == [{"key": "a", "amount": 2}]


def test_refresh_preserves_catalog_entry_unless_schema_changes(spark, stock, target):
    raw = Warehouse(spark, target).raw()
    raw.store("STOCK", stock({"a": 1}))
    spark.sql("COMMENT ON TABLE RAW.STOCK IS 'counted by hand'")
    raw.store("STOCK", stock({"a": 2}))
    assert spark.catalog.getTable("RAW.STOCK").description == "counted by hand"
    assert collect_records(spark.table("RAW.STOCK")) == [{"key": "a", "amount": 2}]
    raw.store("STOCK", stock({"a": 3}).withColumnRenamed("amount", "units"))
    assert collect_records(spark.table("RAW.STOCK")) == [{"key": "a", "units": 3}]


def test_managed_table_with_same_name_is_not_overwritten(spark, stock, target):
    raw = Warehouse(spark, target).raw()
    catalog.create_schema(spark, raw.name, raw.folder)
    stock({"theirs": 1}).write.saveAsTable("RAW.STOCK")
    with pytest.raises(ValueError, match="managed table"):
        raw.store("STOCK", stock({"ours": 2}))
    assert collect_as_map(spark.table("RAW.STOCK"), "key", "amount") == {"theirs": 1}


def test_second_warehouse_avoids_catalog_name_collisions(spark, stock, target):
    Warehouse(spark, target).raw().store("STOCK", stock({"first": 1}))
    second_raw = Warehouse(spark, f"{target} 2").raw()
    second_raw.store("STOCK", stock({"second": 2}))
    assert Warehouse(spark, f"{target}/").raw().name == "RAW"
    assert collect_as_map(spark.table("RAW.STOCK"), "key", "amount") == {"first": 1}
    assert collect_as_map(
        spark.table(second_raw.qualify("STOCK")), "key", "amount"
    ) == {"second": 2}


def test_scratch_tables_are_written_to_session_shared_folder(spark, stock):
    folder = get_shared_folder(spark)
    assert all(folder in path for path in scratch_table(stock({"a": 1})).inputFiles())


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
