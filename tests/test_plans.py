"""Test that Spark's physical plans would scale to much larger datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql_definition, get_physical_plan
from tests.rows import at, customer, append_source_file, line, order, version
from tillhouse.incremental.current_orders import CurrentOrders
from tillhouse.incremental.daily_sales import DailySales
from tillhouse.jobs import JOBS
from tillhouse.learning import recommendations
from tillhouse.models.intermediate import int_orders_enriched
from tillhouse.models.marts import categorised_sales, order_facts
from tillhouse.models.orders import compute_order_values, get_orders_with_values
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import empty
from tillhouse.operators.joins import lookup, bloom_semi_join, semi_join
from tillhouse.session import scratch_table
from tillhouse.sources.declared import CUSTOMERS, ORDER_LINES, ORDERS


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [sorted(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def get_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Return the metric's value for each matching operator in the executed plan."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    values = []
    while stack:
        node = stack.pop()
        if node.nodeName() == operator:
            values.append(node.metrics().apply(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return values


@pytest.fixture(scope="module")
def quick_to_split(spark):
    """Create a session with a 1 KB skewed-partition threshold and default AQE skew-join rules."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(JOBS["churn_flags"](spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    columns = sorted(re.findall(r"(\w+)#", scan) for scan in scans)
    assert columns == [["customer_id"], ["order_id", "customer_id", "placed_at"]]


def test_order_lines_scan_is_pruned_when_totals_are_not_selected(spark, small_dir):
    enriched_df = int_orders_enriched(spark, small_dir)
    assert "line_total" in get_physical_plan(enriched_df)
    scan_count = get_physical_plan(enriched_df).count("FileScan")
    assert (
        get_physical_plan(enriched_df.select("order_id", "city")).count("FileScan")
        == scan_count - 1
    )


def test_order_values_are_not_reshuffled_for_join(spread_out, small_dir):
    staged = StagedTables(spread_out, small_dir)
    joined_df = get_orders_with_values(staged.orders, staged.lines, "customer_id")
    assert get_shuffle_keys(joined_df) == [
        ["order_id"],
        *get_shuffle_keys(compute_order_values(staged.lines)),
    ]


def test_building_report_triggers_no_spark_jobs(spark, small_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "building")
    JOBS["category_breakdown"](spark, small_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("building") == []


def test_order_facts_scan_order_lines_once(spread_out, small_dir):
    staged = StagedTables(spread_out, small_dir)
    facts_df = order_facts(
        categorised_sales(staged.orders, staged.lines), staged.customers
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*line_total", get_physical_plan(facts_df)
            )
        )
        == 1
    )
    assert len(get_shuffle_keys(facts_df)) == 7


def test_update_lookup_reads_only_updates_partition(shop, tmp_path):
    orders = CurrentOrders(shop.spark, str(tmp_path))
    orders.add_originals(shop.orders(order("1")))
    existing_df = orders.table.read(
        keys=shop.order_updates(version(order("1"), 1, "2024-04-01"))
    )
    assert re.search(
        r"PartitionFilters: \[.*\(part#\d+ = 1\)", get_physical_plan(existing_df)
    )
    assert existing_df.isEmpty()


def test_daily_sales_read_prunes_partitions_to_batch_months(shop, tmp_path):
    sales = DailySales(shop.spark, str(tmp_path))
    sales.start(
        shop.orders(order("1"), order("2", placed_at=at("2023-01-01"))), shop.lines()
    )
    march_df = sales.read().filter("year(date) = 2024")
    assert re.search(
        r"PartitionFilters: \[.*= 202403\)",
        get_physical_plan(sales.sales.read(keys=march_df)),
    )


def test_bloom_semi_join_filters_before_shuffle(spread_out):
    matched_df = bloom_semi_join(
        spread_out.range(300_000), spread_out.range(0, 300_000, 100), "id"
    )
    assert len(matched_df.collect()) == 3000
    assert (
        max(get_operator_metrics(matched_df, "Exchange", "shuffleRecordsWritten"))
        <= 3010
    )


def test_recommendation_candidates_stay_bounded_for_large_orders(spread_out):
    # Two customers bought all 600 products, giving 599 rules per product; 3,000 others bought one.
    purchases_df = spread_out.range(4200).selectExpr(
        "if(id < 1200, id DIV 600, id) AS buyer", "id % 600 + 1 AS given"
    )
    popularity_df = spread_out.range(1, 601).selectExpr(
        "id AS product_id", "id AS place", "1e-3 AS score"
    )
    history_df = purchases_df.toDF("order_id", "product_id")
    rules_df = scratch_table(
        recommendations._build_association_rules(
            history_df, popularity_df, min_orders=2, first_band=20
        )
    )
    initial_df = recommendations._get_initial_candidates(
        purchases_df, popularity_df, rules_df, 10
    )
    additional_df = recommendations._get_additional_candidates(
        purchases_df,
        rules_df,
        recommendations._select_top_candidates(initial_df, purchases_df, 10),
        10,
    )
    assert rules_df.count() == 600 * 599
    assert initial_df.count() + additional_df.count() <= 31 * 4200


def test_skewed_order_lines_are_partially_aggregated_before_shuffle(
    spread_out, awkward_dir
):
    values_df = compute_order_values(StagedTables(spread_out, awkward_dir).lines)
    assert get_shuffle_keys(values_df) == [
        ["order_id"],
        ["cents", "order_id", "order_line_id"],
    ]
    assert "REPARTITION" not in get_physical_plan(values_df)


def test_semi_join_with_empty_table_skips_file_scan(spark, small_dir):
    orders_df = StagedTables(spark, small_dir).orders
    joined_df = semi_join(
        empty(spark, orders_df.schema), orders_df, "order_id", nulls_match=True
    )
    assert get_physical_plan(joined_df).startswith("LocalTableScan <empty>")


def test_top_n_limit_is_applied_before_shuffle(spread_out, small_dir):
    plan = get_physical_plan(JOBS["top_products_monthly"](spread_out, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookup_splits_skewed_partition_unlike_plain_join(quick_to_split):
    df = quick_to_split.range(9000, numPartitions=4).selectExpr(
        "if(id < 99, id, 0) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    plain_df = df.join(counts_df, "key", "left")
    lookup_df = lookup(df, counts_df, "key")
    assert sorted(plain_df.collect()) == sorted(lookup_df.collect())
    assert (
        "skew=true" in get_physical_plan(plain_df),
        "skew=true" in get_physical_plan(lookup_df),
    ) == (False, True)


def test_enrichment_uses_skew_joins_for_duplicate_orders_and_customers(
    quick_to_split, tmp_path
):
    for _ in range(4):
        append_source_file(tmp_path, ORDERS, [order("1", "bob")] * 2000)
        append_source_file(tmp_path, CUSTOMERS, [customer()] * 2000)
    append_source_file(tmp_path, ORDERS, [order("2")])
    append_source_file(tmp_path, ORDER_LINES, [line("1")])
    enriched_df = int_orders_enriched(quick_to_split, str(tmp_path))
    assert len(enriched_df.collect()) == 16000
    assert get_physical_plan(enriched_df).count("skew=true") == 2
    assert get_physical_plan(enriched_df).count(" skewed") == 3


@pytest.mark.parametrize(
    "name", ["customer_order_sequence", "products_bought_together"]
)
def test_result_survives_loss_of_shuffle_output_and_cache(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    result_df.collect()
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_matches_sql_definition(result_df, name, awkward_dir)
