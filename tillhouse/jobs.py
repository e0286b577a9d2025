"""Registry of command-line jobs and their failure conditions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    baskets,
    cohorts,
    customers,
    demand,
    identity,
    payments,
    products,
    sales,
    sketches,
)
from tillhouse.incremental import changes, current_orders, customer_history, daily_sales
from tillhouse.learning import (
    buyers,
    cancellations,
    clusters,
    forecast,
    recommendations,
)
from tillhouse.models import categories, intermediate, staging
from tillhouse.plans import (
    build,
    dictionary,
    environments,
    export,
    load,
    nightly,
    release,
    sample,
    selection,
    timed,
)
from tillhouse.quality import (
    contracts,
    freshness,
    profile,
    quarantine,
    reconciliation,
    schemas,
    suites,
)
from tillhouse.streaming import line_streams, order_streams, payment_streams

Job = Callable[..., DataFrame]

_TEST_FAILURE_FILTER = "status = 'fail'"
_RULE_VIOLATION_FILTER = "violations > 0"
_ERROR_VIOLATION_FILTER = "violations > 0 AND severity = 'error'"

# Maps each data quality check to the SQL predicate that selects the failing rows of its report.
CHECKS: dict[Job, str] = {
    suites.dq_staging_report: _TEST_FAILURE_FILTER,
    suites.dq_model_report: _TEST_FAILURE_FILTER,
    suites.dq_report: _TEST_FAILURE_FILTER,
    suites.dq_unique: _TEST_FAILURE_FILTER,
    suites.dq_not_null: _TEST_FAILURE_FILTER,
    suites.dq_accepted_values: _TEST_FAILURE_FILTER,
    suites.dq_relationships: _TEST_FAILURE_FILTER,
    environments.dq_warehouse_report: _TEST_FAILURE_FILTER,
    freshness.source_freshness: "status = 'error'",
    environments.warehouse_freshness: "status = 'error'",
    schemas.contract_schema_check: "status != 'pass'",
    contracts.contract_check_master_data: _RULE_VIOLATION_FILTER,
    contracts.contract_check_orders: _ERROR_VIOLATION_FILTER,
    contracts.contract_check_order_lines: _RULE_VIOLATION_FILTER,
    contracts.contract_check_payments: _RULE_VIOLATION_FILTER,
    contracts.contract_report: _ERROR_VIOLATION_FILTER,
    reconciliation.rebuild_comparison: "comparison = 'rerun' AND NOT is_equal",
}

_WAREHOUSE_JOBS = (
    nightly.nightly_refresh,
    release.publish_clean_marts,
    load.load_raw_tables,
    timed.load_timed_sources,
    build.build_warehouse,
    build.fct_orders,
    build.dim_customers,
    build.mart_sales_daily,
    build.fct_order_lines,
    selection.rebuild_models,
    dictionary.publish_model_catalog,
    environments.compare_environments,
    export.export_entity_files,
    sample.dev_customer_sample,
)
_MODEL_JOBS = (
    staging.stg_customers,
    staging.stg_products,
    staging.stg_orders,
    staging.stg_order_lines,
    staging.stg_payments,
    staging.stg_landed_orders,
    intermediate.order_totals,
    intermediate.int_orders_enriched,
    intermediate.int_customer_orders_summary,
    categories.order_category_ranking,
    categories.top_category,
)
_QUALITY_JOBS = (
    *CHECKS,
    suites.dq_failing_values,
    quarantine.quarantine_orders,
    reconciliation.payment_reconciliation,
    reconciliation.revenue_reconciliation,
    profile.raw_column_profile,
    changes.order_status_changes,
    changes.revenue_restatement,
)
_REPORT_JOBS = (
    sales.category_breakdown,
    sales.sales_overview_usd,
    sales.sales_daily_trend,
    sales.delivery_performance,
    demand.expected_demand,
    demand.daily_order_anomalies,
    products.priced_order_lines,
    products.top_products_monthly,
    products.product_revenue_pareto,
    products.product_performance,
    baskets.products_bought_together,
    baskets.frequent_product_bundles,
    baskets.product_copurchase_rank,
    payments.derived_payments,
    payments.payment_method_mix,
    payments.double_charges,
    customers.behaviour_rates,
    customers.repeat_purchase_rate,
    customers.churn_flags,
    customers.segment_migration,
    customers.customer_order_sequence,
    customers.rfm_scores,
    cohorts.cohort_retention,
    cohorts.cohort_lifetime_value,
    cohorts.customer_lifecycle_monthly,
    cohorts.second_order_survival,
    identity.duplicate_emails,
    identity.customer_identity_clusters,
    identity.near_duplicate_customers,
    sketches.approx_active_customers,
    sketches.approx_order_value_quantiles,
    sketches.approx_best_sellers,
)
_INCREMENTAL_JOBS = (
    current_orders.upsert_orders,
    daily_sales.incremental_sales_daily,
    customer_history.customer_history_snapshot,
    customer_history.orders_with_customer_version,
    order_streams.stream_load_orders,
    order_streams.stream_customer_summary,
    order_streams.stream_order_bursts,
    line_streams.stream_daily_sales,
    payment_streams.stream_order_payment_match,
    payment_streams.stream_payment_quality,
)
_ML_JOBS = (
    buyers.churn_prediction,
    buyers.customer_value_forecast,
    forecast.daily_demand_forecast,
    cancellations.cancellation_risk,
    clusters.customer_behaviour_clusters,
    recommendations.product_recommendations,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        *_WAREHOUSE_JOBS,
        *_MODEL_JOBS,
        *_QUALITY_JOBS,
        *_REPORT_JOBS,
        *_INCREMENTAL_JOBS,
        *_ML_JOBS,
    )
}
