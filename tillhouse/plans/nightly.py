"""The nightly refresh: load the source files, then build and test the marts in one run.

Each step fully refreshes its tables and swaps them in only once they are complete. An
interrupted run is therefore safe to rerun, and readers see the previous marts in the meantime.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.marts import MARTS
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.build import build
from tillhouse.plans.load import load, register_raw_tables
from tillhouse.plans.warehouse import AUDIT, PROD, Warehouse, environment_name
from tillhouse.quality.data_tests import run_tests
from tillhouse.quality.freshness import check_freshness
from tillhouse.quality.suites import ALL_TESTS
from tillhouse.shop import CHECK_TIME
from tillhouse.sources.declared import FILE_NAME_TEMPLATE

log = logging.getLogger(__name__)


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    environment: str = PROD,
    check_time: datetime = CHECK_TIME,
    file_names: str = FILE_NAME_TEMPLATE,
) -> DataFrame:
    """Load, check freshness, build and test; return each mart's control totals and test counts.

    Stale sources and failed tests do not stop the run. They are logged, and the full reports
    are stored as `source_freshness` and `test_results` in the environment's audit schema.
    """
    environment = environment_name(environment)
    warehouse = Warehouse.at(spark, target)
    raw_dfs = load(warehouse, source_dir, file_names)
    log.info("Loaded %s into %s", source_dir, warehouse.root)

    audit_schema = warehouse.layer(environment, AUDIT)
    freshness = audit_schema.store(
        "source_freshness", check_freshness(raw_dfs, check_time)
    )
    _log_findings("Stale sources", freshness, "{source} ({status})")

    built_models = build(warehouse, environment, register_raw_tables(warehouse))
    model_dfs = {model.name: model.rows for model in built_models}
    log.info("Built %d models in %s", len(model_dfs), environment)

    test_results = audit_schema.store("test_results", run_tests(ALL_TESTS, model_dfs))
    _log_findings(
        "Failed tests", test_results, "{model}.{column_name} {test} ({failures})"
    )
    return _summarise_marts(model_dfs, test_results)


def _log_findings(label: str, report: DataFrame, template: str) -> None:
    """Log checks that did not pass. A report has one row per check, so it is safe to collect."""
    failed_checks = report.filter(F.col("status") != "pass").collect()
    if failed_checks:
        log.warning(
            "%s: %s",
            label,
            ", ".join(sorted(template.format_map(row) for row in failed_checks)),
        )


def _summarise_marts(
    model_dfs: Mapping[str, DataFrame], test_results: DataFrame
) -> DataFrame:
    totals = union_by_name(mart.control_totals(model_dfs[mart.name]) for mart in MARTS)
    test_counts = test_results.groupBy(F.col("model").alias("mart")).agg(
        F.count("*").alias("tests_run"),
        F.count_if(F.col("failures") > 0).alias("tests_failed"),
    )
    return totals.join(test_counts, "mart")
