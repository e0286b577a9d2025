"""Write-audit-publish for marts: clean the sources, build a candidate, test it, then publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import marts
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.build import build
from tillhouse.plans.load import raw_table_name
from tillhouse.plans.warehouse import AUDIT, CLEAN, MARTS, PROD, QUARANTINE, Warehouse
from tillhouse.quality.cleaning import (
    filter_accepted,
    filter_rejected,
    validate_sources,
)
from tillhouse.quality.data_tests import run_tests_with_hash_precheck
from tillhouse.quality.suites import ALL_TESTS
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import ENTITIES, Source, get_entity_paths, read_sources


class ReleaseRefusedError(RuntimeError):
    """A build failed some of its data tests, so its marts were not published."""


def publish_clean_marts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    environment: str = PROD,
) -> DataFrame:
    """Publish marts built from valid records only, and return the quarantined IDs and reasons.

    Records are split between the environment's CLEAN and QUARANTINE schemas. The models are built
    and tested in a separate environment, such as PROD_CANDIDATE. If any test fails, the job
    raises `ReleaseRefusedError`, and readers continue to see the previous marts.
    """
    warehouse = Warehouse.at(spark, target)
    clean_schema, quarantine_schema, mart_schema = (
        warehouse.layer(environment, name) for name in (CLEAN, QUARANTINE, MARTS)
    )
    validated_dfs = validate_sources(read_sources(spark, get_entity_paths(source_dir)))

    def split_and_store(source: Source) -> DataFrame:
        clean_schema.store(
            raw_table_name(source), filter_accepted(validated_dfs[source])
        )
        rejected_df = quarantine_schema.store(
            raw_table_name(source), filter_rejected(validated_dfs[source])
        )
        report = rejected_df.select(F.lit(source.entity), source.id_column, "reason")
        return report.toDF("entity", "entity_id", "reason")

    quarantine_reports = run_concurrently(spark, split_and_store, ENTITIES)

    candidate_env = f"{environment}_CANDIDATE"
    built_models = build(
        warehouse,
        candidate_env,
        {s: clean_schema.qualify(raw_table_name(s)) for s in ENTITIES},
    )
    model_dfs = {model.name: model.rows for model in built_models}
    audit_schema = warehouse.layer(candidate_env, AUDIT)
    test_results = audit_schema.store(
        "test_results", run_tests_with_hash_precheck(ALL_TESTS, model_dfs)
    )
    if failed_count := test_results.filter(F.col("failures") > 0).count():
        raise ReleaseRefusedError(
            f"{failed_count} tests failed; see {audit_schema.qualify('test_results')}"
        )

    def publish_mart(mart: marts.Mart) -> None:
        mart_schema.store(
            mart.name, model_dfs[mart.name], mart.partition_by, regroup=False
        )

    run_concurrently(spark, publish_mart, marts.MARTS)
    return union_by_name(quarantine_reports)
