"""Load and stage only the sources with event timestamps, regardless of timestamp encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.staging import STAGING_MODELS, StagingModel
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.load import load, raw_table_name
from tillhouse.plans.warehouse import DEV, STAGING, Warehouse
from tillhouse.sources.declared import EVENT_TIME_COLUMNS


def load_timed_sources(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Load and stage customers, orders and payments, and return each staged row's timestamps.

    Each file may store its timestamps as microseconds, nanoseconds or strings.
    """
    warehouse = Warehouse.at(spark, target)
    schema = warehouse.layer(environment, STAGING)
    load(warehouse, source_dir, sources=list(EVENT_TIME_COLUMNS))

    def stage_events(model: StagingModel) -> DataFrame:
        source = model.source
        staged_df = schema.define(
            model.name, model.query(warehouse.raw().qualify(raw_table_name(source)))
        )
        column_mapping = {
            source.id_column: "entity_id",
            EVENT_TIME_COLUMNS[source]: "event_at",
        }
        return staged_df.withColumnsRenamed(column_mapping).withColumn(
            "model", F.lit(model.name)
        )

    events = union_by_name(
        stage_events(model)
        for model in STAGING_MODELS
        if model.source in EVENT_TIME_COLUMNS
    )
    return events.select("model", "entity_id", "event_at", "delivered_at")
