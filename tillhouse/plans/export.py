"""Export the five entities for a downstream team, with control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import validate_no_path_overlap, validate_safe_to_overwrite
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.frames import union_by_name
from tillhouse.session import run_concurrently, new_run_folder, write_and_read
from tillhouse.sources import declared
from tillhouse.sources.declared import ENTITIES, Source, get_entity_paths, read_sources

_CHECKSUM_COLUMNS = {
    declared.PRODUCTS: "base_price_usd",
    declared.ORDER_LINES: "line_total",
    declared.PAYMENTS: "amount",
}


def _compute_control_totals(source: Source, df: DataFrame) -> DataFrame:
    amount_column = _CHECKSUM_COLUMNS.get(source)
    checksum = (
        from_cents(F.sum(to_cents(amount_column)))
        if amount_column
        else F.lit(None).cast("double")
    )
    return df.agg(
        F.lit(source.entity).alias("entity"),
        F.count("*").alias("row_count"),
        F.count_distinct(source.id_column).alias("distinct_ids"),
        checksum.alias("money_checksum"),
    )


def export_entity_files(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write each entity, unchanged, as a Parquet dataset, and return its control totals.

    The datasets are plain directories under `target` and overwrite any previous export. Each is
    complete once it contains Spark's `_SUCCESS` marker. Totals are computed from the written data.
    """
    source_paths = get_entity_paths(source_dir)
    output_paths = get_entity_paths(target or new_run_folder(spark), "{entity}")
    source_dfs = read_sources(spark, source_paths)
    validate_no_path_overlap(spark, output_paths.values(), source_paths.values())
    validate_safe_to_overwrite(spark, output_paths.values())

    def export_entity(source: Source) -> DataFrame:
        exported_df = write_and_read(source_dfs[source], output_paths[source])
        return _compute_control_totals(source, exported_df)

    return union_by_name(run_concurrently(spark, export_entity, ENTITIES))
