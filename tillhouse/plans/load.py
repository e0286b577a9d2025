"""Load the source files into the raw layer without transforming their data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.files import validate_no_path_overlap
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.warehouse import SOURCES, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import (
    ENTITIES,
    FILE_NAME_TEMPLATE,
    Source,
    SourceError,
    get_entity_paths,
    list_source_files,
    read_sources,
)


def raw_table_name(source: Source) -> str:
    return source.entity.upper()


def _raw_table_schema(source: Source) -> StructType:
    return StructType(
        [
            StructField(name.upper(), data_type)
            for name, data_type in source.columns.items()
        ]
    )


def load(
    warehouse: Warehouse,
    source_dir: str,
    file_names: str = FILE_NAME_TEMPLATE,
    sources: Sequence[Source] = ENTITIES,
) -> dict[Source, DataFrame]:
    """Overwrite the raw tables for `sources`, using upper-case column names, and return them.

    All files are validated first, so a missing or unreadable file leaves every table unchanged.
    """
    spark = warehouse.spark
    source_paths = get_entity_paths(source_dir, file_names)
    source_dfs = read_sources(
        spark, {source: source_paths[source] for source in sources}
    )
    raw_layer = warehouse.raw()
    validate_no_path_overlap(spark, [raw_layer.folder], source_paths.values())

    def write_raw_table(source: Source) -> DataFrame:
        return raw_layer.store(
            raw_table_name(source),
            source_dfs[source].toDF(*_raw_table_schema(source).names),
        )

    return dict(zip(sources, run_concurrently(spark, write_raw_table, sources)))


def register_raw_tables(warehouse: Warehouse) -> dict[Source, str]:
    """Return the qualified raw table names, registering any tables missing from the catalog."""
    raw_layer = warehouse.raw()
    for source in ENTITIES:
        raw_layer.open(raw_table_name(source), _raw_table_schema(source))
    return {source: raw_layer.qualify(raw_table_name(source)) for source in ENTITIES}


def read_raw_source(
    warehouse: Warehouse, source_dir: str | None, source: Source
) -> DataFrame:
    """Read a source from its files in `source_dir`, or from the raw layer if that is None."""
    if source_dir is not None:
        return source.read(warehouse.spark, source_dir)
    raw_layer = warehouse.raw()
    table_name = raw_table_name(source)
    table_schema = _raw_table_schema(source)
    raw_layer.open(table_name, table_schema)
    return source.read_file(
        warehouse.spark, raw_layer.table(table_name, table_schema).folder
    )


def register_external_sources(
    warehouse: Warehouse, environment: str, source_dir: str
) -> dict[Source, str]:
    """Register source files, such as a dev sample, as external tables and return the table names."""
    spark = warehouse.spark
    source_paths = get_entity_paths(source_dir)
    for source, path in source_paths.items():
        if not all(
            map(source.is_native, source.layouts(spark, list_source_files(spark, path)))
        ):
            raise SourceError(
                f"The timestamps of {path} have to be loaded before a build"
            )
    schema = warehouse.layer(environment, SOURCES)
    return {
        s: schema.attach(raw_table_name(s), path, s.schema)
        for s, path in source_paths.items()
    }


def _summarise_load(table_name: str, df: DataFrame) -> DataFrame:
    non_null_cells = reduce(add, map(F.count, df.columns))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("rows_loaded"),
        F.lit(",".join(df.columns)).alias("column_names"),
        (F.count("*") * len(df.columns) - non_null_cells).alias("null_cells"),
    )


def load_raw_tables(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    file_names: str = FILE_NAME_TEMPLATE,
) -> DataFrame:
    """Load the five source files into the raw layer, and return a summary of each stored table.

    Set `file_names` to '{entity}' to load the output of `export_entity_files`.
    """
    tables = load(Warehouse.at(spark, target), source_dir, file_names)
    return union_by_name(
        _summarise_load(raw_table_name(source), df) for source, df in tables.items()
    )
