"""Helpers for publishing tables and views to the Spark catalog for dashboards and analysts."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.files import Location
from tillhouse.functions.text import quoted_sql
from tillhouse.session import with_setting

_MANAGE_PARTITIONS_SETTING = "spark.sql.hive.manageFilesourcePartitions"


@dataclass(frozen=True)
class Comments:
    """Catalog comments for a table or view and for its columns, keyed by column name."""

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {quoted_sql(text)}" if text else ""


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build an absolute LOCATION clause, since the catalog resolves relative paths differently."""
    return f"LOCATION {quoted_sql(str(Location(spark, path)))}"


def _is_same_location(spark: SparkSession, uri: str, path: str) -> bool:
    """Return whether a URL-encoded catalog location refers to `path`."""
    return str(Location(spark, unquote(uri))) == str(Location(spark, path))


def has_schema_location_conflict(spark: SparkSession, name: str, folder: str) -> bool:
    """Return whether schema `name` already exists at a location other than `folder`."""
    if not spark.catalog.databaseExists(name):
        return False
    return not _is_same_location(
        spark, spark.catalog.getDatabase(name).locationUri, folder
    )


def create_schema(spark: SparkSession, name: str, folder: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} {_location_clause(spark, folder)}")


def publish_view(
    spark: SparkSession, name: str, query: str, comments: Comments
) -> None:
    """Create or replace view `name`. An unchanged view is skipped so that it stays readable."""
    entry = _describe_table(spark, name)
    if entry.get("view_text") == query.strip() and _has_comments(entry, comments):
        return
    if entry.get("type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    column_names = spark.sql(query).columns
    column_defs = ", ".join(
        f"`{column}` {_comment_clause(comments.columns.get(column))}"
        for column in column_names
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({column_defs}) {_comment_clause(comments.table)} AS {query}"
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog entry, or an empty dict if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    (entry_json,) = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()
    return json.loads(entry_json)


def _has_comments(entry: dict, comments: Comments) -> bool:
    """Return whether a catalog entry has all the given comments, ignoring any extra ones."""
    expected = [(entry, comments.table)]
    expected += [
        (column, comments.columns.get(column["name"])) for column in entry["columns"]
    ]
    return all(text in (None, metadata.get("comment")) for metadata, text in expected)


def is_published(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether table `name` is registered in the catalog with location `path`."""
    location = _describe_table(spark, name).get("location")
    return location is not None and _is_same_location(spark, location, path)


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    comments: Comments,
) -> None:
    """Point the external table `name` at Parquet data, atomically unless its definition changes.

    Partitions are discovered from the directory, not tracked in the catalog, so they all follow the
    location. A managed table is never replaced, because dropping it would delete its files.
    """
    entry = _describe_table(spark, name)
    if entry.get("type") == "MANAGED":
        raise ValueError(f"{name} is a managed table that this warehouse did not make")
    dtypes = {column.name: column.dataType.simpleString() for column in schema}
    partitions_match = entry.get("partition_columns", []) == list(partition_by)
    schema_matches = (
        entry and partitions_match and dict(spark.table(name).dtypes) == dtypes
    )
    if schema_matches and _has_comments(entry, comments):
        spark.sql(f"ALTER TABLE {name} SET {_location_clause(spark, path)}")
        return

    column_defs = (
        f"`{c}` {dtype} {_comment_clause(comments.columns.get(c))}"
        for c, dtype in dtypes.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    if entry:
        # Dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {name}")
    with with_setting(spark, _MANAGE_PARTITIONS_SETTING, "false"):
        spark.sql(
            f"CREATE TABLE {name} ({', '.join(column_defs)}) USING parquet {partition_clause} "
            f"{_comment_clause(comments.table)} {_location_clause(spark, path)}"
        )
