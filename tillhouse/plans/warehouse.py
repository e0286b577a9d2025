"""Layout of the warehouse layers, on disk and in the Spark catalog.

The raw layer is shared. Every other layer exists once per environment, so that a broken model in
DEV cannot affect the dashboards that read PROD:

    RAW                                      <root>/RAW
    DEV_STAGING, DEV_INTERMEDIATE            views
    DEV_MARTS, DEV_AUDIT                     <root>/DEV/MARTS, <root>/DEV/AUDIT
"""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.files import Location
from tillhouse.models import descriptions
from tillhouse.session import get_shared_folder, new_run_name
from tillhouse.sinks import catalog
from tillhouse.sinks.table import Table

RAW = "RAW"
SOURCES = "SOURCES"
CLEAN = "CLEAN"
QUARANTINE = "QUARANTINE"
STAGING = "STAGING"
INTERMEDIATE = "INTERMEDIATE"
MARTS = "MARTS"
AUDIT = "AUDIT"

DEV = "DEV"
PROD = "PROD"

log = logging.getLogger(__name__)


class MissingTableError(RuntimeError):
    """Raised when a job needs a table that has not been loaded or built."""


def _get_model_comments(name: str) -> catalog.Comments:
    if name not in descriptions.MODEL_DESCRIPTIONS:
        return catalog.Comments()
    return catalog.Comments(
        descriptions.MODEL_DESCRIPTIONS[name], descriptions.COLUMN_DESCRIPTIONS
    )


@dataclass(frozen=True)
class Schema:
    """A catalog schema and the folder that stores its tables. Both are created on demand."""

    spark: SparkSession
    name: str
    folder: str

    def qualify(self, name: str) -> str:
        return f"{self.name}.{name}"

    def table(
        self, name: str, table_schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", table_schema, partition_by)

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite table `name` and read it back. Readers see the old data until it is published.

        Pass `regroup=False` to skip the rebalance if `df` comes from an identically partitioned table.
        """
        table = self.table(name, df.schema, partition_by)
        if table.exists():
            # If a run stopped before publishing, readers still use the copy about to be overwritten.
            self._publish(name, table)
        if partition_by and regroup:
            # Rebalance, or every task writes a file to every partition. Large partitions are split.
            df = df.hint("rebalance", *partition_by)
        table.overwrite(df)
        self.attach(name, table.folder, table.schema, partition_by)
        return table.read()

    def open(
        self, name: str, table_schema: StructType, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table written by an earlier run, registering it in the catalog if needed."""
        table = self.table(name, table_schema, partition_by)
        if not table.exists():
            raise MissingTableError(f"{self.folder} has no table {name} yet")
        self._publish(name, table)
        return table.read()

    def attach(
        self,
        name: str,
        path: str,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Register existing Parquet data in the catalog and return the qualified table name."""
        catalog.create_schema(self.spark, self.name, self.folder)
        qualified_name = self.qualify(name)
        catalog.publish_table(
            self.spark,
            qualified_name,
            path,
            table_schema,
            partition_by,
            _get_model_comments(name),
        )
        return qualified_name

    def define(self, name: str, query: str) -> DataFrame:
        """Create or replace the view `name` and return it as a DataFrame."""
        catalog.create_schema(self.spark, self.name, self.folder)
        catalog.publish_view(
            self.spark, self.qualify(name), query, _get_model_comments(name)
        )
        return self.spark.table(self.qualify(name))

    def _publish(self, name: str, table: Table) -> None:
        if not catalog.is_published(self.spark, self.qualify(name), table.folder):
            self.attach(name, table.folder, table.schema, table.partition_by)


@dataclass(frozen=True)
class Warehouse:
    """A root folder of tables. `prefix` namespaces its schemas within a shared catalog."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """Return the warehouse at `target`, or if None, a new scratch one in the shared folder."""
        if target is not None:
            return cls(spark, target)
        run_name = new_run_name()
        return cls(
            spark, f"{get_shared_folder(spark)}/{run_name}", prefix=f"{run_name}_"
        )

    def raw(self) -> Schema:
        return self._schema(RAW)

    def layer(self, environment: str, layer: str) -> Schema:
        return self._schema(environment_name(environment), layer)

    def _schema(self, *parts: str) -> Schema:
        name = (self.prefix + "_".join(parts)).upper()
        folder = str(Location(self.spark, "/".join([self.root, *parts])))
        if catalog.has_schema_location_conflict(self.spark, name, folder):
            # Reusing the name would redirect another warehouse's readers to these tables.
            conflicting_name = name
            name = f"{name}_{zlib.crc32(folder.encode()):08X}"
            log.warning(
                "The schema %s belongs to another warehouse; using %s",
                conflicting_name,
                name,
            )
        return Schema(self.spark, name, folder)


def environment_name(environment: str) -> str:
    """Validate and normalize an environment name for use in schema and folder names."""
    name = environment.upper()
    if name == RAW or not re.fullmatch(r"[A-Z][A-Z0-9_]*", name):
        raise ValueError(
            f"{environment!r} cannot name an environment, as {DEV} or {PROD} can"
        )
    return name
