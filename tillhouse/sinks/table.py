"""Versioned Parquet tables with atomic commits.

A plain overwrite deletes the old files before the new ones exist, and a plain append duplicates
rows on retry. Instead, every write goes to a directory that is not yet visible to readers, and
is committed by creating an empty marker file named after the new version:

    <path>/blue/                         full snapshot as of version 7
    <path>/blue/_version_7
    <path>/blue/_changes/_version=8/     rows inserted or updated by version 8
    <path>/blue/_changes/_version=8/_version_8
    <path>/green/                        previous snapshot; overwritten by the next one

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.files import Location
from tillhouse.operators.frames import empty, union_by_name
from tillhouse.operators.joins import lookup, bloom_semi_join, sparse_lookup
from tillhouse.session import get_parquet_codec

NEVER_WRITTEN = -1

# Every FOLD_AFTER upserts, compact the changes into a new snapshot if they make up at least
# COMPACTION_RATIO of the table's bytes. This bounds write amplification to a constant factor.
FOLD_AFTER = 32
COMPACTION_RATIO = 0.1

# Reads list every upsert's directory, so force compaction at this count regardless of size.
MAX_UNFOLDED = 1024

_VERSION_MARKER_PREFIX = "_version_"
_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"
_PARTITION_COLUMN = "part"


class Table:
    """A versioned Parquet table that is fully overwritten on each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        self.partition_by = list(partition_by)
        self.path = str(Location(spark, path))
        self._copies = (f"{self.path}/blue", f"{self.path}/green")

    @property
    def folder(self) -> str:
        """The plain Parquet directory that holds the latest snapshot."""
        return max(self._copies, key=self._marked)

    @property
    def version(self) -> int:
        """The latest committed version, starting from 0."""
        return max(self._marked(self.folder), default=NEVER_WRITTEN)

    def exists(self) -> bool:
        return self.version != NEVER_WRITTEN

    def read(self) -> DataFrame:
        return self._read_copy(self.folder)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` may be derived from the table itself."""
        self._write_copy(df, self.version + 1)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _read_copy(self, folder: str) -> DataFrame:
        schema = self._stored_schema()
        if not self._marked(folder):
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)

    def _write_copy(self, df: DataFrame, version: int) -> None:
        (inactive_folder,) = set(self._copies) - {self.folder}
        writer = df.to(self._stored_schema()).write.option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.parquet(
            inactive_folder,
            "overwrite",
            self.partition_by,
            get_parquet_codec(self.spark),
        )
        self._mark(inactive_folder, version)

    def _marked(self, folder_glob: str) -> list[int]:
        markers = Location(
            self.spark, f"{folder_glob}/{_VERSION_MARKER_PREFIX}*"
        ).matches()
        return sorted(
            int(marker.rpartition(_VERSION_MARKER_PREFIX)[2]) for marker in markers
        )

    def _mark(self, folder: str, version: int) -> None:
        Location(self.spark, f"{folder}/{_VERSION_MARKER_PREFIX}{version}").touch()


class KeyedTable(Table):
    """A table that also supports merge-on-read upserts, which write only the incoming rows.

    An upsert replaces all existing rows with matching keys. Key matching is null-safe.

    `part` is a low-cardinality integer expression, such as the month in the key. The table is
    partitioned by it, and a read by keys scans only the partitions that those keys map to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        part: Column | None = None,
    ) -> None:
        super().__init__(
            spark, path, schema, [] if part is None else [_PARTITION_COLUMN]
        )
        self.key = list(key)
        self._part = part

    @property
    def version(self) -> int:
        folder = self.folder
        return max(
            self._marked(folder) + self._changed_versions(folder), default=NEVER_WRITTEN
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `keys`."""
        folder = self.folder
        filter_by_keys = self._restriction(keys)
        df = filter_by_keys(self._read_copy(folder))
        versions = self._changed_versions(folder)
        if not versions:
            return df.select(*self.schema.names)
        changes = filter_by_keys(self._with_part(self._read_changes(folder, versions)))
        # A struct key gets a separate shuffle from `filter_by_keys`, so skewed keys can be split.
        join_key = F.struct(*self.key).alias("_key")
        latest_versions = changes.groupBy(join_key).agg(
            F.max(_VERSION_COLUMN).alias("_newest")
        )
        join = sparse_lookup if keys is None else lookup
        df = join(
            union_by_name([df, changes]).select("*", join_key), latest_versions, "_key"
        )
        return self._present(
            df.filter(F.col(_VERSION_COLUMN).eqNullSafe(F.col("_newest")))
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest version, excluding tombstones."""
        folder = self.folder
        versions = self._changed_versions(folder)
        if not versions:
            return self._read_copy(folder).select(*self.schema.names)
        return self._present(self._read_changes(folder, versions[-1:]))

    def upsert(self, df: DataFrame, remove_if: Column | None = None) -> None:
        """Upsert `df` as the next version. Rows matching `remove_if` become tombstones."""
        df = df.withColumn(
            _TOMBSTONE_COLUMN, F.lit(False) if remove_if is None else remove_if
        )
        version = self.version
        if version == NEVER_WRITTEN:
            self.overwrite(self._present(df))
            return
        if self._is_worth_folding():
            self._write_copy(self.read(), version)
        change_folder = f"{self.folder}/_changes/{_VERSION_COLUMN}={version + 1}"
        writer = df.to(self._change_schema()).write
        writer.parquet(
            change_folder, "overwrite", compression=get_parquet_codec(self.spark)
        )
        self._mark(change_folder, version + 1)

    def _is_worth_folding(self) -> bool:
        folder = self.folder
        uncompacted_count = len(self._changed_versions(folder))
        if uncompacted_count >= MAX_UNFOLDED:
            return True
        if not uncompacted_count or uncompacted_count % FOLD_AFTER:
            return False
        changes_location = Location(self.spark, f"{folder}/_changes")
        table_location = Location(self.spark, folder)
        return changes_location.size() >= COMPACTION_RATIO * table_location.size()

    def _change_schema(self) -> StructType:
        return StructType(list(self.schema)).add(_TOMBSTONE_COLUMN, "boolean")

    def _changed_versions(self, folder: str) -> list[int]:
        return self._marked(f"{folder}/_changes/*")

    def _read_changes(self, folder: str, versions: Sequence[int]) -> DataFrame:
        schema = self._change_schema().add(_VERSION_COLUMN, "integer")
        reader = self.spark.read.schema(schema).option("basePath", f"{folder}/_changes")
        return reader.parquet(
            *(f"{folder}/_changes/{_VERSION_COLUMN}={version}" for version in versions)
        )

    def _stored_schema(self) -> StructType:
        partition_fields = (
            StructField(name, IntegerType()) for name in self.partition_by
        )
        return StructType([*self.schema, *partition_fields])

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict.fromkeys(self.partition_by, self._part))

    def _write_copy(self, df: DataFrame, version: int) -> None:
        super()._write_copy(self._with_part(df), version)

    def _restriction(self, keys: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        if keys is None:
            return lambda df: df
        partition_filter = F.lit(True)
        if self._part is not None:
            partition_values = [
                value for (value,) in keys.select(self._part).distinct().collect()
            ]
            partition_filter = F.col(_PARTITION_COLUMN).isin(partition_values)
        return lambda df: bloom_semi_join(
            df.filter(partition_filter), keys, self.key, nulls_match=True
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            *self.schema.names
        )
