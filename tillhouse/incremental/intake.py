"""Track the source files ingested into a table so that later runs read only new ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.files import DataFile, Location
from tillhouse.models.staging import StagingModel
from tillhouse.operators.frames import records_to_df
from tillhouse.sinks.table import Table
from tillhouse.sources.declared import SourceError

_FILE_LOG_SCHEMA = "path string, size bigint, modified bigint"


@dataclass(frozen=True)
class IngestionLog:
    """A log of the files ingested from `source_dir` into `table`, stored under the table's path."""

    spark: SparkSession
    source_dir: str
    table: Table

    @contextmanager
    def new_rows(self, model: StagingModel) -> Iterator[DataFrame | None]:
        """Yield the staged rows from new or modified files, or None if there are no such files.

        Files are logged only when the block succeeds, so they are reprocessed after a failure.
        Until the table exists, all files are treated as new and the source must exist.
        """
        source = model.source
        is_initial_load = not self.table.exists()
        location = Location(self.spark, source.path(self.source_dir))
        if is_initial_load and not location.exists():
            raise SourceError(
                f"Missing from the sources: {source.path(self.source_dir)}"
            )
        source_files = location.data_files() if location.exists() else []
        file_log = Table(
            self.spark,
            f"{self.table.path}/{source.name}",
            StructType.fromDDL(_FILE_LOG_SCHEMA),
        )
        ingested_files = (
            set()
            if is_initial_load
            else {DataFile(*row) for row in file_log.read().collect()}
        )
        new_paths = [file.path for file in source_files if file not in ingested_files]
        staged_rows = model.stage(
            source.read_layouts(self.spark, source.layouts(self.spark, new_paths))
        )
        yield staged_rows if new_paths or is_initial_load else None
        if new_paths:
            file_log.overwrite(
                records_to_df(
                    self.spark, [file._asdict() for file in source_files]
                ).coalesce(1)
            )
