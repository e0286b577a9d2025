"""Deduplicate a stream across micro-batches, no matter how late the duplicates arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.files import Location
from tillhouse.functions.dates import day_of, year_month_key
from tillhouse.operators.frames import empty, union_by_name
from tillhouse.operators.joins import lookup, bloom_semi_join
from tillhouse.session import write_and_read

BATCH_COLUMN = "batch"
_MONTH_COLUMN = "year_month"

# Number of per-batch directories that accumulate before compaction into monthly partitions.
COMPACTION_THRESHOLD = 8

# Marker file prefix. All batches before the ID that follows it are fully compacted.
_MARKER = "_before_"


@dataclass(frozen=True)
class DeduplicatedTable:
    """A Parquet table of a stream's deduplicated rows, partitioned by the month of `time`.

    A duplicate has the same event time as its original, so a batch is compared only with the
    partitions it touches. The cost scales with recent data rather than the full history.

    Each recent batch has its own directory so that a replay can overwrite it. The directories are
    reused round-robin, which keeps their number bounded however long the stream runs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    time: str

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch against earlier batches, then store and return the new rows.

        Batch IDs must be sequential from 0. Replaying the latest batch overwrites its output.
        """
        if batch_id >= self._first_recent() + COMPACTION_THRESHOLD:
            self._settle()
        df = df.distinct()
        if batch_id > 0:
            df = write_and_read(df, f"{self.path}_incoming")
            existing_df = self.around(df).filter(F.col(BATCH_COLUMN) < batch_id)
            # A direct anti join would shuffle the stored table, however small the batch.
            duplicate_keys = bloom_semi_join(
                existing_df.select(*self.key), df, self.key, nulls_match=True
            )
            df = lookup(df, duplicate_keys, self.key, "anti", nulls_match=True)
        batch_dir = f"recent/slot={batch_id % COMPACTION_THRESHOLD}"
        metadata_columns = {
            BATCH_COLUMN: F.lit(batch_id).cast("long"),
            _MONTH_COLUMN: year_month_key(day_of(self.time)),
        }
        writer = df.withColumns(metadata_columns).write.option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.parquet(f"{self.path}/{batch_dir}", "overwrite", _MONTH_COLUMN)
        return self._folder(batch_dir).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.names)

    def around(self, df: DataFrame, days: int = 0) -> DataFrame:
        """Read the monthly partitions within `days` of any row in `df`, with the `batch` column."""
        event_date = day_of(self.time)
        month_keys = F.array(
            *(year_month_key(F.date_add(event_date, n)) for n in range(-days, days + 1))
        )
        # Collects only one value per calendar month, regardless of the row count.
        months = [
            month for (month,) in df.select(F.explode(month_keys)).distinct().collect()
        ]
        return (
            self._stored().filter(F.col(_MONTH_COLUMN).isin(months)).drop(_MONTH_COLUMN)
        )

    def _settle(self) -> None:
        """Compact the recent batches, skipping rows already written by an interrupted attempt."""
        first_batch_id = self._first_recent()
        is_pending = F.col(BATCH_COLUMN) >= first_batch_id
        recent_df = self._folder("recent").filter(is_pending)
        compacted_df = self._folder("settled").filter(is_pending)
        missing_df = lookup(recent_df, compacted_df, self.key, "anti", nulls_match=True)
        missing_df.hint("rebalance", _MONTH_COLUMN).write.parquet(
            f"{self.path}/settled", "append", _MONTH_COLUMN
        )
        Location(
            self.spark, f"{self.path}/{_MARKER}{first_batch_id + COMPACTION_THRESHOLD}"
        ).touch()

    def _first_recent(self) -> int:
        markers = Location(self.spark, f"{self.path}/{_MARKER}*").matches()
        return max(
            (int(marker.rpartition(_MARKER)[2]) for marker in markers), default=0
        )

    def _stored(self) -> DataFrame:
        is_recent = F.col(BATCH_COLUMN) >= self._first_recent()
        compacted_df = self._folder("settled")
        recent_df = self._folder("recent")
        return union_by_name(
            [compacted_df.filter(~is_recent), recent_df.filter(is_recent)]
        )

    def _folder(self, name: str) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(BATCH_COLUMN, "long")
            .add(_MONTH_COLUMN, "integer")
        )
        if not Location(self.spark, f"{self.path}/{name}").exists():
            return empty(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{name}")
            .select(*schema.names)
        )
