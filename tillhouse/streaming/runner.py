"""Run streaming queries that write micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import year_month_key
from tillhouse.models.staging import StagingModel
from tillhouse.session import new_run_folder
from tillhouse.sinks.table import KeyedTable
from tillhouse.streaming.ledger import DeduplicatedTable

# Maximum input size per micro-batch, which also bounds the work lost to an interruption.
BATCH_BYTES = 1024**4

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and the directory for its tables and checkpoint.

    If `poll_seconds` is set, the job polls for new input at that interval until stopped.
    Otherwise, it processes the input available at startup and exits.
    """

    spark: SparkSession
    folder: str
    poll_seconds: int | None = None
    _checks: list[Callable[[], None]] = field(default_factory=list)

    @classmethod
    def named(
        cls,
        name: str,
        spark: SparkSession,
        target: str | None,
        poll_seconds: int | None,
    ) -> StreamJob:
        return cls(spark, f"{target or new_run_folder(spark)}/{name}", poll_seconds)

    def arrivals(
        self, model: StagingModel, source_dir: str, batch_bytes: int
    ) -> DataFrame:
        """Read a source as a staged stream, and register validation for files that arrive later."""
        self._checks.append(model.source.watch(self.spark, source_dir))
        return model.stream(self.spark, source_dir, batch_bytes)

    def ledger(
        self, schema: StructType, key_columns: Sequence[str], time_column: str
    ) -> DeduplicatedTable:
        return DeduplicatedTable(
            self.spark, f"{self.folder}/ledger", schema, tuple(key_columns), time_column
        )

    def table(
        self, schema: StructType, key_columns: Sequence[str], day: str | None = None
    ) -> KeyedTable:
        """Return the output table. Pass a date key as `day` to enable monthly partition pruning."""
        partition_expr = None if day is None else year_month_key(day)
        return KeyedTable(
            self.spark, f"{self.folder}/table", schema, key_columns, partition_expr
        )

    def run(self, stream: DataFrame, step: BatchHandler) -> None:
        """Call `step` with each micro-batch and its ID. A restart may replay the last batch."""

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for check in self._checks:
                check()
            step(batch_df, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.foreachBatch(validate_and_process).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self, table: KeyedTable, stream: DataFrame, step: BatchHandler
    ) -> DataFrame:
        """Run `step` to commit one version of `table` per micro-batch, and return the full table.

        Table versions match batch IDs, so a replayed batch is skipped if already committed.
        """

        def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
            version = table.version
            if version == batch_id - 1:
                step(batch_df, batch_id)
            elif version != batch_id:
                raise RuntimeError(
                    f"Batch {batch_id} cannot follow version {version} of the table in "
                    f"{self.folder}; the table and the checkpoint are not of the same stream"
                )

        self.run(stream, process_if_uncommitted)
        return table.read()
