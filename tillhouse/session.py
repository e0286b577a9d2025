"""Helpers for Spark sessions and the shared directory that holds intermediate job data."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These do not affect results; they let Spark split skewed partitions and clean up checkpoints.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Stacks of values overridden by active `with_setting` blocks, with the original value first.
_overridden_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=options).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting. Thread-safe if all threads set the same value."""
    with _settings_lock:
        _overridden_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _overridden_settings[spark, name].pop())
            if not _overridden_settings[spark, name]:
                del _overridden_settings[spark, name]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_name() -> str:
    """Generate a unique run name that is valid as both a directory name and a schema prefix."""
    return f"trial_{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique output path in the shared directory for a job with no explicit target."""
    return f"{get_shared_folder(spark)}/{new_run_name()}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for application-scoped temporary data."""
    return Location(spark, get_shared_folder(spark)).new_scratch_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table, for joins or column-pruned reads.

    A checkpoint keeps the size estimate of the original plan. A Parquet table exposes its actual
    size, so Spark can broadcast a small one before shuffling the other side of a join.
    """
    spark = rows.sparkSession
    return write_and_read(
        rows, f"{new_scratch_folder(spark)}/rows", get_parquet_codec(spark)
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset: Snappy compresses long IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and read the result back."""
    rows.write.mode("overwrite").parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
