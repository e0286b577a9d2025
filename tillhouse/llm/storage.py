"""Materialization and cleanup of intermediate tables in the shared folder.

A corpus operator makes several passes, each of which may shuffle roughly the size of the corpus. By
default, Spark keeps all those shuffle files until its next garbage collection. Here each pass is
written to a table, which survives executor loss, and its shuffle files are deleted immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Location
from tillhouse.session import new_scratch_folder, get_shared_folder, with_setting

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    with with_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table that is kept until the application ends."""
    return _write(df, f"{new_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_table` whose tables are deleted when the context exits."""
    table_ids = count()
    with Location(spark, get_shared_folder(spark)).passing_folder() as folder:
        yield lambda df: _write(df, f"{folder}/{next(table_ids)}")
