"""File utilities for jobs, supporting any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A snapshot of file metadata. A file rewritten at the same path compares as different."""

    path: str
    size: int
    modified: int


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._files.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def data_files(self) -> list[DataFile]:
        """Recursively list files at this path, skipping hidden and empty ones as Spark does."""

        def walk(path: object) -> Iterator[DataFile]:
            for status in self._files.listStatus(path):
                entry_path = status.getPath()
                if entry_path.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    yield from walk(entry_path)
                elif size := status.getLen():
                    yield DataFile(
                        entry_path.toString(), size, status.getModificationTime()
                    )

        return sorted(walk(self._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_bytes(self, count: int) -> bytes:
        """Return the last `count` bytes of this file, or the whole file if it is shorter."""
        size = self._files.getFileStatus(self._path).getLen()
        with closing(self._files.open(self._path)) as stream:
            stream.seek(max(size - count, 0))
            return bytes(stream.readAllBytes())

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def new_scratch_folder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        scratch_dir = self._path.suffix(f"/scratch_{uuid.uuid4().hex}")
        self._files.mkdirs(scratch_dir)
        self._files.deleteOnExit(scratch_dir)
        return scratch_dir.toString()

    @contextmanager
    def passing_folder(self) -> Iterator[str]:
        """Yield a uniquely named temporary subdirectory that is deleted when the context exits."""
        scratch_dir = self._path.suffix(f"/scratch_{uuid.uuid4().hex}")
        self._files.mkdirs(scratch_dir)
        try:
            yield scratch_dir.toString()
        finally:
            self._files.delete(scratch_dir, True)

    def holds_only_spark_output(self) -> bool:
        """Return whether this directory contains only Spark output files."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return all(name.startswith(("part-", "_")) for name in names)

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted((f"{self}/", f"{other}/"), key=len)
        return longer.startswith(shorter)


def validate_no_path_overlap(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise `ValueError` if any path in `outputs` overlaps a path in `inputs`."""
    sources = [Location(spark, path) for path in inputs]
    for output in outputs:
        target = Location(spark, output)
        if conflict := next((path for path in sources if path.overlaps(target)), None):
            raise ValueError(
                f"Cannot write to {target}: it overlaps the input {conflict}"
            )


def validate_safe_to_overwrite(spark: SparkSession, outputs: Iterable[str]) -> None:
    """Raise `ValueError` if any path in `outputs` contains files that Spark did not write."""
    for output in outputs:
        target = Location(spark, output)
        if target.exists() and not target.holds_only_spark_output():
            raise ValueError(
                f"Cannot replace {target}: it holds files that Spark did not write"
            )
