"""Read the physical schema of each source file from its Parquet footer.

Spark infers a directory's schema from one file and reads columns missing from other files as nulls.
Files are therefore grouped by schema first, so each group can be validated and read separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tillhouse.files import Location

# Maximum concurrent footer reads on the driver. Longer file lists are read on the executors,
# provided Arrow can access the file system there without separate credentials.
_MAX_FOOTER_READ_THREADS = 64
_ARROW_SUPPORTED_SCHEMES = ("file:", "hdfs:")

# A Parquet file ends with a four-byte footer length followed by these magic bytes.
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share a physical schema. Column names are lowercased."""

    columns: dict[str, pa.DataType]
    files: list[str]


def is_text(kind: pa.DataType) -> bool:
    return kind in (pa.string(), pa.large_string(), pa.string_view())


def is_nanoseconds(kind: pa.DataType) -> bool:
    return pa.types.is_timestamp(kind) and kind.unit == "ns"


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> list[SchemaGroup]:
    """Group files by schema, and configure Spark to read any nanosecond timestamps as longs."""
    if len(files) > _MAX_FOOTER_READ_THREADS and files[0].startswith(
        _ARROW_SUPPORTED_SCHEMES
    ):
        schemas = _read_schemas_on_executors(spark, files)
    else:
        schemas = _read_schemas_in_threads(spark, files)
    files_by_schema = defaultdict(list)
    for file, schema in schemas:
        files_by_schema[
            tuple(
                (field.name.lower(), _unwrap_dictionary_type(field.type))
                for field in schema
            )
        ].append(file)
    if any(
        is_nanoseconds(dtype) for columns in files_by_schema for _, dtype in columns
    ):
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return [
        SchemaGroup(dict(columns), paths) for columns, paths in files_by_schema.items()
    ]


def _unwrap_dictionary_type(kind: pa.DataType) -> pa.DataType:
    return kind.value_type if pa.types.is_dictionary(kind) else kind


def _read_schemas_in_threads(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, pa.Schema]]:
    def read_schema(file: str) -> pa.Schema:
        location = Location(spark, file)
        footer_length = int.from_bytes(
            location.last_bytes(_TRAILER_BYTES)[:4], "little"
        )
        footer = pa.BufferReader(
            _MAGIC + location.last_bytes(footer_length + _TRAILER_BYTES)
        )
        return pq.ParquetFile(footer, coerce_int96_timestamp_unit="us").schema_arrow

    with ThreadPoolExecutor(_MAX_FOOTER_READ_THREADS) as pool:
        return list(zip(files, pool.map(read_schema, files)))


def _read_schemas_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, pa.Schema]]:
    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = (quote(file, safe=":/") for file in batch["file"].to_pylist())
            parquet_files = (
                pq.ParquetFile(uri, coerce_int96_timestamp_unit="us") for uri in uris
            )
            schemas = [
                pf.schema_arrow.remove_metadata().serialize().to_pybytes()
                for pf in parquet_files
            ]
            yield batch.append_column("schema", pa.array(schemas, pa.binary()))

    files_df = spark.createDataFrame(pa.table({"file": files}))
    repartitioned_df = files_df.repartition(len(files) // _MAX_FOOTER_READ_THREADS)
    # Collects one row per file, comparable to the file listing Spark builds to plan a scan.
    rows = repartitioned_df.mapInArrow(
        read_schemas, "file string, schema binary"
    ).collect()
    return [(file, pa.ipc.read_schema(pa.py_buffer(schema))) for file, schema in rows]
