"""Source definitions and their declared schemas.

A source is a Parquet file or directory named `<name>.parquet` in the source directory. Its first
column is its ID. Extracts are sometimes delivered twice, so a source may contain duplicates; rows
with the same ID are always identical. All other columns are nullable.

Every file is validated before it is read, so no job writes results from an incomplete extract.
Timestamps may be stored natively, in nanoseconds or as strings, and are truncated to microsecond
precision.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.files import Location
from tillhouse.functions.dates import from_nanoseconds
from tillhouse.functions.text import is_missing_timestamp, parse_timestamp
from tillhouse.operators.frames import empty, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.layouts import (
    SchemaGroup,
    is_nanoseconds,
    is_text,
    group_files_by_schema,
)

# Default file name template for the five entities. A load can override it.
FILE_NAME_TEMPLATE = "raw_{entity}.parquet"

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()


class SourceError(RuntimeError):
    """Raised when a source is missing, lacks declared columns, or has unparseable values."""


@dataclass(frozen=True, eq=False)
class Source:
    name: str
    columns: dict[str, DataType]

    @property
    def entity(self) -> str:
        return self.name.removeprefix("raw_")

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def path(self, source_dir: str) -> str:
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return self.read_file(spark, self.path(source_dir))

    def read_file(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory with the declared schema. Raises `SourceError` if invalid."""
        groups = self.layouts(spark, list_source_files(spark, path))
        if all(map(self.is_native, groups)):
            return spark.read.schema(self.schema).parquet(path)
        return self.read_layouts(spark, groups)

    def layouts(self, spark: SparkSession, files: Sequence[str]) -> list[SchemaGroup]:
        """Group `files` by schema. Raises `SourceError` if any lacks a declared column."""
        groups = group_files_by_schema(spark, files)
        missing_columns = [
            f"column {name} of {group.files[0]}"
            for group in groups
            for name in self.columns
            if name not in group.columns
        ]
        if missing_columns:
            raise SourceError(f"Missing from the sources: {', '.join(missing_columns)}")
        return groups

    def is_native(self, group: SchemaGroup) -> bool:
        """Return whether Spark can read the files with the declared schema without conversion."""
        return not self._times(group, is_text) and not self._times(
            group, is_nanoseconds
        )

    def read_layouts(
        self, spark: SparkSession, groups: Sequence[SchemaGroup]
    ) -> DataFrame:
        """Read and union the schema groups. Raises `SourceError` on a malformed timestamp."""

        def read_group(group: SchemaGroup) -> DataFrame:
            raw_df = spark.read.schema(self._as_stored(group)).parquet(*group.files)
            for name in self._times(group, is_text):
                if bad_row := raw_df.filter(_is_malformed_timestamp(name)).first():
                    raise SourceError(
                        f"Unreadable {name} in {self.name} {bad_row[0]}: {bad_row[name]!r}"
                    )
            return self._as_declared(raw_df, group)

        return union_by_name([empty(spark, self.schema), *map(read_group, groups)])

    def stream(
        self, spark: SparkSession, source_dir: str, batch_bytes: int
    ) -> DataFrame:
        """Stream the source in micro-batches of up to `batch_bytes` (but at least one file).

        Files present at startup are validated. All files must use the same timestamp encodings.
        """
        groups = self.layouts(
            spark, list_source_files(spark, self.path(source_dir))
        ) or [SchemaGroup({}, [])]
        schema = self._as_stored(groups[0])
        if any(self._as_stored(group) != schema for group in groups):
            raise SourceError(
                f"The files of {self.path(source_dir)} differ in their timestamps"
            )
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark skips files that are a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        # File streams require a directory or a glob; a glob also supports single-file sources.
        raw_stream = reader.parquet(f"{source_dir}/{{{self.name}.parquet}}")
        return self._as_declared(raw_stream, groups[0])

    def watch(self, spark: SparkSession, source_dir: str) -> Callable[[], None]:
        """Return a callback that validates the columns of files added since it last ran."""
        seen_files = set(list_source_files(spark, self.path(source_dir)))

        def validate_new_files() -> None:
            new_files = [
                file
                for file in list_source_files(spark, self.path(source_dir))
                if file not in seen_files
            ]
            self.layouts(spark, new_files)
            seen_files.update(new_files)

        return validate_new_files

    def _times(
        self, group: SchemaGroup, type_predicate: Callable[..., bool]
    ) -> list[str]:
        timestamp_columns = (
            name for name in group.columns if self.columns.get(name) == TIMESTAMP
        )
        return [
            name for name in timestamp_columns if type_predicate(group.columns[name])
        ]

    def _as_stored(self, group: SchemaGroup) -> StructType:
        string_overrides = dict.fromkeys(self._times(group, is_text), TEXT)
        long_overrides = dict.fromkeys(self._times(group, is_nanoseconds), LONG)
        return Source(
            self.name, self.columns | string_overrides | long_overrides
        ).schema

    def _as_declared(self, raw_df: DataFrame, group: SchemaGroup) -> DataFrame:
        def parse_or_raise(name: str) -> Column:
            parse_error = F.raise_error(
                F.concat(F.lit(f"Unreadable {name} in {self.name}: "), name)
            )
            return F.when(_is_malformed_timestamp(name), parse_error).otherwise(
                parse_timestamp(name)
            )

        conversions = {
            name: parse_or_raise(name) for name in self._times(group, is_text)
        }
        conversions |= {
            name: from_nanoseconds(name) for name in self._times(group, is_nanoseconds)
        }
        return raw_df.withColumns(conversions)


def _is_malformed_timestamp(column: str) -> Column:
    return ~is_missing_timestamp(column) & parse_timestamp(column).isNull()


def list_source_files(spark: SparkSession, path: str) -> list[str]:
    """List the Parquet files at `path`. Raises `SourceError` if the path does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise SourceError(f"Missing from the sources: {path}")
    return [file.path for file in location.data_files()]


CUSTOMERS = Source(
    "raw_customers",
    {
        "customer_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "country": TEXT,
        "currency": TEXT,
        "city": TEXT,
        "registered_at": TIMESTAMP,
        "is_active": BOOLEAN,
    },
)
PRODUCTS = Source(
    "raw_products",
    {
        "product_id": TEXT,
        "name": TEXT,
        "category": TEXT,
        "base_price_usd": MONEY,
        "is_active": BOOLEAN,
    },
)
ORDERS = Source(
    "raw_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "country": TEXT,
        "currency": TEXT,
        "status": TEXT,
        "placed_at": TIMESTAMP,
        "delivered_at": TIMESTAMP,
    },
)
ORDER_LINES = Source(
    "raw_order_lines",
    {
        "order_line_id": TEXT,
        "order_id": TEXT,
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "quantity": LONG,
        "unit_price": MONEY,
        "line_total": MONEY,
    },
)
PAYMENTS = Source(
    "raw_payments",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "customer_id": TEXT,
        "amount": MONEY,
        "currency": TEXT,
        "payment_method": TEXT,
        "paid_at": TIMESTAMP,
        "status": TEXT,
    },
)
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES, PAYMENTS)

# The event-time column of each entity that has timestamps.
EVENT_TIME_COLUMNS = {
    CUSTOMERS: "registered_at",
    ORDERS: "placed_at",
    PAYMENTS: "paid_at",
}

# Full-row updates. The latest extracted_at wins, with ties broken by the highest update_id.
ORDER_UPDATES = Source(
    "order_updates", {"update_id": LONG, **ORDERS.columns, "extracted_at": TIMESTAMP}
)
CUSTOMER_UPDATES = Source(
    "customer_updates",
    {"update_id": LONG, **CUSTOMERS.columns, "extracted_at": TIMESTAMP},
)

# Order headers from loaders that write timestamps as strings.
LANDED_ORDERS = Source(
    "landed_orders", {**ORDERS.columns, "placed_at": TEXT, "delivered_at": TEXT}
)


def get_entity_paths(
    source_dir: str, file_name_template: str = FILE_NAME_TEMPLATE
) -> dict[Source, str]:
    """Return each entity's file path, replacing `{entity}` with its name, such as 'orders'."""
    if "{entity}" not in file_name_template:
        raise ValueError(
            f"The file names must contain {{entity}}, as {FILE_NAME_TEMPLATE} does"
        )
    return {
        s: f"{source_dir}/{file_name_template.format(entity=s.entity)}"
        for s in ENTITIES
    }


def read_sources(
    spark: SparkSession, paths: Mapping[Source, str]
) -> dict[Source, DataFrame]:
    """Read several sources concurrently. Raises a single `SourceError` listing all failures."""

    def try_read(source: Source) -> DataFrame | SourceError:
        try:
            return source.read_file(spark, paths[source])
        except SourceError as error:
            return error

    results = run_concurrently(spark, try_read, paths)
    if errors := [str(result) for result in results if isinstance(result, SourceError)]:
        raise SourceError("; ".join(errors))
    return dict(zip(paths, results))
