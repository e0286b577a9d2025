"""Source freshness: check that new customers, orders and payments are still arriving."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, seconds_between
from tillhouse.operators.frames import union_by_name
from tillhouse.shop import CHECK_TIME
from tillhouse.sources.declared import EVENT_TIME_COLUMNS, Source

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def check_freshness(
    tables: Mapping[Source, DataFrame], check_time: datetime
) -> DataFrame:
    """Classify the age of each source's latest row at `check_time` as 'pass', 'warn' or 'error'.

    An age equal to a threshold does not breach it. A source with no timestamps is an error.
    """
    latest_df = union_by_name(
        tables[source].agg(
            F.lit(source.entity).alias("source"), F.max(time_column).alias("newest_at")
        )
        for source, time_column in EVENT_TIME_COLUMNS.items()
    )
    age_hours = (
        seconds_between("newest_at", timestamp_literal(check_time)).cast("double")
        / 3600
    )
    status = F.when(age_hours <= WARN_AFTER_HOURS, "pass").when(
        age_hours <= ERROR_AFTER_HOURS, "warn"
    )
    return latest_df.withColumns(
        {"age_hours": age_hours, "status": status.otherwise("error")}
    )


def source_freshness(
    spark: SparkSession, source_dir: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Report the freshness of each source: a warning after 24 hours, an error after 48."""
    return check_freshness(
        {s: s.read(spark, source_dir) for s in EVENT_TIME_COLUMNS}, check_time
    )
