"""String parsing and normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date (year 1 or later) and an optional time with up to six fractional digits and no time zone.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)

# Placeholder values that loaders write for a missing timestamp.
_MISSING_TIMESTAMPS = ("", "NaT")


def quoted_sql(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def lower_sql(text: str) -> str:
    """Return SQL that lowercases `text` by Unicode rules; plain `lower` uses the JVM locale."""
    return f"CAST(lower({text} COLLATE UNICODE) AS STRING)"


def match_key(column: str) -> Column:
    """Trim and lowercase a string column for matching. Blank values become null."""
    return F.expr(lower_sql(f"nullif(trim({column}), '')"))


def parse_timestamp(column: str) -> Column:
    """Parse a string as `timestamp_ntz`, returning null unless it is valid and in full ISO format.

    A plain cast would also accept '2024-05', '2024-5-1' or a time zone, and guess the value.
    """
    trimmed = F.trim(column)
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def is_missing_timestamp(column: str) -> Column:
    return F.col(column).isNull() | F.trim(column).isin(*_MISSING_TIMESTAMPS)
