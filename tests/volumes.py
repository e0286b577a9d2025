"""Helpers for measuring a job's shuffle volume from its executed plans."""

from __future__ import annotations

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame

from tests.test_plans import get_operator_metrics
from tillhouse import session


def capture_scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that captures each DataFrame subsequently written as a scratch table."""
    captured = []
    original_write = session.write_and_read

    def capture_and_write(df: DataFrame, *args: str) -> DataFrame:
        captured.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(session, "write_and_read", capture_and_write)
    return captured


def collect_shuffle_metrics(
    dfs: Iterable[DataFrame], metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute the DataFrames and return the value of `metric` for each shuffle."""
    values = []
    for df in dfs:
        df.collect()
        values += get_operator_metrics(df, "Exchange", metric)
    return values
