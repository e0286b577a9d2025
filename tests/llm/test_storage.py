"""Test that intermediate tables use shared storage, are cleaned up, and survive executor loss."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from tests.compare import collect_records
from tests.llm.corpus import create_docs_with_ids
from tillhouse.llm.repeats import remove_repeated_substrings
from tillhouse.llm.storage import materialize_table, workspace
from tillhouse.session import get_shared_folder


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as store:
        temp_df = store(spark.range(3).repartition(1))
        materialized_df = materialize_table(temp_df)
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, materialized_df)
        ]
    assert [file.exists() for file in files] == [False, True]
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path) for file in files
    )


def test_result_survives_executor_loss(spread_out):
    result = remove_repeated_substrings(
        create_docs_with_ids(spread_out, ["abcdef", "xbcdex"]), window=4
    )
    before = collect_records(result, "doc_id")
    spark_env = spread_out.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_records(result, "doc_id") == before
    assert [row["kept_bytes"] for row in before] == [b"abcdef", b"xx"]
