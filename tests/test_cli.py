"""Test that the CLI forwards options and reports job status to schedulers through exit codes."""

from __future__ import annotations

from datetime import date

import pytest

from tests.compare import collect_as_map
from tests.rows import at, clean_sources, customer, write_sources
from tillhouse.cli import CANNOT_RUN, CHECK_FAILED, SUCCEEDED, main
from tillhouse.jobs import JOBS
from tillhouse.sources import declared

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def clean_dir(tmp_path):
    new_customer = customer(registered_at=at("2024-03-01 12:00"))
    return write_sources(
        tmp_path / "clean", clean_sources() | {declared.CUSTOMERS: [new_customer]}
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_data_quality_failure_fails_run(clean_dir, awkward_dir):
    assert main(["dq_staging_report", "--source-dir", clean_dir]) == SUCCEEDED
    assert main(["dq_staging_report", "--source-dir", awkward_dir]) == CHECK_FAILED


def test_freshness_check_defaults_to_now_and_fails_only_on_error(clean_dir):
    args = ["source_freshness", "--source-dir", clean_dir]
    assert main(args) == CHECK_FAILED
    assert main([*args, "--check-time", "2024-03-03T22:00+10:00"]) == SUCCEEDED


def test_reports_invalid_input(awkward_dir, tmp_path, target, caplog):
    assert (
        main(["load_raw_tables", f"--source-dir={tmp_path}", f"--target={target}"])
        == CANNOT_RUN
    )
    assert "raw_orders.parquet" in caplog.text
    assert (
        main(["stg_landed_orders", "--source-dir", awkward_dir, "--strict"])
        == CANNOT_RUN
    )


def test_missing_source_dir_is_not_treated_as_invalid_or_empty_data(tmp_path):
    missing_dir_arg = f"--source-dir={tmp_path}/nowhere"
    assert main(["dq_staging_report", missing_dir_arg]) == CANNOT_RUN
    assert (
        main(["stream_load_orders", missing_dir_arg, f"--target={tmp_path}"])
        == CANNOT_RUN
    )


def test_job_that_writes_tables_requires_target(clean_dir, capsys):
    with pytest.raises(SystemExit):
        main(["nightly_refresh", "--source-dir", clean_dir])
    assert "required: --target" in capsys.readouterr().err


def test_writes_full_result_and_never_overwrites_output(spark, clean_dir, tmp_path):
    output = str(tmp_path / "demand")
    args = [
        "expected_demand",
        "--source-dir",
        clean_dir,
        "--output",
        output,
        "--show",
        "1",
    ]
    assert main([*args, "--period", "2024-02-29..2024-03-01"]) == SUCCEEDED
    assert main(args) == CANNOT_RUN
    written = collect_as_map(spark.read.parquet(output), "day", "orders")
    assert written == {date(2024, 2, 29): 0, date(2024, 3, 1): 1}
