"""The command line: `python -m tillhouse JOB --source-dir FOLDER [options]`.

A job's options are the parameters of its function. The exit status is 0 on success, 1 if a check
failed the data, and 2 if the job could not be completed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame

from tillhouse.files import Location
from tillhouse.jobs import CHECKS, JOBS, Job
from tillhouse.plans.release import ReleaseRefusedError
from tillhouse.plans.warehouse import MissingTableError
from tillhouse.session import build_session, materialize
from tillhouse.shop import Period
from tillhouse.sources.declared import SourceError

SUCCEEDED, CHECK_FAILED, CANNOT_RUN = 0, 1, 2

log = logging.getLogger("tillhouse")

_HELP = {
    "source_dir": "the folder of the source files",
    "corpus_dir": "the folder of the corpus tables",
    "target": "the folder in which the job keeps its tables",
    "environment": "the environment to build in",
    "models": "the models that have changed, separated by commas",
    "file_names": "what the source files are called",
    "check_time": "the time at which the sources should be fresh, in UTC unless it has a zone",
    "period": "the days to cover, as FIRST..LAST",
    "as_of": "only orders placed before this day count",
    "cut_off": "learn from the orders placed before this day",
    "since": "the earlier of the two days to compare",
    "days": "how many days from the cut-off to predict",
    "limit_days": "the most days without an order that still count as active",
    "count": "how many products to list",
    "min_orders": "the fewest orders that must hold the products together",
    "min_products": "the fewest products that make a bundle",
    "damping": "how much of a score is passed on to the neighbours",
    "tolerance": "the greatest relative error of a score",
    "strict": "fail if any timestamp cannot be read",
    "batches": "how many batches to merge the updates in",
    "batch_bytes": "the most input that one batch takes",
    "poll_seconds": "keep running, and look for new files this often",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching the source data."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def period(text: str) -> Period:
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: utc_time, Period: period}


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the `add_argument` kwargs that expose a job parameter as a CLI option."""
    param_types = get_args(parameter.annotation) or (parameter.annotation,)
    help_text = _HELP.get(parameter.name, "")
    if bool in param_types:
        return {"action": "store_true", "help": help_text}
    kwargs = {
        "type": _ARGUMENT_PARSERS.get(param_types[0], param_types[0]),
        "help": help_text,
    }
    if parameter.name == "target":
        return kwargs | {"required": True}
    if parameter.name == "check_time":
        now = datetime.now(timezone.utc).isoformat()
        return kwargs | {"default": now, "help": f"{help_text} (default: now)"}
    if parameter.default in (parameter.empty, None):
        return kwargs | {"required": NoneType not in param_types}
    return kwargs | {
        "default": parameter.default,
        "help": f"{help_text} (default: %(default)s)",
    }


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows to print (default: 100)"
        )
    return parser


def _execute_job(job: Job, options: dict[str, Any], output: str | None) -> DataFrame:
    spark = build_session()
    if output and Location(spark, output).exists():
        raise ValueError(f"The output folder {output} already exists")
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
        return spark.read.schema(result.schema).parquet(output)
    return materialize(result) if job in CHECKS else result


def _report_result(job: Job, result: DataFrame, max_rows: int) -> int:
    result.show(max_rows, truncate=False)
    if job in CHECKS and (failed_count := result.filter(CHECKS[job]).count()):
        log.error(
            "%s: %d of %d checks failed", job.__name__, failed_count, result.count()
        )
        return CHECK_FAILED
    return SUCCEEDED


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the job specified in `argv`, print its result, and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    max_rows = options.pop("show")
    try:
        return _report_result(job, _execute_job(job, options, output), max_rows)
    except ReleaseRefusedError as error:
        log.error("%s", error)
        return CHECK_FAILED
    except (SourceError, MissingTableError, ValueError) as error:
        log.error("%s", error)
    except Exception:
        # An uncaught exception would exit with status 1, which is reserved for failed checks.
        log.exception("%s did not finish", job.__name__)
    return CANNOT_RUN
