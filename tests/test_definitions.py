"""Test that every job with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql_definition
from tillhouse.definitions import list_sql_jobs
from tillhouse.jobs import JOBS


@pytest.fixture(scope="module")
def results(request, spark, spread_out, awkward_dir):
    """Run the selected cases concurrently, since one job on small inputs leaves most cores idle."""

    def run_job(name, source_dir):
        return JOBS[name](
            spread_out if source_dir == awkward_dir else spark, source_dir
        ).toArrow()

    cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    job_args = [
        (case["name"], request.getfixturevalue(case["sources"])) for case in cases
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {args: pool.submit(run_job, *args) for args in job_args}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_jobs())
@pytest.mark.parametrize("sources", ["awkward_dir", "small_dir", "empty_dir"])
def test_job_matches_sql_definition(request, results, name, sources):
    source_dir = request.getfixturevalue(sources)
    assert_matches_sql_definition(results[name, source_dir].result(), name, source_dir)
