"""Check that each job with a cross-check SQL query returns the same columns, types and rows as that query."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, to_tuples, run_sql
from tripmart.catalogue import JOBS
from tripmart.crosscheck import crosscheck_sql, has_crosscheck

CHECKED_JOBS = [name for name, job in JOBS.items() if has_crosscheck(job)]


@pytest.fixture(
    scope="module", params=["usual_tables", "awkward_tables", "empty_tables"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle on such small inputs."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in CHECKED_JOBS
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKED_JOBS)
def test_job_output_matches_crosscheck_sql(name, folder, results):
    query = crosscheck_sql(JOBS[name])
    actual = results[name].result()
    expected = run_sql(folder, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    if name == "load_fact_trip":
        assert_same_rows(actual.select(["trip_id"]), expected.select(["trip_id"]))
        assert_same_rows(
            actual.drop_columns("trip_id"), expected.drop_columns("trip_id")
        )
    elif name == "fare_regression":
        assert sorted(to_tuples(actual)) == [
            pytest.approx(row) for row in sorted(to_tuples(expected))
        ]
    elif re.search(r"\nORDER BY .*\n\)$", query):
        assert to_tuples(actual) == to_tuples(expected)
    else:
        assert_same_rows(actual, expected)
