"""Tests that every job runs on sample, edge-case and empty tables and matches its reference SQL, if any."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from dwellmart.jobs import all_jobs
from dwellmart.plain_sql import load_sql, statement_names
from tests.awkward import build_edge_case_tables
from tests.builders import large_data_paths, session_settings, write_tables
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_in_duckdb,
)

# The digest body is free-form text, so the reference SQL covers only the other columns.
STATEMENTS = {
    "daily_digest": "daily_digest_figures",
    "subscriber_digests": "subscriber_digest_figures",
}


class JobResults(NamedTuple):
    data_dir: str
    by_job: dict[str, Future]


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def outcomes(
    request, spark: SparkSession, sample_dir: str, tmp_path_factory
) -> Iterator[JobResults]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle on small tables."""
    is_edge_case = request.param == "awkward"
    data_dir = sample_dir
    if request.param != "supplied":
        data_dir = write_tables(
            tmp_path_factory.mktemp(request.param),
            build_edge_case_tables(seed=1) if is_edge_case else {},
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result_df = all_jobs()[name](spark, data_dir).drop("body")
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
        )
        return result_df.columns, collect_sorted_rows(result_df)

    with ExitStack() as stack, ThreadPoolExecutor(4) as pool:
        if is_edge_case:
            stack.enter_context(large_data_paths(spark))
            stack.enter_context(
                session_settings(
                    spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
                )
            )
        job_names = [
            case["name"] for case in cases if case["outcomes"] == request.param
        ]
        yield JobResults(
            data_dir, {name: pool.submit(run_job, name) for name in job_names}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_runs_and_matches_reference_sql(outcomes: JobResults, name: str):
    columns, rows = outcomes.by_job[name].result()
    statement_name = STATEMENTS.get(name, name)
    if statement_name in statement_names():
        expected_columns, expected_rows = run_in_duckdb(
            load_sql(statement_name), outcomes.data_dir
        )
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
