"""Compare every job that has a SQL equivalent with its DuckDB reference query on three datasets.

Jobs for each dataset run concurrently because small Spark jobs spend most of their time waiting.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlewatch.catalog import JOBS
from candlewatch.streaming import results_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_tables,
    make_large_input_session,
    to_arrow,
)


def get_job_sql(name: str) -> str | None:
    module = JOBS[name].__module__
    sql_module = (
        results_sql
        if ".streaming." in module
        else importlib.import_module(f"{module}_sql")
    )
    return getattr(sql_module, name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def sweep(request, spark, sample_tables, tmp_path_factory):
    """Submit the selected jobs on one dataset and yield its name, its directory and a future per job."""
    dataset, session, data_dir = request.param, spark, sample_tables
    if dataset == "awkward":
        session, data_dir = (
            make_large_input_session(spark),
            make_tables(
                tmp_path_factory.mktemp(dataset), **generate_edge_case_tables()
            ).data,
        )
    if dataset == "empty":
        model_tables = {
            name: table
            for name, table in generate_edge_case_tables().items()
            if name.startswith("model_")
        }
        data_dir = make_tables(tmp_path_factory.mktemp(dataset), **model_tables).data
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        selected_jobs = (case["name"] for case in cases if case["sweep"] == dataset)
        futures = {
            name: pool.submit(lambda job: to_arrow(job(session, data_dir)), JOBS[name])
            for name in selected_jobs
        }
        yield dataset, data_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(sweep, name):
    dataset, data_dir, futures = sweep
    expected = connect_duckdb(data_dir).sql(get_job_sql(name)).to_arrow_table()
    assert_tables_equal(futures[name].result(), expected)
    assert dataset == "empty" or expected.num_rows > 0
