"""Compare every job that has reference SQL against DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_network
from tests.support import assert_same_rows, run_sql, sample_dir, write_tables
from voltfare.cli import discover_jobs
from voltfare.plans import (
    congestion_sql,
    exchange_sql,
    incremental_sql,
    modelling_sql,
    outages_sql,
    preprocess_sql,
    pricing_sql,
    profiling_sql,
    reports_sql,
    what_if_sql,
)
from voltfare.streaming import streams_sql

SQL_MODULES = (
    preprocess_sql,
    outages_sql,
    exchange_sql,
    profiling_sql,
    reports_sql,
    congestion_sql,
    modelling_sql,
    pricing_sql,
    what_if_sql,
    incremental_sql,
    streams_sql,
)
JOBS = discover_jobs()
EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
} | {
    "evaluate_episodes": pricing_sql.EPISODE_METRICS,
    "decision_log": pricing_sql.LOG_ENTRIES,
}
WALL_CLOCK_COLUMNS = {
    "evaluate_episodes": ["evaluated_at"],
    "decision_log": ["logged_at"],
}


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def data_dir(request, odd_dir, tmp_path_factory):
    if request.param == "empty":
        empty_tables = {name: [] for name in odd_network.make_input_tables()}
        return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    return odd_dir if request.param == "odd" else sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently, as query planning dominates each."""
    selected_jobs = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name):
        return (
            JOBS[name](spark, data_dir)
            .drop(*WALL_CLOCK_COLUMNS.get(name, []))
            .toArrow()
        )

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(name, data_dir, results):
    assert_same_rows(results[name].result(), run_sql(EXPECTED_SQL[name], data_dir))
