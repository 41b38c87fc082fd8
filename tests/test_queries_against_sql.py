"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stowhouse.errors import EmptySourceError
from stowhouse.queries import (
    all_queries,
    history_sql,
    loads_sql,
    quality_sql,
    salary_sql,
    staff_sql,
    streams_sql,
    tables_sql,
)
from stowhouse.session import create_isolated_session
from tests.support import assert_same_rows, run_duckdb_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        salary_sql,
        staff_sql,
        loads_sql,
        tables_sql,
        quality_sql,
        history_sql,
        streams_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in QUERIES
}

# Unrounded quotients and logarithms, where Spark and DuckDB may differ by floating-point rounding error.
APPROXIMATE_COLUMNS = {
    "gender_pay_gap": ("female_avg", "male_avg", "pay_ratio"),
    "payroll_by_period": ("person_days", "avg_salary"),
    "closing_payroll": ("total_salary",),
    "landing_drift": ("distance",),
    "fit_salary_bands": ("lower_bound", "upper_bound", "centre"),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently in isolated sessions and yield futures of their columns and rows."""

    def run_query(name, data_dir):
        result = QUERIES[name](create_isolated_session(spark), data_dir)
        return result.columns, result.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_args = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, empty_dir, name):
    future = results[name, data_dir]
    if name == "checked_publish_top_salaries" and data_dir == empty_dir:
        assert isinstance(future.exception(), EmptySourceError)
        return
    columns, rows = future.result()
    expected_columns, expected_rows = run_duckdb_sql(data_dir, SQL_STATEMENTS[name])
    assert columns == expected_columns
    assert_same_rows(
        rows,
        expected_rows,
        [columns.index(column) for column in APPROXIMATE_COLUMNS.get(name, ())],
    )
