"""Helpers for building small test inputs and comparing results as multisets of rows."""

import math
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stowhouse.queries.workspace import DATASET_SCHEMAS, dataset_path
from stowhouse.schemas import EMPLOYEES_SCHEMA, PEOPLE_SCHEMA
from stowhouse.session import create_local_df

NAN, INF = float("nan"), float("inf")


def make_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def people(spark, *records):
    return make_df(spark, PEOPLE_SCHEMA, records)


def employees(spark, *rows):
    """Create an employees DataFrame from ``(id, year, month)`` tuples."""
    return make_df(
        spark,
        EMPLOYEES_SCHEMA,
        [dict(zip(("id", "year", "month"), row)) for row in rows],
    )


def write_parquet_file(path, schema, records, **options):
    """Write a single Parquet file without Spark, as an upstream system would."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)),
        str(path),
        **options,
    )


def get_file_mtimes(directory):
    """Map the relative path of each data file under ``directory`` to its modification time."""
    return {
        str(file.relative_to(directory)): file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*")
    }


def _normalize_nan(value):
    return "<NaN>" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    """Convert rows to a multiset in which NaN values compare equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def assert_same_rows(actual, expected, approx_indices=()):
    """Assert rows are equal in any order, with a relative tolerance of 1e-11 for the columns at ``approx_indices``."""
    if not approx_indices:
        actual = to_multiset(actual)
        expected = to_multiset(expected)
        assert (
            actual == expected
        ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
        return

    def get_exact_values(row):
        return [repr(value) for i, value in enumerate(row) if i not in approx_indices]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=get_exact_values), sorted(expected, key=get_exact_values)
    ):
        assert get_exact_values(actual_row) == get_exact_values(expected_row)
        for a, b in (
            (_normalize_nan(actual_row[i]), _normalize_nan(expected_row[i]))
            for i in approx_indices
        ):
            assert a == b or math.isclose(a, b, rel_tol=1e-11), (
                actual_row,
                expected_row,
            )


def run_duckdb_sql(data_dir, statement):
    """Run a DuckDB statement against the datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in ``except Exception`` handlers."""


@contextmanager
def stop_at(owner, name, call=1, error=SimulatedCrash):
    """Patch ``owner.name`` to raise ``error`` instead of running on call number ``call`` (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise error(f"made-up stop in {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
