"""Tests that incremental warehouse runs process only new data and match a full rebuild, even after a crash."""

import pytest

from stowhouse.errors import DataValidationError
from stowhouse.operators.salaries import compute_salary_stats
from stowhouse.plans import warehouse_run
from stowhouse.plans.publishing import read_summary
from stowhouse.plans.stages import RetryPolicy
from stowhouse.plans.warehouse_run import WarehouseTables, run_warehouse
from stowhouse.schemas import PEOPLE_SCHEMA
from stowhouse.warehouse import writers
from stowhouse.warehouse.catalog import create_database, drop_table, read_table
from stowhouse.warehouse.increments import ProcessedFileLog
from stowhouse.warehouse.rewrites import rewrite_table
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_file_mtimes,
    people,
    stop_at,
    write_parquet_file,
)

FIRST_BATCH = [
    {"id": 1, "country": "A", "salary": 10.0},
    {"id": 2, "country": "B b", "salary": 6e4},
    {"id": 3},
]
SECOND_BATCH = [
    {"id": 4, "country": "A", "salary": 20.01},
    {"id": 5, "country": "007", "salary": 1.0},
    {"id": 6},
]
THIRD_BATCH = [{"id": 7, "country": "A", "salary": 0.02}]


class Warehouse:
    """A test warehouse initialized by loading the first batch."""

    def __init__(self, spark, db, folder):
        self.spark = spark
        self.tables = WarehouseTables.of(db)
        self.folder = folder
        self.run(FIRST_BATCH)

    def run(self, rows=None):
        if rows:
            write_parquet_file(
                self.folder / f"landing/{rows[0]['id']}.parquet", PEOPLE_SCHEMA, rows
            )
        landing_dir, checkpoint_dir = (
            str(self.folder / name) for name in ("landing", "checkpoint")
        )
        return run_warehouse(
            self.spark, landing_dir, self.tables, checkpoint_dir, RetryPolicy(0)
        )

    def assert_holds(self, expected_rows):
        expected_df = people(self.spark, *expected_rows)
        assert to_multiset(
            read_table(self.spark, self.tables.partitioned).select(PEOPLE_SCHEMA.names)
        ) == to_multiset(expected_df)
        assert to_multiset(
            read_summary(self.spark, self.tables.summary)
        ) == to_multiset(compute_salary_stats(expected_df))


@pytest.fixture
def warehouse(spark, db, tmp_path):
    return Warehouse(spark, db, tmp_path)


def test_incremental_run_in_new_catalog_skips_processed_files(
    spark, db, warehouse, tmp_path
):
    partitioned_dir = tmp_path / "db/people_by_country"
    summary_partition_dir = tmp_path / "db/salary_stats_by_country/country=B b"
    mtimes_before = get_file_mtimes(partitioned_dir), get_file_mtimes(
        summary_partition_dir
    )
    processed_files = [
        tmp_path / "landing/1.parquet",
        *(tmp_path / "db/people").glob("part-*"),
        *partitioned_dir.glob("*=*/part-*"),
    ]
    original_contents = {file: file.read_bytes() for file in processed_files}
    # Deliberately corrupt these files so that reading any of them would fail the run.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    create_database(spark, f"{db}_later", str(tmp_path / "db"))
    warehouse.tables = WarehouseTables.of(f"{db}_later")
    assert warehouse.run(SECOND_BATCH) == [
        warehouse.tables.partitioned,
        warehouse.tables.summary,
    ]
    assert warehouse.run() == []
    for file, content in original_contents.items():
        file.write_bytes(content)
    warehouse.assert_holds(FIRST_BATCH + SECOND_BATCH)
    assert mtimes_before[0].keys() < get_file_mtimes(
        partitioned_dir
    ).keys() and mtimes_before[1] == get_file_mtimes(summary_partition_dir)


@pytest.mark.parametrize("confirmation", [1, 2, 3], ids=["copy", "totals", "summary"])
def test_step_is_applied_exactly_once_after_crash_before_confirmation(
    warehouse, confirmation
):
    with stop_at(ProcessedFileLog, "confirm", confirmation), pytest.raises(
        SimulatedCrash
    ):
        warehouse.run(SECOND_BATCH)
    warehouse.run(THIRD_BATCH)
    warehouse.assert_holds(FIRST_BATCH + SECOND_BATCH + THIRD_BATCH)


def test_rewritten_source_or_dropped_table_triggers_rebuild(spark, warehouse):
    with stop_at(warehouse_run, "append_once"), pytest.raises(SimulatedCrash):
        warehouse.run(SECOND_BATCH)
    rewrite_table(spark, warehouse.tables.flat, lambda df: df.filter("id != 2"))
    warehouse.run()
    drop_table(spark, warehouse.tables.totals)
    warehouse.run(THIRD_BATCH)
    warehouse.assert_holds(
        [row for row in FIRST_BATCH + SECOND_BATCH + THIRD_BATCH if row["id"] != 2]
    )


def test_increment_with_missing_row_is_not_committed_to_partitioned_table(
    warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(DataValidationError):
        patch.setattr(
            writers, "spread", lambda df, keys, *_: df.filter("id != 5") if keys else df
        )
        warehouse.run(SECOND_BATCH)
    warehouse.assert_holds(FIRST_BATCH)
    warehouse.run()
    warehouse.assert_holds(FIRST_BATCH + SECOND_BATCH)
