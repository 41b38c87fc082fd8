"""Tests for load-partitioned tables and the effects of rolling back a file from them."""

import pytest

from stowhouse import cli
from stowhouse.plans import deliveries, warehouse_run
from stowhouse.plans.publishing import read_summary
from stowhouse.plans.warehouse_run import WarehouseTables
from stowhouse.schemas import LANDED_PEOPLE_SCHEMA, LOAD_PARTITION_COLUMN, PEOPLE_SCHEMA
from stowhouse.session import create_local_df
from stowhouse.warehouse import lots, rewrites
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.partitions import list_partitions
from tests.support import (
    SimulatedCrash,
    to_multiset,
    make_df,
    stop_at,
    write_parquet_file,
)


def make_file_names_df(spark, *names):
    return create_local_df(spark, ([name] for name in names), "file_name string")


@pytest.mark.parametrize(
    "stop",
    [(rewrites, "move_files"), (deliveries, "delete_keys", 2)],
    ids=["flat", "copy"],
)
def test_interrupted_rollback_of_load_partitions_completes_on_retry(spark, db, stop):
    tables = WarehouseTables.of(db)
    lots.create_load_partitioned_table(spark, tables.flat, PEOPLE_SCHEMA)
    rows = [
        {"file_name": name, "country": name, "salary": 1.0}
        for name in ("good", "bad", "worse")
    ]
    for load_id, landed_rows in (("first", rows[:2]), ("second", rows)):
        deliveries.load_deliveries(
            make_df(spark, LANDED_PEOPLE_SCHEMA, landed_rows), tables, load_id
        )
    rollback_args = (
        make_file_names_df(spark, "bad", "worse"),
        tables,
        f"{db}.record",
        "once",
    )
    with stop_at(*stop), pytest.raises(SimulatedCrash):
        deliveries.roll_back(*rollback_args)
    assert to_multiset(deliveries.roll_back(*rollback_args)) == to_multiset(
        [("bad", 1), ("worse", 1)]
    )
    for table in (tables.flat, tables.partitioned, tables.summary):
        assert to_multiset(read_table(spark, table).select("country")) == to_multiset(
            [("good",)]
        )
        assert list_partitions(spark, table).count() == 1


def test_rollback_between_interrupted_run_and_retry_creates_no_duplicates(
    spark, db, tmp_path
):
    run_args = [
        "run",
        str(tmp_path / "landing"),
        db,
        str(tmp_path / "checkpoint"),
        "--lots",
        "--retries",
        "0",
    ]
    write_parquet_file(
        tmp_path / "landing/first", PEOPLE_SCHEMA, [{"country": "A", "salary": 1.0}]
    )
    assert cli.main(run_args) == 0
    for name, salary in (("bad", 9.0), ("last", 3.0)):
        write_parquet_file(
            tmp_path / "landing" / name,
            PEOPLE_SCHEMA,
            [{"country": "A", "salary": salary}],
        )
        with stop_at(warehouse_run, "follow"), pytest.raises(SimulatedCrash):
            cli.main(run_args)
    assert cli.main(["roll-back", db, "r1", "bad"]) == cli.main(run_args) == 0
    tables = WarehouseTables.of(db)
    assert LOAD_PARTITION_COLUMN not in read_table(spark, tables.partitioned).columns
    assert to_multiset(
        read_table(spark, tables.partitioned).select("file_name")
    ) == to_multiset([("first",), ("last",)])
    assert to_multiset(read_summary(spark, tables.summary)) == to_multiset(
        [("A", None, "Low", 2, 2.0, 3.0, 1.0)]
    )


def test_deduplicates_and_merges_across_load_partitions(spark, db, tmp_path):
    write_parquet_file(
        tmp_path / "in/a",
        PEOPLE_SCHEMA,
        [{"id": 1, "title": "old"}, {"id": 2, "title": "old"}],
    )
    write_parquet_file(
        tmp_path / "changes/b", PEOPLE_SCHEMA, [{"id": 2, "title": "new"}]
    )
    load_args = ["load", str(tmp_path / "in"), db, "--lots"]
    table = f"{db}.people"
    assert cli.main(load_args) == cli.main(load_args) == 0
    assert list_partitions(spark, table).count() == 2
    assert (
        cli.main(["dedupe", table])
        == cli.main(["merge", str(tmp_path / "changes"), table, "m"])
        == 0
    )
    assert to_multiset(
        read_table(spark, table).select("id", "title", "file_name")
    ) == to_multiset([(1, "old", "a"), (2, "new", "b")])
