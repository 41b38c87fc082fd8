"""Tests for changes to live tables: versioned releases, schema evolution, rollbacks and upserts."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse import cli
from stowhouse.errors import SchemaMismatchError, WarehouseError
from stowhouse.operators.versions import build_version_history
from stowhouse.plans.publishing import read_summary
from stowhouse.queries.streams_sql import BUILD_PERSON_HISTORY
from stowhouse.queries.workspace import read_dataset
from stowhouse.schemas import EMPLOYEES_SCHEMA, MONTH_KEYS, PEOPLE_SCHEMA
from stowhouse.session import create_isolated_session, create_local_df
from stowhouse.sources.storage import Storage
from stowhouse.warehouse import buckets, releases, rewrites
from stowhouse.warehouse.catalog import (
    create_table,
    describe_table,
    list_tables,
    open_database,
    read_table,
)
from stowhouse.warehouse.evolution import evolve_table_schema
from stowhouse.warehouse.partitions import list_partitions
from stowhouse.warehouse.writers import append, save_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_multiset,
    get_file_mtimes,
    employees,
    run_duckdb_sql,
    stop_at,
    write_parquet_file,
)


def version(spark, version_number):
    return spark.range(3).select(
        F.lit(version_number).alias("version"),
        (F.col("id") + version_number).alias("part"),
    )


def test_release_is_atomic_for_concurrent_readers(spark, db, monkeypatch):
    table = f"{db}.stats"
    reader_session = create_isolated_session(spark)
    snapshots = []
    releases.release(version(spark, 1), table, ["part"])
    pre_release_df = read_table(reader_session, table)
    original_sql = spark.sql

    def run_sql_and_snapshot(*args, **kwargs):
        result = original_sql(*args, **kwargs)
        snapshots.append(to_multiset(read_table(reader_session, table)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_snapshot)
        assert releases.release(version(spark, 2), table, ["part"]) == 2
    assert snapshots[:-1] == [to_multiset(version(spark, 1))] * (
        len(snapshots) - 1
    ) and snapshots[-1] == to_multiset(version(spark, 2))
    assert to_multiset(pre_release_df) == to_multiset(version(spark, 1))


def test_failed_crashed_and_expired_versions_are_cleaned_up(spark, db, tmp_path):
    table = f"{db}.stats"
    releases.release(version(spark, 1), table, ["part"])
    mtimes_before = get_file_mtimes(tmp_path / "db")

    def assert_release_fails(error_type):
        def failing_check(staged_df):
            raise error_type(f"made-up failure after {staged_df.count()} rows")

        with pytest.raises(error_type, match="after 3 rows"):
            releases.release(version(spark, 2), table, ["part"], failing_check)
        assert to_multiset(read_table(spark, table)) == to_multiset(version(spark, 1))

    assert_release_fails(OSError)
    assert get_file_mtimes(tmp_path / "db") == mtimes_before
    assert_release_fails(SimulatedCrash)
    version_number = releases.release(version(spark, 3), table, ["part"])
    create_table(spark, f"{table}__v2024", EMPLOYEES_SCHEMA)
    assert releases.expire_versions(spark, table) == [2]
    assert releases.expire_versions(spark, table, retention=timedelta(0)) == [1]
    assert {row.table_name for row in list_tables(spark, db).collect()} == {
        "stats",
        f"stats__v{version_number}",
        "stats__v2024",
    }
    assert len(get_file_mtimes(tmp_path / "db")) == 3
    with pytest.raises(WarehouseError, match="plain table"):
        releases.release(version(spark, 4), f"{table}__v{version_number}")


def test_next_application_reads_released_version_and_ignores_uncommitted_one(
    spark, db, tmp_path
):
    write_parquet_file(
        tmp_path / "in/a", PEOPLE_SCHEMA, [{"country": "A", "salary": 1.0}]
    )
    assert cli.main(["release", str(tmp_path / "in"), f"{db}.stats"]) == 0
    with stop_at(Storage, "touch"), pytest.raises(SimulatedCrash):
        releases.release(version(spark, 2), f"{db}.stats")
    open_database(spark, f"{db}_later", str(tmp_path / "db"))
    assert releases.read_release(spark, f"{db}_later.stats").count() == 1
    releases.register_releases(spark, f"{db}_later")
    assert to_multiset(read_summary(spark, f"{db}_later.stats")) == to_multiset(
        [("A", None, "Low", 1, 1.0, 1.0, 1.0)]
    )


def test_old_and_new_files_share_a_partition_after_schema_widening(spark, db, tmp_path):
    old_ddl = "age int, pay float, rate decimal(4, 2), since date, year int"
    new_ddl = "city string, age bigint, pay double, rate decimal(20, 3), since timestamp_ntz, year int"
    save_table(
        create_local_df(
            spark, [(-5, 0.5, Decimal("1.25"), date(2020, 1, 2), None)], old_ddl
        ),
        f"{db}.t",
        ["year"],
    )
    mtimes_before = get_file_mtimes(tmp_path / "db")
    with stop_at(Storage, "move"), pytest.raises(SimulatedCrash):
        evolve_table_schema(spark, f"{db}.t", StructType.fromDDL(new_ddl))
    assert cli.main(["evolve", f"{db}.t", new_ddl]) == 0
    assert evolve_table_schema(spark, f"{db}.t", StructType.fromDDL(new_ddl)) == []
    assert get_file_mtimes(tmp_path / "db") == mtimes_before

    new_rows = [
        ("", 2**40, 0.1, Decimal("0.001"), datetime(2021, 1, 1, 5), year)
        for year in (None, 2025)
    ]
    append(create_local_df(spark, new_rows, new_ddl), f"{db}.t")
    open_database(spark, f"{db}_later", str(tmp_path / "db"))
    for session, table in (
        (spark, f"{db}.t"),
        (create_isolated_session(spark), f"{db}.t"),
        (spark, f"{db}_later.t"),
    ):
        stored_df = read_table(session, table).select(
            *StructType.fromDDL(new_ddl).names
        )
        assert to_multiset(stored_df) == to_multiset(
            [(None, -5, 0.5, Decimal("1.25"), datetime(2020, 1, 2), None), *new_rows]
        )
        assert (
            stored_df.filter("age < 3000000000").count() == 1
            and list_partitions(session, table).count() == 2
        )


def test_incompatible_schema_changes_are_rejected_atomically(spark, db):
    save_table(employees(spark, (1, 2024, 1)), f"{db}.t", MONTH_KEYS)
    ddl = "extra int, id bigint, name string, age int, city string, year int, month int"
    expected_errors = {
        ("id bigint", "id int"): "id could lose values",
        ("id bigint", "id double"): "id could lose values",
        ("city string", "town string"): "city would be lost",
        ("year int", "year bigint"): "year decides where",
        ("extra int", "AGE int"): "named twice",
    }
    for change, message in expected_errors.items():
        with pytest.raises(SchemaMismatchError, match=message):
            evolve_table_schema(
                spark, f"{db}.t", StructType.fromDDL(ddl.replace(*change))
            )
    assert describe_table(spark, f"{db}.t").schema == EMPLOYEES_SCHEMA


def test_completed_rollback_is_idempotent_and_rejects_different_files(
    spark, db, tmp_path, capsys
):
    def run_cli_and_count_rows(*args, exit_code=0):
        assert cli.main(list(map(str, args))) == exit_code
        counts = {
            read_table(spark, f"{db}.{table}").count()
            for table in ("people", "people_by_country")
        }
        return counts | {
            read_table(spark, f"{db}.salary_stats_by_country")
            .agg(F.sum("employee_count"))
            .first()[0]
        }

    run_args = "run", tmp_path / "landing", db, tmp_path / "checkpoint", "--retries", 0
    for name in ("good", "bad"):
        write_parquet_file(
            tmp_path / "landing" / name,
            PEOPLE_SCHEMA,
            [{"country": country, "salary": 1.0} for country in ("A", name)],
        )
    assert run_cli_and_count_rows(*run_args) == {4}
    assert run_cli_and_count_rows("roll-back", db, "r1", "bad") == {2}
    run_cli_and_count_rows("load", tmp_path / "landing/bad", db)
    assert (
        run_cli_and_count_rows(*run_args)
        == run_cli_and_count_rows("roll-back", db, "r1", "bad")
        == {4}
    )
    assert run_cli_and_count_rows(
        "roll-back", db, "r1", "bad", "good", exit_code=1
    ) == {4}
    assert "other files" in capsys.readouterr().err


def test_small_upsert_writes_once_and_leaves_most_files_unchanged(
    spark, db, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    table = f"{db}.t"
    df = spark.range(30_000).withColumn("pay", F.lit(1))
    save_table(buckets.with_bucket(df, "id"), table, [buckets.bucket_column_name("id")])
    buckets.grow_buckets(spark, table, "id")
    assert 250 < buckets.get_bucket_count(describe_table(spark, table), "id") < 350

    mtimes_before = get_file_mtimes(tmp_path / "db/t")
    updates_df = spark.range(100).withColumn("pay", F.lit(2))
    with stop_at(rewrites, "insert", 2):
        buckets.upsert_by_key(updates_df, table, "id")
    assert len(
        mtimes_before.items() & get_file_mtimes(tmp_path / "db/t").items()
    ) > 0.6 * len(mtimes_before)
    assert to_multiset(read_table(spark, table).groupBy("pay").count()) == to_multiset(
        [(1, 29_900), (2, 100)]
    )


def test_partition_rewrite_interrupted_during_moves_is_completed_by_next_application(
    spark, db, tmp_path
):
    save_table(
        employees(spark, *((0, 2024, month) for month in (1, 2, 3))),
        f"{db}.t",
        MONTH_KEYS,
    )
    with stop_at(Storage, "move", 2), pytest.raises(SimulatedCrash):
        rewrites.rewrite_partitions(
            employees(spark, (1, 2024, 1), (2, 2024, 2), (4, 2024, 4)), f"{db}.t"
        )
    open_database(spark, f"{db}_later", str(tmp_path / "db"))
    rewrites.open_table_for_write(spark, f"{db}_later.t")
    assert to_multiset(
        read_table(spark, f"{db}_later.t").select("id", "month")
    ) == to_multiset([(1, 1), (2, 2), (0, 3), (4, 4)])


def test_version_history_is_unchanged_when_files_are_split_into_chunks(
    spark, awkward_dir
):
    history_df = build_version_history(
        read_dataset(spark, awkward_dir, "people_landing"), "id", rows_per_stretch=4
    )
    assert_same_rows(
        history_df.collect(), run_duckdb_sql(awkward_dir, BUILD_PERSON_HISTORY)[1]
    )
