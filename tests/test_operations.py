"""Tests for warehouse operations: separate processes, bad input files, script assertions and job metrics."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from stowhouse.operators.layout import cluster_by_keys
from stowhouse.operators.salary_model import fit_salary_model
from stowhouse.plans import deliveries, intake, loading
from stowhouse.plans.publishing import read_summary
from stowhouse.plans.warehouse_run import WarehouseTables
from stowhouse.queries import quality, staff, tables
from stowhouse.schemas import (
    EMPLOYEES_SCHEMA,
    LANDED_PEOPLE_SCHEMA,
    MONTH_KEYS,
    PEOPLE_SCHEMA,
)
from stowhouse.sources.storage import materialize, owned_results
from stowhouse.warehouse import checks
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.partitions import list_partitions, read_partition_with_count
from stowhouse.warehouse.scripts import run_script
from stowhouse.warehouse.writers import save_table
from tests.awkward_data import write_datasets
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_file_mtimes,
    employees,
    make_df,
    people,
    run_duckdb_sql,
    stop_at,
    write_parquet_file,
)


def test_table_state_persists_across_cli_processes(tmp_path):
    def run_cli(*args):
        options = [
            "--master",
            "local[2]",
            "--conf",
            f"spark.sql.warehouse.dir={tmp_path / 'warehouse'}",
        ]
        command = [sys.executable, "-m", "stowhouse", *options, *args]
        return subprocess.run(
            command,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            text=True,
            check=True,
        ).stdout

    write_parquet_file(
        tmp_path / "staff/a.parquet",
        EMPLOYEES_SCHEMA,
        [{"year": year, "month": 1} for year in (2021, 2022, 2024)],
    )
    run_cli("append-staff", str(tmp_path / "staff"), "hr.employees", "first")
    assert "dropped 2 partitions" in run_cli("expire", "hr.employees", "year < 2023")
    assert (
        "partition_count=1, table_rows=1, checks_passed=0, checks_failed=3"
        in run_cli("status", "hr.employees")
    )
    assert len(get_file_mtimes(tmp_path / "warehouse")) == 1


def test_table_metrics_after_each_command(spark, sample_dir):
    def count_partitions_and_rows(relation):
        return run_duckdb_sql(
            sample_dir,
            f"SELECT count(DISTINCT (year, month)), count(*) FROM {relation}",
        )[1][0]

    union_sql = "(FROM employees UNION ALL FROM employees_batch)"
    expected_relations = [
        "employees",
        union_sql,
        union_sql,
        f"{union_sql} WHERE year IS NULL OR year >= 2023",
        "employees",
    ]
    actual = tables.operate_table_across_processes(spark, sample_dir).collect()
    assert [tuple(row[1:3]) for row in actual] == [
        count_partitions_and_rows(relation) for relation in expected_relations
    ]
    assert all(
        row.checks_passed + row.checks_failed == 3 and row.split_count > 0
        for row in actual
    )


def test_schema_mismatches_are_recorded_and_valid_files_loaded_once(
    spark, db, tmp_path
):
    file_schemas = {
        "a[1]": "name string, id int",
        "b": "id bigint",
        "c": "id bigint, name string, x int",
        "d": "id string, name string",
    }
    for name, ddl in file_schemas.items():
        write_parquet_file(
            tmp_path / "landing" / name,
            StructType.fromDDL(ddl),
            [{"id": None if name == "d" else 7}],
        )
    create_table(
        spark, f"{db}.t", StructType.fromDDL("file_name string, id bigint, name string")
    )
    for _ in range(2):
        intake.load_valid_files(
            spark, str(tmp_path / "landing"), f"{db}.t", f"{db}.files"
        )
    assert to_multiset(read_table(spark, f"{db}.t")) == to_multiset([("a[1]", 7, None)])
    rejections_df = intake.get_unresolved_rejections(spark, f"{db}.files")
    assert to_multiset(rejections_df) == to_multiset(
        [
            ("b", "name", "is missing"),
            ("c", "x", "is not expected"),
            ("d", "id", "is string, not bigint"),
        ]
    )


def test_rollback_resumes_after_crash_and_file_can_be_reloaded(spark, db):
    warehouse_tables = WarehouseTables.of(db)
    base_record = {"country": "A", "salary": 10.0}
    rows = [
        ("good", base_record),
        ("bad", base_record),
        ("bad", base_record | {"salary": 99.0}),
        ("bad", base_record | {"country": "B"}),
    ]
    landed_df = make_df(
        spark, LANDED_PEOPLE_SCHEMA, [row | {"file_name": name} for name, row in rows]
    )
    create_table(
        spark,
        warehouse_tables.flat,
        landed_df.select(*PEOPLE_SCHEMA.names, "file_name").schema,
    )
    deliveries.load_deliveries(landed_df, warehouse_tables, "first")
    bad_files_df = make_df(
        spark,
        LANDED_PEOPLE_SCHEMA,
        [{"file_name": "bad"}, {"file_name": "never loaded"}],
    )
    with stop_at(deliveries, "restate_partitions"), pytest.raises(SimulatedCrash):
        deliveries.roll_back(bad_files_df, warehouse_tables, f"{db}.record", "once")
    assert to_multiset(
        deliveries.roll_back(bad_files_df, warehouse_tables, f"{db}.record", "once")
    ) == to_multiset([("bad", 3)])
    assert deliveries.roll_back(
        bad_files_df, warehouse_tables, f"{db}.record", "twice"
    ).isEmpty()
    assert to_multiset(read_summary(spark, warehouse_tables.summary)) == to_multiset(
        [("A", None, "Low", 1, 10.0, 10.0, 10.0)]
    )
    assert (
        to_multiset(list_partitions(spark, warehouse_tables.partitioned))
        == to_multiset(list_partitions(spark, warehouse_tables.summary))
        == to_multiset([("A",)])
    )
    deliveries.load_deliveries(landed_df, warehouse_tables, "second")
    assert read_table(spark, warehouse_tables.partitioned).count() == 4


def test_failing_intermediate_query_aborts_script(spark, db, tmp_path):
    save_table(employees(spark, (1, 2024, 1)), f"{db}.t")
    script = "SELECT assert_true(count(*) > 100, 'too few') FROM t; DROP TABLE t"
    with pytest.raises(Exception, match="too few"):
        run_script(spark, script, db, str(tmp_path / "result"))
    assert read_table(spark, f"{db}.t").count() == 1


def test_jobs_return_metrics(spark, db):
    save_table(
        employees(spark, (1, 2024, 1), (2, 2024, 1), (3, 2024, 2)),
        f"{db}.t",
        MONTH_KEYS,
    )
    assert (
        read_partition_with_count(spark, f"{db}.t", {"year": 2024, "month": 1})[1] == 2
    )
    report = checks.run_checks(
        spark,
        f"{db}.t",
        [checks.has_rows(3), checks.has_rows(4), checks.has_partitions(2)],
    )
    assert checks.count_check_results(report) == (2, 1)
    assert cluster_by_keys(spark.range(9, numPartitions=3), ["id"], 5)[1:] == (3, 5)
    save_table(people(spark, {"id": 1}, {"id": 2}).coalesce(1), f"{db}.people")
    assert loading.extract(spark, f"{db}.people", f"{db}.contacts") == (2, 1, 4)


def test_materialized_results_are_deleted_on_context_exit(spark):
    with owned_results(spark):
        result = materialize(spark.range(3))
        assert result.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        result.collect()


def test_salary_model_uses_thousands_of_informative_features(spark):
    training_df = spark.range(30_000).selectExpr(
        "'c' || id % 3000 AS country",
        "'t' AS title",
        "'g' AS gender",
        "'' AS birthdate",
        "1e4 * exp(id % 3) AS salary",
    )
    errors_df = (
        fit_salary_model(training_df)
        .predict(training_df)
        .select(F.abs(F.ln("salary") - F.ln("predicted_salary")).alias("e"))
    )
    assert errors_df.filter("e > 0.25").count() < 0.06 * 30_000


def test_reports_match_hand_computed_results(spark, tmp_path):
    employee_rows = [
        {"id": n, "year": 2024, "month": month}
        for month, ids in ((1, (1, 1, 2)), (2, (2, 3)))
        for n in ids
    ]
    stored_rows = [
        {"country": name, "salary": 1.0} for name in ("Peru", "Peru", "peru ", "Chad")
    ]
    landed_rows = [{"country": name, "salary": 1.0} for name in ("Peru", "Mali")]
    data_dir = write_datasets(
        tmp_path,
        {
            "employees": employee_rows,
            "people": stored_rows,
            "people_landing": landed_rows,
        },
    )
    assert to_multiset(staff.staff_turnover(spark, data_dir)) == to_multiset(
        [(2024, 1, 2, 0, 2, 1), (2024, 2, 2, 1, 1, 2)]
    )
    assert to_multiset(quality.country_spellings(spark, data_dir)) == to_multiset(
        [("peru ", 1, "Peru")]
    )
    drift = {
        row[0]: (row.new_values, row.absent_values, row.distance)
        for row in quality.landing_drift(spark, data_dir).collect()
    }
    assert (drift["country"], drift["salary_tier"]) == ((1, 2, 0.5), (0, 0, 0.0))
