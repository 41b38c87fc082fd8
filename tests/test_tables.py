"""Tests for the catalog, partitions, table maintenance, acceptance checks and SQL scripts."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from stowhouse.operators.headcounts import count_by, find_missing_months
from stowhouse.operators.reconcile import count_differences, reconcile_groups
from stowhouse.plans.acceptance import EMPLOYEE_CHECKS, run_partition_round_trip
from stowhouse.plans.replicas import repair_replica
from stowhouse.queries import staff, tables
from stowhouse.queries.workspace import read_dataset
from stowhouse.schemas import MONTH_KEYS, PEOPLE_SCHEMA
from stowhouse.session import create_local_df, session_settings
from stowhouse.warehouse import catalog, partitions
from stowhouse.warehouse.checks import run_checks
from stowhouse.warehouse.scripts import run_script, split_statements
from stowhouse.warehouse.writers import append, write_partitioned_parquet, save_table
from tests.support import to_multiset, get_file_mtimes, employees, people

# Monthly row counts of a small table that passes the acceptance checks: 103 rows in 36 months, none in October 2024.
EXPECTED_MONTHLY_COUNTS = {
    2022: [6, 1, 2, 3, 2, 4, 2, 4, 4, 4, 5, 2],
    2023: [2, 3, 1, 2, 2, 6, 1, 3, 3, 5, 4, 2],
    2024: [1, 3, 3, 2, 2, 1, 2, 3, 4, 0, 4, 2],
    2025: [3],
}


@pytest.fixture
def accepted(spark, db):
    rows = [
        (employee_id, year, month)
        for year, counts in EXPECTED_MONTHLY_COUNTS.items()
        for month, count in enumerate(counts, start=1)
        for employee_id in range(count)
    ]
    save_table(employees(spark, *rows), f"{db}.employees", MONTH_KEYS)
    return f"{db}.employees"


def test_valid_table_passes_all_acceptance_checks(spark, accepted):
    report = run_checks(spark, accepted, EMPLOYEE_CHECKS).collect()
    assert [row.observed for row in report] == [1, 2, 36, 103, 4, 36, 2]
    assert all(row.passed for row in report)
    employees_df = catalog.read_table(spark, accepted)
    assert to_multiset(count_by(employees_df, ["year"])) == to_multiset(
        [(2022, 39), (2023, 34), (2024, 27), (2025, 3)]
    )
    assert to_multiset(find_missing_months(employees_df)) == to_multiset([(2024, 10)])


def test_checks_report_failures_for_view_or_missing_table(spark, db, accepted):
    spark.sql(f"CREATE VIEW {db}.v AS SELECT * FROM {accepted}")
    failed_df = (
        run_checks(spark, f"{db}.v", EMPLOYEE_CHECKS)
        .filter("NOT passed")
        .select("check_name")
    )
    assert to_multiset(failed_df) == to_multiset(
        [("is_table",), ("partition_keys",), ("partitions",)]
    )
    assert [
        row.observed
        for row in run_checks(spark, f"{db}.absent", EMPLOYEE_CHECKS).collect()
    ] == [0] * 7


def test_checks_continue_after_corrupt_file(spark, accepted, tmp_path):
    # Corrupt one data file.
    next((tmp_path / "db/employees").rglob("part-*")).write_bytes(
        b"deliberately corrupted for the test"
    )
    passed_df = (
        run_checks(spark, accepted, EMPLOYEE_CHECKS)
        .filter("passed")
        .select("check_name")
    )
    assert to_multiset(passed_df) == to_multiset(
        [("is_table",), ("partition_keys",), ("partitions",)]
    )


def test_partition_round_trip_leaves_table_unchanged(spark, accepted, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    assert [
        tuple(row) for row in run_partition_round_trip(spark, accepted).collect()
    ] == [
        ("before", 36, 103, 0, False),
        ("inserted", 37, 104, 1, True),
        ("dropped", 36, 103, 0, False),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_read_partition_prunes_other_partitions(spark, accepted, tmp_path):
    # Corrupt the files in every other partition so that reading any of them would fail.
    for file in (tmp_path / "db/employees").rglob("part-*"):
        if "year=2024/month=9" not in str(file):
            file.write_bytes(b"deliberately corrupted for the test")
    assert (
        len(
            partitions.read_partition(
                spark, accepted, {"year": 2024, "month": 9}
            ).collect()
        )
        == 4
    )
    assert (
        partitions.read_partition(
            spark, accepted, {"year": 2024, "month": 10}
        ).collect()
        == []
    )
    assert partitions.get_partition_file_stats(spark, accepted).count() == 36


def test_register_external_table_is_idempotent_and_modifies_no_files(
    spark, db, tmp_path
):
    write_partitioned_parquet(
        people(spark, {"country": "007"}, {"country": "08"}),
        str(tmp_path / "it's"),
        ["country"],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        catalog.register_external_table(
            spark, f"{db}.t", str(tmp_path / "it's"), PEOPLE_SCHEMA, ["country"]
        )
        assert to_multiset(
            partitions.get_partition_row_counts(spark, f"{db}.t")
        ) == to_multiset([("007", 1), ("08", 1)])
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert catalog.describe_table(spark, f"{db}.t").kind == "EXTERNAL"


def test_relative_location_resolves_against_working_directory(spark, db, tmp_path):
    write_partitioned_parquet(
        people(spark, {"country": "A"}), str(tmp_path / "files"), ["country"]
    )
    catalog.register_external_table(
        spark,
        f"{db}.t",
        os.path.relpath(tmp_path / "files"),
        PEOPLE_SCHEMA,
        ["country"],
    )
    assert catalog.read_table(spark, f"{db}.t").count() == 1


def test_recreating_and_using_database_has_no_side_effects(
    spark, db, accepted, tmp_path
):
    catalog.create_database(spark, db, str(tmp_path / "other"))
    with catalog.using_database(spark, db):
        assert catalog.read_table(spark, "employees").count() == 103
    assert spark.catalog.currentDatabase() == "default"
    assert (db,) in to_multiset(catalog.list_databases(spark))


def count_employees_by_month(spark, data_dir):
    return Counter(
        (row.year, row.month)
        for row in read_dataset(spark, data_dir, "employees").collect()
    )


def sort_months(months):
    return sorted(
        months, key=lambda month: [(value is not None, value or 0) for value in month]
    )


def test_partitions_and_headcounts_are_sorted_chronologically(spark, data_dir):
    months = sort_months(count_employees_by_month(spark, data_dir))
    partition_rows = tables.list_partitions(spark, data_dir).collect()
    assert [row[:3] for row in partition_rows] == [
        (y, m, f"year={y}/month={m}".replace("None", "null")) for y, m in months
    ]
    assert all(row.file_count > 0 and row.size_bytes > 0 for row in partition_rows)
    assert [
        row[:2] for row in staff.monthly_headcount(spark, data_dir).collect()
    ] == months


def test_compaction_leaves_one_file_per_small_partition(spark, data_dir):
    report = tables.compact_partitions(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in report) == to_multiset(
        (*key, count)
        for key, count in count_employees_by_month(spark, data_dir).items()
    )
    assert all(row.files_before >= row.files_after == 1 for row in report)


@pytest.fixture
def fragmented(spark, db):
    save_table(employees(spark, (0, 2023, 1)), f"{db}.t", MONTH_KEYS)
    for _ in range(4):
        append(employees(spark, *[(1, 2024, 1)] * 50, (2, None, 1)), f"{db}.t")
    return f"{db}.t"


def test_repair_replica_skips_matching_partitions(spark, db, tmp_path):
    source_df = people(
        spark,
        *(
            {"id": n, "country": name}
            for n, name in enumerate(["same", "changed", "lost", ""])
        ),
    )
    replica_rows = [
        {"id": 0, "country": "same"},
        {"id": 9, "country": "changed"},
        {"country": "extra"},
        {"id": 3},
    ]
    save_table(people(spark, *replica_rows), f"{db}.t", ["country"])
    mtimes_before = get_file_mtimes(tmp_path / "db/t/country=same")
    assert repair_replica(source_df, f"{db}.t").filter("status != 'equal'").count() == 3
    repaired_df = catalog.read_table(spark, f"{db}.t").select("id", "country")
    assert to_multiset(repaired_df) == to_multiset(
        [(0, "same"), (1, "changed"), (2, "lost"), (3, None)]
    )
    assert get_file_mtimes(tmp_path / "db/t/country=same") == mtimes_before


def test_recompression_applies_each_codec_without_data_loss(spark, data_dir):
    row_count = read_dataset(spark, data_dir, "people").count()
    report_df = tables.recompress_table(spark, data_dir).drop("size_bytes")
    assert to_multiset(report_df) == to_multiset(
        (codec, codec if row_count else None, row_count, 0) for codec in tables.CODECS
    )


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ([("x", None)], [(None, "x")]),
        ([("x", "")], [("x", None)]),
        ([("ab", "c")], [("a", "bc")]),
        ([("a", "b"), ("c", "d")], [("a", "d"), ("c", "b")]),
        ([("a", "a"), ("a", "a"), ("b", "b")], [("a", "a"), ("b", "b"), ("b", "b")]),
    ],
)
def test_fingerprints_distinguish_rows_that_collide_under_naive_checksums(
    spark, source, target
):
    source_df, target_df = (
        create_local_df(spark, rows, "a string, b string") for rows in (source, target)
    )
    assert (
        reconcile_groups(source_df, target_df, ()).first().status == "content_differs"
    )
    assert (
        count_differences(source_df, target_df)
        == (to_multiset(source) - to_multiset(target)).total() * 2
    )
    assert (
        count_differences(
            source_df,
            create_local_df(spark, source[::-1], source_df.schema).select("b", "a"),
        )
        == 0
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = """SELECT ';', "a;b", `c;d`, 'it\\'s;', r'\\' -- not; here
        ; /* nor; here */ ;; SELECT /*+ COALESCE(1) */ '--'"""
    assert split_statements(script) == [
        """SELECT ';', "a;b", `c;d`, 'it\\'s;', r'\\'""",
        "SELECT /*+ COALESCE(1) */ '--'",
    ]


def test_script_modifies_warehouse_but_not_caller_session(
    spark, db, accepted, tmp_path
):
    script = """
        SET spark.sql.shuffle.partitions = 3;
        INSERT INTO employees PARTITION (year = 2099, month = 12) VALUES (1, 'a', 2, 'b');
        CREATE TEMPORARY VIEW late AS SELECT * FROM employees WHERE year >= 2025;
        SELECT year, count(*), current_timezone() AS zone FROM late WHERE month >= :month GROUP BY year
    """
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result_df = run_script(spark, script, db, str(tmp_path / "out"), {"month": 1})
    assert to_multiset(result_df) == to_multiset(
        [(2025, 3, "Asia/Tokyo"), (2099, 1, "Asia/Tokyo")]
    )
    assert catalog.read_table(spark, accepted).count() == 104
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert not spark.catalog.tableExists("late")


@pytest.mark.parametrize(
    ("script", "expected"),
    [
        ("SELECT COUNT(*) FROM employees WHERE year=2022 AND month=1;", [(6,)]),
        (
            "SELECT employees.year, COUNT(*) AS cnt FROM employees GROUP BY year ORDER BY cnt DESC LIMIT 1",
            [(2022, 39)],
        ),
        ("SHOW PARTITIONS employees PARTITION (year=2025)", [("year=2025/month=1",)]),
        (
            "ALTER TABLE employees DROP PARTITION (year=2025, month=1); SELECT max(year) FROM employees",
            [(2024,)],
        ),
        ("SELECT 1 AS a, 2 AS A, array(1, 2), NULL", [(1, 2, "[1,2]", None)]),
        ("USE default", []),
    ],
)
def test_script_runs_common_sql_statements(
    spark, db, accepted, tmp_path, script, expected
):
    assert to_multiset(
        run_script(spark, script, db, str(tmp_path / "out"))
    ) == to_multiset(expected)


def test_script_writes_are_visible_to_caller_session(spark, db, tmp_path):
    save_table(employees(spark, (1, 2024, 1)), f"{db}.t")
    assert catalog.read_table(spark, f"{db}.t").count() == 1
    run_script(spark, "INSERT INTO t SELECT * FROM t", db, str(tmp_path / "out"))
    assert catalog.read_table(spark, f"{db}.t").count() == 2


def test_script_stops_at_first_failure(spark, db, tmp_path):
    with pytest.raises(AnalysisException):
        run_script(
            spark,
            "SELECT * FROM absent; CREATE TABLE made (a INT) USING PARQUET",
            db,
            str(tmp_path / "out"),
        )
    assert not catalog.table_exists(spark, f"{db}.made")
