"""Tests for multi-stage jobs, their CLI commands, and crash recovery."""

import pytest
from pyspark.sql.types import StructType

from stowhouse import cli
from stowhouse.errors import DataValidationError, EmptySourceError, SchemaMismatchError
from stowhouse.operators.salaries import compute_salary_stats
from stowhouse.plans import loading, publishing, warehouse_run
from stowhouse.plans.stages import RetryPolicy
from stowhouse.plans.warehouse_run import WarehouseTables, run_warehouse
from stowhouse.schemas import (
    LANDED_PEOPLE_SCHEMA,
    PEOPLE_SCHEMA,
    RAW_LINES_SCHEMA,
    PEOPLE_STRING_SCHEMA,
)
from stowhouse.sources.storage import Storage
from stowhouse.warehouse import rewrites
from stowhouse.warehouse.catalog import list_databases, read_table, table_exists
from stowhouse.warehouse.partitions import list_partitions
from stowhouse.warehouse.writers import append, save_table
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_file_mtimes,
    make_df,
    people,
    stop_at,
    write_parquet_file,
)

SALARY_RECORDS = [
    {"id": 1, "country": "A", "gender": "Male", "salary": 10.0},
    {"id": 2, "country": "A", "gender": "male", "salary": 20.01},
    {"id": 3, "country": "B b", "salary": 60000.0},
    {"id": 4, "salary": 1.0},
]
EXPECTED_SUMMARY = [
    ("A", "MALE", "Low", 2, 15.01, 20.01, 10.0),
    ("B b", None, "Mid", 1, 60000.0, 60000.0, 60000.0),
]


@pytest.fixture
def source(tmp_path):
    write_parquet_file(
        tmp_path / "landing/first.parquet", PEOPLE_SCHEMA, SALARY_RECORDS
    )
    return str(tmp_path / "landing")


def test_publish_creates_database_replaces_table_and_returns_report(spark, db, source):
    table = f"{db}_new.stats"
    publishing.publish_summary(people(spark, {"country": "gone", "salary": 1.0}), table)
    report = publishing.publish_from_path(spark, source, table)
    assert (report.rows_read, report.group_count, report.source_schema) == (
        4,
        2,
        PEOPLE_SCHEMA,
    )
    assert [tuple(row) for row in report.first_groups] == EXPECTED_SUMMARY
    assert to_multiset(publishing.read_summary(spark, table)) == to_multiset(
        EXPECTED_SUMMARY
    )
    assert all(
        file.endswith(".snappy.parquet")
        for file in read_table(spark, table).inputFiles()
    )


@pytest.mark.parametrize("kind", ["missing", "no files", "no rows"])
def test_publish_checked_rejects_empty_source_before_writing(spark, db, tmp_path, kind):
    if kind == "no files":
        (tmp_path / "source").mkdir()
    elif kind == "no rows":
        write_parquet_file(tmp_path / "source/a.parquet", PEOPLE_SCHEMA, [])
    with pytest.raises(EmptySourceError):
        publishing.publish_checked(spark, str(tmp_path / "source"), f"{db}_new.stats")
    assert (f"{db}_new",) not in to_multiset(list_databases(spark))


def test_publish_checked_retries_failed_stage(spark, db, source):
    with stop_at(rewrites, "insert", error=OSError):
        top_groups = publishing.publish_checked(spark, source, f"{db}.stats")
    assert to_multiset(top_groups) == to_multiset(
        [(1, "B b", None, 1, 60000.0), (2, "A", "MALE", 2, 15.01)]
    )


def test_publish_checked_detects_missing_group(spark, db, source, monkeypatch):
    def lossy_replace_table(df, *args):
        rewrites.replace_table(df.filter("country = 'A'"), *args)

    monkeypatch.setattr(publishing, "replace_table", lossy_replace_table)
    with pytest.raises(DataValidationError):
        publishing.publish_checked(spark, source, f"{db}.stats")


def test_default_retry_policy_stops_after_two_attempts():
    attempts = []

    def failing_stage():
        attempts.append(1)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        RetryPolicy().run("failing", failing_stage)
    assert len(attempts) == 2


def test_refresh_overwrites_only_affected_partitions_and_is_idempotent(
    spark, db, tmp_path
):
    summary_table = f"{db}.stats"
    totals_table = f"{db}.totals"
    new_records = [
        {"country": name, "gender": "MALE", "salary": 0.01} for name in ("A", "New")
    ] + [{"country": "B b"}]
    publishing.refresh_summary(
        people(spark, *SALARY_RECORDS), "first", summary_table, totals_table
    )
    mtimes_before = get_file_mtimes(tmp_path / "db/stats/country=B b")
    with stop_at(publishing, "overwrite_partitions"), pytest.raises(SimulatedCrash):
        publishing.refresh_summary(
            people(spark, *new_records), "second", summary_table, totals_table
        )
    for _ in range(2):
        assert set(
            publishing.refresh_summary(
                people(spark, *new_records), "second", summary_table, totals_table
            )
        ) == {("A",), ("New",)}
        assert to_multiset(
            publishing.read_summary(spark, summary_table)
        ) == to_multiset(
            compute_salary_stats(people(spark, *SALARY_RECORDS, *new_records))
        )
    assert get_file_mtimes(tmp_path / "db/stats/country=B b") == mtimes_before
    assert list_partitions(spark, summary_table).count() == 3


@pytest.mark.parametrize(
    "stage", ["ingest", "replace_table", "require_same_rows", "publish_totals"]
)
def test_warehouse_run_resumes_after_crash_in_any_stage(
    spark, db, source, tmp_path, stage
):
    tables = WarehouseTables.of(db)
    checkpoint_dir = str(tmp_path / "checkpoint")
    with stop_at(warehouse_run, stage), pytest.raises(SimulatedCrash):
        run_warehouse(spark, source, tables, checkpoint_dir)
    write_parquet_file(
        tmp_path / "landing/second.parquet",
        StructType(PEOPLE_SCHEMA.fields[::-1]),
        SALARY_RECORDS[:1],
    )
    run_warehouse(spark, source, tables, checkpoint_dir)
    expected_df = people(spark, *SALARY_RECORDS, SALARY_RECORDS[0])
    assert to_multiset(read_table(spark, tables.flat)) == to_multiset(expected_df)
    assert to_multiset(
        read_table(spark, tables.partitioned).select(PEOPLE_SCHEMA.names)
    ) == to_multiset(expected_df)
    assert to_multiset(publishing.read_summary(spark, tables.summary)) == to_multiset(
        compute_salary_stats(expected_df)
    )


def test_warehouse_run_rebuilds_only_stale_tables(spark, db, source, tmp_path):
    tables = WarehouseTables.of(db)
    checkpoint_dir = str(tmp_path / "checkpoint")
    with stop_at(warehouse_run, "publish_totals"), pytest.raises(SimulatedCrash):
        run_warehouse(spark, source, tables, checkpoint_dir)
    assert run_warehouse(spark, source, tables, checkpoint_dir) == [tables.summary]
    assert run_warehouse(spark, source, tables, checkpoint_dir) == []
    append(people(spark, SALARY_RECORDS[0]), tables.flat)
    assert run_warehouse(spark, source, tables, checkpoint_dir) == [
        tables.partitioned,
        tables.summary,
    ]


def test_schema_mismatch_in_one_file_aborts_entire_load(spark, db, source, tmp_path):
    write_parquet_file(
        tmp_path / "landing/text.parquet", PEOPLE_STRING_SCHEMA, [{"id": "1"}]
    )
    tables = WarehouseTables.of(db)
    with pytest.raises(SchemaMismatchError):
        run_warehouse(spark, source, tables, str(tmp_path / "checkpoint"))
    with pytest.raises(SchemaMismatchError):
        loading.load_files(spark, source, tables.flat)
    assert read_table(spark, tables.flat).count() == 0


def test_load_is_idempotent_only_with_load_id(spark, db, source):
    for load_id, expected_count in ((None, 4), (None, 8), ("x", 12), ("x", 12)):
        loading.load_and_partition(
            spark, source, f"{db}.flat", f"{db}.copy", load_id=load_id
        )
        assert (
            read_table(spark, f"{db}.flat").count()
            == read_table(spark, f"{db}.copy").count()
            == expected_count
        )


def test_load_includes_files_in_subfolders(spark, db, source, tmp_path):
    write_parquet_file(
        tmp_path / "landing/march/late.parquet", PEOPLE_SCHEMA, SALARY_RECORDS[:1]
    )
    run_warehouse(spark, source, WarehouseTables.of(db), str(tmp_path / "checkpoint"))
    loading.load_files(spark, source, f"{db}.people")
    assert read_table(spark, f"{db}.people").count() == 10


def test_employee_lines_are_loaded_or_quarantined_exactly_once(spark, db):
    raw_lines = [
        "id,name,age,city,year,month",
        "1,a,2,b,2024,1",
        "",
        "1,a,2,b,2024,13",
        "1,a,2,b,2024,1",
        "2,,,,2024,2",
    ]
    lines_df = make_df(
        spark,
        RAW_LINES_SCHEMA,
        [
            {"file_name": "f", "line_no": n, "line": line}
            for n, line in enumerate(raw_lines, 1)
        ],
    )
    with stop_at(Storage, "move", 2), pytest.raises(SimulatedCrash):
        loading.load_employee_lines(lines_df, f"{db}.t", f"{db}.bad", "f")
    loading.load_employee_lines(lines_df, f"{db}.t", f"{db}.bad", "f")
    assert to_multiset(read_table(spark, f"{db}.t")) == to_multiset(
        [(1, "a", 2, "b", 2024, 1)] * 2 + [(2, None, None, None, 2024, 2)]
    )
    assert to_multiset(read_table(spark, f"{db}.bad")) == to_multiset(
        [("f", 4, "1,a,2,b,2024,13", "month")]
    )


def test_quarantined_records_preserve_raw_string_values(spark, db):
    raw_df = make_df(
        spark,
        PEOPLE_STRING_SCHEMA,
        [{"id": " +1 ", "salary": "1e3"}, {"id": "2", "salary": " $5"}],
    )
    loading.load_text_people(raw_df, f"{db}.t", f"{db}.bad", "load")
    assert read_table(spark, f"{db}.t").schema == PEOPLE_SCHEMA
    assert to_multiset(
        read_table(spark, f"{db}.t").select("id", "salary")
    ) == to_multiset([(1, 1000.0)])
    rejects_df = read_table(spark, f"{db}.bad").select(
        "id", "salary", "bad_id", "bad_salary"
    )
    assert to_multiset(rejects_df) == to_multiset([("2", " $5", False, True)])


def test_merge_changes_is_idempotent(spark, db):
    save_table(
        people(spark, *SALARY_RECORDS, SALARY_RECORDS[0], {"title": "no id"}), f"{db}.t"
    )
    changes = [
        {"id": 1, "row_no": 1, "title": "old"},
        {"id": 1, "row_no": 2},
        {"id": 9, "row_no": 3},
        {"row_no": 4},
    ]
    changes_df = make_df(spark, LANDED_PEOPLE_SCHEMA, changes)
    with stop_at(rewrites, "_rename", 2), pytest.raises(SimulatedCrash):
        loading.merge_changes(changes_df, f"{db}.t", f"{db}.keyless", "load")
    loading.merge_changes(changes_df, f"{db}.t", f"{db}.keyless", "load")
    assert to_multiset(read_table(spark, f"{db}.t")) == to_multiset(
        people(spark, {"id": 1}, {"id": 9}, *SALARY_RECORDS[1:], {"title": "no id"})
    )
    assert to_multiset(
        read_table(spark, f"{db}.keyless").select("row_no")
    ) == to_multiset([(4,)])


def test_extract_is_row_limited_unpartitioned_and_clustered_by_country(spark, db):
    people_df = people(
        spark,
        *({"country": f"c{n % 5}", "email": f"{n}@example.test"} for n in range(100)),
    )
    save_table(people_df, f"{db}.people")
    loading.extract(spark, f"{db}.people", f"{db}.contacts", max_rows=60)
    contacts_df = read_table(spark, f"{db}.contacts")
    assert contacts_df.count() == 60
    assert to_multiset(contacts_df) <= to_multiset(
        people_df.select("country", "email", "gender")
    )
    country_files_df = contacts_df.select("country", "_metadata.file_path").distinct()
    assert (
        country_files_df.count()
        == country_files_df.select("country").distinct().count()
    )


def test_cli_publishes_summary_and_prints_report(spark, db, source, capsys):
    assert cli.main(["publish", source, f"{db}.stats"]) == 0
    assert "rows read: 4" in capsys.readouterr().out
    assert to_multiset(publishing.read_summary(spark, f"{db}.stats")) == to_multiset(
        EXPECTED_SUMMARY
    )


def test_cli_exits_nonzero_on_missing_source(spark, db, tmp_path, capsys):
    assert (
        cli.main(
            [
                "publish-checked",
                str(tmp_path / "absent"),
                f"{db}.stats",
                "--retries",
                "0",
            ]
        )
        == 1
    )
    assert "is missing" in capsys.readouterr().err
    assert not table_exists(spark, f"{db}.stats")


def test_cli_handles_custom_schema_from_ingest_to_export(spark, db, tmp_path):
    schema_ddl = "id INT, email STRING, gender STRING, country STRING, salary DOUBLE"
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    write_parquet_file(
        tmp_path / "landing/a.parquet", StructType.fromDDL(schema_ddl), SALARY_RECORDS
    )
    (tmp_path / "count.sql").write_text("SELECT count(*) AS n FROM contacts;")
    assert cli.main(["ingest", landing_dir, f"{db}.landed", checkpoint_dir]) == 1
    commands = [
        ["inspect", landing_dir],
        ["manifest", landing_dir],
        ["ingest", landing_dir, f"{db}.landed", checkpoint_dir, "--schema", schema_ddl],
        ["load", landing_dir, db, "--schema", schema_ddl],
        ["merge", landing_dir, f"{db}.people_by_country", "again"],
        ["repair", f"{db}.people", f"{db}.people_by_country"],
        ["extract", f"{db}.people", f"{db}.contacts"],
        ["export", f"{db}.contacts", str(tmp_path / "export")],
        ["sql", str(tmp_path / "count.sql"), db, str(tmp_path / "result")],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    assert read_table(spark, f"{db}.landed").count() == 4
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 4
    assert next((tmp_path / "result").glob("part-*")).read_text() == "n\n4\n"


def test_cli_loads_and_maintains_employees_table(spark, db, tmp_path):
    table = f"{db}.employees"
    for load_id in ("first", "second"):
        (tmp_path / load_id).mkdir()
        (tmp_path / load_id / "staff.csv").write_text(
            "1,a,2,b,2022,1\n2,a,2,b,2024,1\nbroken\n"
        )
        assert cli.main(["load-staff", str(tmp_path / load_id), table, load_id]) == 0
    for command in (
        ["compact", table],
        ["expire", table, "year < 2023"],
        ["dedupe", table],
        ["round-trip", table],
    ):
        assert cli.main(command) == 0
    assert cli.main(["partitions", table]) == 0
    assert to_multiset(read_table(spark, table)) == to_multiset(
        [(2, "a", 2, "b", 2024, 1)]
    )
    assert to_multiset(read_table(spark, f"{table}_rejects")) == to_multiset(
        [("staff.csv", 3, "broken", "field_count")] * 2
    )
    assert cli.main(["verify", table]) == 1
