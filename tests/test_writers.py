"""Tests for table writes: column resolution by name, validation, crash recovery and idempotency."""

import pytest
from pyspark.sql import functions as F

from stowhouse.errors import (
    DataValidationError,
    SchemaMismatchError,
    TooManyPartitionsError,
    WarehouseError,
)
from stowhouse.schemas import EMPLOYEES_SCHEMA, MONTH_KEYS, PEOPLE_SCHEMA
from stowhouse.session import session_settings
from stowhouse.sources.storage import Storage
from stowhouse.warehouse import inserts, rewrites, writers
from stowhouse.warehouse.catalog import (
    register_external_table,
    create_database,
    create_table,
    describe_table,
    list_tables,
    read_table,
    table_exists,
)
from stowhouse.warehouse.partitions import list_partitions
from stowhouse.warehouse.rewrites import replace_table, rewrite_table
from stowhouse.warehouse.writers import (
    append,
    append_once,
    append_to_partition,
    overwrite_partitions,
    write_partitioned_parquet,
    save_table,
)
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_file_mtimes,
    employees,
    people,
    stop_at,
)

ROWS = [(1, 2024, 1), (2, 2024, 2), (3, 2024, None), (4, None, None)]


def stored(spark, table):
    return to_multiset(read_table(spark, table).select("id", "year", "month"))


@pytest.fixture
def table(spark, db):
    save_table(employees(spark, *ROWS), f"{db}.t", MONTH_KEYS)
    return f"{db}.t"


def test_append_resolves_columns_by_name_not_position(spark, db):
    record = {name: name for name in PEOPLE_SCHEMA.names} | {"id": 1, "salary": 2.0}
    create_table(spark, f"{db}.t", PEOPLE_SCHEMA, ["country"])
    append(people(spark, record).select(PEOPLE_SCHEMA.names[::-1]), f"{db}.t")
    assert read_table(spark, f"{db}.t").first().asDict() == record


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("age"),
        lambda df: df.withColumn("x", F.lit(1)),
        lambda df: df.withColumn("id", F.lit("1")),
    ],
)
def test_append_rejects_schema_mismatch(spark, table, spoil):
    with pytest.raises(SchemaMismatchError):
        append(spoil(employees(spark, (9, 2024, 1))), table)
    assert stored(spark, table) == to_multiset(ROWS)


def test_partitioned_writes_enforce_partition_limit_before_writing(
    spark, db, table, tmp_path
):
    over_limit_df = employees(spark, *((n, n, 1) for n in range(2001)))
    mtimes_before = get_file_mtimes(tmp_path)
    write_fns = [
        lambda: append(over_limit_df, table),
        lambda: append_once(over_limit_df, table, "load"),
        lambda: overwrite_partitions(over_limit_df, table),
        lambda: replace_table(over_limit_df, table, MONTH_KEYS),
        lambda: save_table(over_limit_df, f"{db}.other", MONTH_KEYS),
        lambda: write_partitioned_parquet(
            over_limit_df, str(tmp_path / "folder"), MONTH_KEYS
        ),
    ]
    for write_fn in write_fns:
        with pytest.raises(TooManyPartitionsError):
            write_fn()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert [row.table_name for row in list_tables(spark, db).collect()] == ["t"]


def test_partition_limit_is_inclusive_and_counts_null_and_empty_as_one(spark, db):
    df = people(spark, {"country": None}, {"country": ""}, {"country": "A"})
    with pytest.raises(TooManyPartitionsError):
        save_table(df, f"{db}.t", ["country"], max_partitions=1)
    save_table(df, f"{db}.t", ["country"], max_partitions=2)
    assert to_multiset(list_partitions(spark, f"{db}.t")) == to_multiset(
        [(None,), ("A",)]
    )


def test_save_table_fails_if_table_exists(spark, table):
    with pytest.raises(WarehouseError, match="already exists"):
        save_table(employees(spark, (9, 2024, 1)), table, MONTH_KEYS)


def test_append_keeps_existing_files_and_registers_new_partitions(
    spark, table, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    new_rows = [(5, 2024, 1), (6, 2025, 1), (7, None, None)]
    append(employees(spark, *new_rows), table, verify=True)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert stored(spark, table) == to_multiset(ROWS + new_rows)
    assert list_partitions(spark, table).count() == 5


def test_append_with_verify_detects_missing_rows(spark, table, monkeypatch):
    monkeypatch.setattr(
        writers, "insert", lambda df, name: inserts.insert(df.filter("id != 5"), name)
    )
    with pytest.raises(DataValidationError):
        append(employees(spark, (5, 2024, 1), (6, 2024, 1)), table, verify=True)


def test_static_partition_overrides_row_values_and_is_created_for_empty_input(
    spark, table
):
    append_to_partition(
        employees(spark, (5, 1999, 9)), table, {"month": 1, "year": 2024}
    )
    append_to_partition(employees(spark), table, {"year": 2030, "month": None})
    assert stored(spark, table) == to_multiset([*ROWS, (5, 2024, 1)])
    assert (2030, None) in to_multiset(list_partitions(spark, table))
    with pytest.raises(ValueError):
        append_to_partition(employees(spark), table, {"year": 2030})


def test_overwrite_partitions_preserves_other_partitions(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "db/t/year=2024/month=2")
    batch = [(5, 2024, 1), (6, None, None), (7, 2025, 1)]
    for rows in (batch, batch, []):
        overwrite_partitions(employees(spark, *rows), table)
        assert stored(spark, table) == to_multiset(
            [*batch, (2, 2024, 2), (3, 2024, None)]
        )
    assert get_file_mtimes(tmp_path / "db/t/year=2024/month=2") == mtimes_before
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", None) is None


def test_skewed_partition_is_split_across_tasks(spark, db, tmp_path):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 20) AS k"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        save_table(df, f"{db}.t", ["k"])
    assert len(get_file_mtimes(tmp_path / "db/t/k=__HIVE_DEFAULT_PARTITION__")) > 1
    assert len(get_file_mtimes(tmp_path / "db/t/k=1")) == 1
    assert read_table(spark, f"{db}.t").count() == 90_000


@pytest.mark.parametrize(("step", "call"), [("touch", 1), ("move", 1), ("move", 2)])
def test_append_once_recovers_from_crash_without_duplicates(spark, table, step, call):
    batch = [(5, 2024, 1), (6, 2025, 1), (7, None, 3)]
    with stop_at(Storage, step, call), pytest.raises(SimulatedCrash):
        append_once(employees(spark, *batch), table, "a/load 1")
    for _ in range(2):
        append_once(employees(spark, *batch), table, "a/load 1")
        assert stored(spark, table) == to_multiset(ROWS + batch)
    append_once(employees(spark, *batch), table, "another load")
    assert stored(spark, table) == to_multiset(ROWS + batch + batch)


@pytest.mark.parametrize("external", [False, True])
def test_replace_table_removes_stale_partitions_from_catalog_and_storage(
    spark, db, tmp_path, external
):
    table_name = f"{db}.t"
    table_dir = tmp_path / ("elsewhere" if external else "db/t")
    original_df = people(
        spark, {"id": 1, "country": "gone"}, {"id": 2, "country": "a b/c%"}
    )
    if external:
        write_partitioned_parquet(original_df, str(table_dir), ["country"])
        register_external_table(
            spark, table_name, str(table_dir), PEOPLE_SCHEMA, ["country"]
        )
    else:
        save_table(original_df, table_name, ["country"])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        replace_table(
            people(spark, {"id": 3, "country": "a b/c%"}, {"id": 4}),
            table_name,
            ["country"],
        )
    assert to_multiset(
        read_table(spark, table_name).select("id", "country")
    ) == to_multiset([(3, "a b/c%"), (4, None)])
    assert to_multiset(list_partitions(spark, table_name)) == to_multiset(
        [("a b/c%",), (None,)]
    )
    assert len(get_file_mtimes(table_dir)) == len(get_file_mtimes(tmp_path)) == 2


def test_failed_replace_preserves_existing_data(spark, db, table):
    failing_df = read_table(spark, table).withColumn(
        "name", F.raise_error(F.lit("made-up failure")).cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(failing_df, table, MONTH_KEYS)
    assert stored(spark, table) == to_multiset(ROWS)
    assert list_tables(spark, db).count() == 1


@pytest.mark.parametrize(
    ("step", "call"), [("insert", 1), ("_rename", 1), ("_drop", 1), ("_rename", 2)]
)
def test_rewrite_recovers_from_crash_at_any_step_without_data_loss(
    spark, table, step, call
):
    def transform(df):
        return df.filter("id != 1")

    with stop_at(rewrites, step, call), pytest.raises(SimulatedCrash):
        rewrite_table(spark, table, transform)
    rewrite_table(spark, table, transform)
    assert stored(spark, table) == to_multiset(ROWS[1:])
    assert not table_exists(spark, f"{table}__next")


def test_append_after_interrupted_rewrite_is_preserved(spark, table):
    with stop_at(rewrites, "_rename", 2), pytest.raises(SimulatedCrash):
        rewrite_table(spark, table, lambda df: df)
    create_table(spark, table, EMPLOYEES_SCHEMA, MONTH_KEYS)
    append(employees(spark, (5, 2024, 1)), table)
    assert stored(spark, table) == to_multiset([*ROWS, (5, 2024, 1)])


def test_rewrite_preserves_partitioning_and_compression(spark, db):
    save_table(employees(spark, *ROWS), f"{db}.t", MONTH_KEYS, compression="zstd")
    metadata_before = describe_table(spark, f"{db}.t")
    rewrite_table(spark, f"{db}.t", lambda df: df)
    assert describe_table(spark, f"{db}.t") == metadata_before
    assert (metadata_before.partition_by, metadata_before.compression) == (
        MONTH_KEYS,
        "zstd",
    )


def test_tables_are_recovered_from_storage_after_catalog_loss(
    spark, db, table, tmp_path
):
    # A second database at the same location has no registered tables, simulating a new application's empty catalog.
    create_database(spark, f"{db}_later", str(tmp_path / "db"))
    create_table(spark, f"{db}_later.t", EMPLOYEES_SCHEMA, MONTH_KEYS)
    assert stored(spark, f"{db}_later.t") == to_multiset(ROWS)

    create_database(spark, f"{db}_again", str(tmp_path / "db"))
    with pytest.raises(WarehouseError, match="already exists"):
        save_table(employees(spark, *ROWS), f"{db}_again.t", MONTH_KEYS)

    create_database(spark, f"{db}_last", str(tmp_path / "db"))
    replace_table(employees(spark, (9, 2030, 1)), f"{db}_last.t", MONTH_KEYS)
    assert stored(spark, f"{db}_last.t") == to_multiset([(9, 2030, 1)])
    assert len(get_file_mtimes(tmp_path)) == 1


@pytest.mark.parametrize(
    ("rewrite", "step", "call"),
    [
        (
            lambda spark, table: rewrites.rewrite_partitions(
                read_table(spark, table).distinct(), table
            ),
            "move_files",
            1,
        ),
    ],
)
def test_new_application_completes_interrupted_rewrite_without_metastore(
    spark, db, table, tmp_path, rewrite, step, call
):
    append(employees(spark, *ROWS), table)
    with stop_at(rewrites, step, call), pytest.raises(SimulatedCrash):
        rewrite(spark, table)

    create_database(spark, f"{db}_later", str(tmp_path / "db"))
    recovered_table = f"{db}_later.t"
    create_table(spark, recovered_table, EMPLOYEES_SCHEMA, MONTH_KEYS)
    for _ in range(2):
        append(employees(spark, (5, 2024, 1)), recovered_table)
    assert stored(spark, recovered_table) == to_multiset(ROWS + [(5, 2024, 1)] * 2)
    rewrite(spark, recovered_table)
    assert stored(spark, recovered_table) == to_multiset([*ROWS, (5, 2024, 1)])


def test_replace_table_succeeds_after_crash_without_metastore(
    spark, db, table, tmp_path
):
    with stop_at(rewrites, "_rename", 2), pytest.raises(SimulatedCrash):
        replace_table(employees(spark, (8, 2029, 1)), table, MONTH_KEYS)
    create_database(spark, f"{db}_later", str(tmp_path / "db"))
    replace_table(employees(spark, (9, 2030, 1)), f"{db}_later.t", MONTH_KEYS)
    append(employees(spark, (9, 2030, 2)), f"{db}_later.t")
    assert stored(spark, f"{db}_later.t") == to_multiset([(9, 2030, 1), (9, 2030, 2)])
