"""Catalog queries and table and partition maintenance."""

import logging
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.operators.joins import join_null_safe
from stowhouse.operators.reconcile import count_differences
from stowhouse.plans import acceptance
from stowhouse.plans.replicas import repair_replica
from stowhouse.queries.workspace import Workspace, dataset_path
from stowhouse.schemas import COUNTRY_KEYS, EMPLOYEES_SCHEMA, MONTH_KEYS, PEOPLE_SCHEMA
from stowhouse.session import create_local_df, run_concurrently
from stowhouse.sources.parquet import read_parquet
from stowhouse.sources.storage import materialize
from stowhouse.warehouse import catalog, partitions
from stowhouse.warehouse.checks import run_checks
from stowhouse.warehouse.maintenance import (
    compact,
    drop_partitions,
    remove_copies,
    stored_format,
)
from stowhouse.warehouse.scripts import run_script
from stowhouse.warehouse.writers import (
    append,
    append_once,
    write_partitioned_parquet,
    save_table,
)

log = logging.getLogger(__name__)

CODECS = ("snappy", "zstd", "uncompressed")

# Example analyst script: creates a table and a view, then selects the final report.
SUMMARY_REPORT_SCRIPT = """
-- Pay per country; NaN would swallow every maximum.
CREATE TABLE country_pay USING PARQUET AS
SELECT country, count(*) AS records, max(salary) AS highest
FROM people
WHERE country IS NOT NULL AND (salary IS NULL OR NOT isnan(salary))
GROUP BY country;

CREATE TEMPORARY VIEW staff_per_year AS
SELECT year, count(*) AS records, max(age) AS highest
FROM employees
GROUP BY year;

SELECT 'people; by country' AS report, country AS subject, records, highest FROM country_pay
UNION ALL
SELECT 'employees; by year', string(year), records, highest FROM staff_per_year
ORDER BY report, subject;
"""


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a multi-statement SQL script on the people and employees tables and read its CSV output."""
    workspace = Workspace(spark, data_dir)
    workspace.attach("people")
    workspace.attach("employees")
    return run_script(
        spark, SUMMARY_REPORT_SCRIPT, workspace.database, workspace.path("result")
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create two databases that both have a ``records`` table; count each table by unqualified and qualified name."""
    workspace = Workspace(spark, data_dir)
    prefix = f"{workspace.database}_"
    landing_db = f"{prefix}landing"
    reporting_db = f"{prefix}reporting"
    for database in (landing_db, reporting_db):
        catalog.create_database(spark, database, workspace.path(database))
    sources = {
        f"{landing_db}.records": "people",
        f"{reporting_db}.records": "employees",
        f"{reporting_db}.batch": "employees_batch",
    }
    run_concurrently(
        spark,
        [
            partial(save_table, workspace.dataset(name), table)
            for table, name in sources.items()
        ],
    )

    counts = []
    for (database,) in (
        catalog.list_databases(spark)
        .filter(F.col("database_name").startswith(prefix))
        .collect()
    ):
        for _, name in catalog.list_tables(spark, database).collect():
            with catalog.using_database(spark, database):
                unqualified_df = catalog.read_table(spark, name)
            with catalog.using_database(
                spark, reporting_db if database == landing_db else landing_db
            ):
                qualified_df = catalog.read_table(spark, f"{database}.{name}")
            counts.append(
                (
                    database.removeprefix(prefix),
                    name,
                    unqualified_df.count(),
                    qualified_df.count(),
                )
            )
    schema = "database_name string, table_name string, row_count bigint, qualified_count bigint"
    return create_local_df(spark, counts, schema)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three warehouse tables from their source file schemas and return their catalog column metadata."""
    workspace = Workspace(spark, data_dir)
    people_schema, employees_schema = (
        read_parquet(spark, dataset_path(data_dir, name)).schema
        for name in ("people", "employees")
    )
    table_specs = {
        workspace.table("people"): (people_schema, ()),
        workspace.table("people_by_country"): (people_schema, COUNTRY_KEYS),
        workspace.table("employees"): (employees_schema, MONTH_KEYS),
    }
    for table, (schema, partition_keys) in table_specs.items():
        catalog.create_table(spark, table, schema, partition_keys)
    return catalog.describe_columns(spark, list(table_specs))


def verify_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on the partitioned employees table and return one row per check."""
    return run_checks(
        spark, Workspace(spark, data_dir).store_employees(), acceptance.EMPLOYEE_CHECKS
    )


def partition_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and drop a test partition, reporting the state of the employees table before and after each step."""
    return acceptance.run_partition_round_trip(
        spark, Workspace(spark, data_dir).store_employees()
    )


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employee partitions chronologically with their file counts and sizes, without scanning their rows."""
    file_stats_df = partitions.get_partition_file_stats(
        spark, Workspace(spark, data_dir).store_employees()
    )
    partition_name = F.format_string("year=%s/month=%s", *MONTH_KEYS).alias(
        "partition_name"
    )
    return file_stats_df.select(
        *MONTH_KEYS, partition_name, "file_count", "size_bytes"
    ).orderBy(*MONTH_KEYS)


def partition_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee records for September 2024, scanning only that partition."""
    partition_spec = {"year": 2024, "month": 9}
    df, row_count = partitions.read_partition_with_count(
        spark, Workspace(spark, data_dir).store_employees(), partition_spec
    )
    log.info("partition %s has %d rows", partition_spec, row_count)
    return df


def drop_expired_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the employee partitions older than 2023 and return the row count of each remaining partition."""
    table = Workspace(spark, data_dir).store_employees()
    drop_partitions(spark, table, F.col("year") < 2023)
    return partitions.get_partition_row_counts(spark, table)


def operate_table_across_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, append to, expire and rebuild the employees table, reporting its status after each command.

    Every command and every reader opens the warehouse directory under a new database name. This simulates a
    new process, which only sees the state persisted in storage.
    """
    workspace = Workspace(spark, data_dir)
    database_ids = count()

    def reopen_table() -> str:
        database = f"{workspace.database}_{next(database_ids)}"
        catalog.open_database(spark, database, workspace.path("tables"))
        return f"{database}.employees"

    def load(dataset: str, table: str) -> None:
        catalog.create_table(spark, table, EMPLOYEES_SCHEMA, MONTH_KEYS)
        append_once(workspace.dataset(dataset), table, dataset)

    def rebuild(table: str) -> None:
        catalog.drop_table(spark, table)
        load("employees", table)

    commands = {
        "load": partial(load, "employees"),
        "append": partial(load, "employees_batch"),
        "resume": partial(load, "employees_batch"),
        "expire": lambda table: drop_partitions(spark, table, F.col("year") < 2023),
        "rebuild": rebuild,
    }
    status_rows = []
    for name, command in commands.items():
        command(reopen_table())
        status_rows.append((name, *acceptance.get_table_status(spark, reopen_table())))
    size_fields = "partition_count bigint, table_rows bigint"
    check_fields = "checks_passed int, checks_failed int"
    return create_local_df(
        spark,
        status_rows,
        f"command string, {size_fields}, {check_fields}, split_count int",
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees table in four appends and compact it; report rows and before/after file counts per partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("employees")
    num_batches = 4
    employees_df = workspace.dataset("employees")
    catalog.create_table(spark, table, EMPLOYEES_SCHEMA, MONTH_KEYS)
    for batch_index in range(num_batches):
        append(
            employees_df.filter(
                F.pmod(F.xxhash64("id", "name"), num_batches) == batch_index
            ),
            table,
        )

    def get_file_counts(alias: str) -> DataFrame:
        return partitions.get_partition_file_stats(spark, table).select(
            *MONTH_KEYS, F.col("file_count").alias(alias)
        )

    files_before_df = materialize(get_file_counts("files_before"))
    compact(spark, table)
    report_df = join_null_safe(
        partitions.get_partition_row_counts(spark, table), files_before_df, MONTH_KEYS
    )
    return join_null_safe(report_df, get_file_counts("files_after"), MONTH_KEYS)


def dedupe_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the people table without duplicate rows and return its contents."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store("people")
    remove_copies(spark, table)
    return workspace.read(table)


def repair_employee_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the replica table by month partition; return each month's pre-repair status and post-repair row count."""
    workspace = Workspace(spark, data_dir)
    replica_table = workspace.store("employees_replica", MONTH_KEYS)
    status_before_df = repair_replica(
        workspace.dataset("employees"), replica_table
    ).select(*MONTH_KEYS, "status")
    report_df = join_null_safe(
        status_before_df,
        partitions.get_partition_row_counts(spark, replica_table),
        MONTH_KEYS,
        "left",
    )
    return report_df.fillna(0, "row_count")


def recompress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people table with each codec; report the actual codec, size, row count and differences from the source."""
    workspace = Workspace(spark, data_dir)
    people_df = workspace.dataset("people")

    def evaluate_codec(codec: str) -> DataFrame:
        table = workspace.table(f"people_{codec}")
        save_table(people_df, table, compression=codec)
        stored_df = workspace.read(table)
        return stored_format(spark, table).select(
            F.lit(codec).alias("codec"),
            "stored_codec",
            F.lit(stored_df.count()).cast("bigint").alias("row_count"),
            F.lit(count_differences(people_df, stored_df))
            .cast("bigint")
            .alias("differing_rows"),
            "size_bytes",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(evaluate_codec, codec) for codec in CODECS]),
    )


def reattach_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over uncataloged partition directories; count each partition via table and via path."""
    workspace = Workspace(spark, data_dir)
    location = workspace.path("people_by_country")
    table = workspace.table("people_by_country")
    write_partitioned_parquet(workspace.dataset("people"), location, COUNTRY_KEYS)
    catalog.register_external_table(spark, table, location, PEOPLE_SCHEMA, COUNTRY_KEYS)
    table_counts_df = partitions.get_partition_row_counts(
        spark, table
    ).withColumnRenamed("row_count", "table_rows")
    path_counts_df = (
        read_parquet(spark, location, PEOPLE_SCHEMA)
        .groupBy(*COUNTRY_KEYS)
        .agg(F.count("*").alias("path_rows"))
    )
    return join_null_safe(table_counts_df, path_counts_df, COUNTRY_KEYS, "left").fillna(
        0, "path_rows"
    )
