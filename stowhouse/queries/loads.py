"""Queries that load batches into tables and export tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.operators.cleaning import cast_text_people
from stowhouse.operators.layout import read_sorted, write_sorted
from stowhouse.plans import loading
from stowhouse.plans.deliveries import load_deliveries, roll_back
from stowhouse.plans.warehouse_run import WarehouseTables
from stowhouse.queries.workspace import Workspace, dataset_path
from stowhouse.schemas import COUNTRY_KEYS, PEOPLE_SCHEMA
from stowhouse.sources.csv import read_csv, write_csv
from stowhouse.sources.landing import decode_file_name, build_landing_manifest
from stowhouse.warehouse.buckets import (
    bucket_column_name,
    compute_bucket_count,
    with_bucket,
)
from stowhouse.warehouse.lots import create_load_partitioned_table
from stowhouse.warehouse.partitions import get_partition_row_counts, read_partition
from stowhouse.warehouse.rewrites import replace_table
from stowhouse.warehouse.writers import (
    append,
    append_to_partition,
    overwrite_partitions,
    save_table,
)


def input_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size in bytes of each file in the landing directory."""
    manifest = build_landing_manifest(spark, Workspace(spark, data_dir).land_people())
    return manifest.withColumn("file_name", decode_file_name("file_name"))


def load_and_partition_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people file into a flat table, copy it to a table partitioned by country, and return the copy."""
    workspace = Workspace(spark, data_dir)
    flat_table = workspace.table("people")
    partitioned_table = workspace.table("people_by_country")
    loading.load_and_partition(
        spark, dataset_path(data_dir, "people"), flat_table, partitioned_table
    )
    return workspace.read(partitioned_table, PEOPLE_SCHEMA.names)


def append_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing rows to the people table without deduplicating, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store("people")
    loading.load_files(spark, dataset_path(data_dir, "people_landing"), table)
    return workspace.read(table)


def upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landing row for each id into the people table, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("people")
    num_buckets = compute_bucket_count(workspace.dataset("people").count())
    save_table(
        with_bucket(workspace.dataset("people"), "id", num_buckets),
        table,
        [bucket_column_name("id", num_buckets)],
    )
    changes_df = workspace.dataset("people_landing")
    loading.merge_changes(
        changes_df, table, workspace.table("changes_without_id"), "people_landing"
    )
    return workspace.read(table, PEOPLE_SCHEMA.names)


def roll_back_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files, roll back those first seen on 16-31 March 2025, and return the people table."""
    workspace = Workspace(spark, data_dir)
    tables = WarehouseTables.of(workspace.database)
    landing_df = workspace.dataset("people_landing")
    create_load_partitioned_table(spark, tables.flat, PEOPLE_SCHEMA)
    append(
        workspace.dataset("people").withColumn("file_name", F.lit(None).cast("string")),
        tables.flat,
    )
    load_deliveries(landing_df, tables, "people_landing")
    files_df = landing_df.groupBy("file_name").agg(F.min("file_time").alias("begun"))
    rollback_files_df = files_df.filter(
        "begun >= TIMESTAMP_NTZ '2025-03-16' AND begun < TIMESTAMP_NTZ '2025-04-01'"
    )
    roll_back(
        rollback_files_df, tables, workspace.table("files_taken_back"), "late March"
    )
    return workspace.read(tables.flat, PEOPLE_SCHEMA.names)


def replace_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table partitioned by country with the landing rows, and return the row count per partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store("people", COUNTRY_KEYS)
    replace_table(
        workspace.dataset("people_landing").select(*PEOPLE_SCHEMA.names),
        table,
        COUNTRY_KEYS,
    )
    return get_partition_row_counts(spark, table)


def conform_text_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed person records; return the loaded and quarantined rows, typed and with cast failure flags."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("people")
    quarantine_table = workspace.table("people_quarantine")
    loading.load_text_people(
        workspace.dataset("people_text"), table, quarantine_table, "people_text"
    )
    loaded_df = workspace.read(table).withColumns(
        {"bad_id": F.lit(False), "bad_salary": F.lit(False)}
    )
    return loaded_df.unionByName(cast_text_people(workspace.read(quarantine_table)))


def load_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the raw employee files and return the table. Invalid lines are quarantined."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("employees")
    quarantine_table = workspace.table("rejected_lines")
    loading.load_employee_lines(
        workspace.dataset("employees_raw"), table, quarantine_table, "employees_raw"
    )
    return workspace.read(table)


def append_employee_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch to the employee table with dynamic partitioning by month, and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store_employees()
    append(workspace.dataset("employees_batch"), table, verify=True)
    return workspace.read(table)


def insert_static_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert an entire batch into the static partition for April 2025, and return that partition."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store_employees()
    partition_spec = {"year": 2025, "month": 4}
    append_to_partition(workspace.dataset("employees_batch"), table, partition_spec)
    return read_partition(spark, table, partition_spec)


def overwrite_employee_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the month partitions present in a batch, and return the employee table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.store_employees()
    overwrite_partitions(workspace.dataset("employees_batch"), table)
    return workspace.read(table)


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country, email and gender of up to a million people into a new table clustered by country."""
    workspace = Workspace(spark, data_dir)
    loading.extract(spark, workspace.attach("people"), workspace.table("contacts"))
    return workspace.read(workspace.table("contacts"))


def export_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the people table as CSV files, and return the rows read back from them."""
    workspace = Workspace(spark, data_dir)
    write_csv(workspace.dataset("people"), workspace.path("export"))
    return read_csv(spark, workspace.path("export"), PEOPLE_SCHEMA)


def sort_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people table sorted by country and gender, and return each row's position in the files."""
    workspace = Workspace(spark, data_dir)
    write_sorted(
        workspace.dataset("people"), ("country", "gender"), workspace.path("sorted")
    )
    sorted_df = read_sorted(spark, workspace.path("sorted"), PEOPLE_SCHEMA)
    return sorted_df.select("row_position", "id", "country", "gender", "salary")
