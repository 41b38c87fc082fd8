"""Load person files with support for per-file rollback.

The flat table and its partitioned copy store each row's source ``file_name``, which is null for rows loaded otherwise.
Create the flat table with ``lots.create_load_partitioned_table`` so that a rollback leaves other loads untouched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.errors import SchemaMismatchError, WarehouseError
from stowhouse.functions.partition_keys import partition_filter
from stowhouse.operators.salaries import compute_salary_stats
from stowhouse.plans.loading import copy_partitioned
from stowhouse.plans.publishing import publish_summary
from stowhouse.plans.warehouse_run import WarehouseTables
from stowhouse.schemas import COUNTRY_KEYS
from stowhouse.warehouse.catalog import create_table, discover_table, read_table
from stowhouse.warehouse.lots import get_load_schema
from stowhouse.warehouse.maintenance import delete_keys, restate_partitions
from stowhouse.warehouse.partitions import count_rows_by_partition
from stowhouse.warehouse.rewrites import complete_pending_rewrite, open_table_for_write
from stowhouse.warehouse.writers import append_once, is_load_committed


def load_deliveries(
    landed_df: DataFrame, tables: WarehouseTables, load_id: str
) -> None:
    """Append files not yet in the flat table, then rebuild the partitioned copy and publish the summary.

    A rolled-back file is reloaded by a load with a new ``load_id``.
    """
    spark = landed_df.sparkSession
    columns = get_load_schema(open_table_for_write(spark, tables.flat)).names
    loaded_files_df = read_table(spark, tables.flat).select("file_name").distinct()
    append_once(
        landed_df.join(loaded_files_df, "file_name", "left_anti").select(*columns),
        tables.flat,
        load_id,
    )
    copy_partitioned(spark, tables.flat, tables.partitioned)
    publish_summary(read_table(spark, tables.flat), tables.summary)


def roll_back(
    files_df: DataFrame, tables: WarehouseTables, record: str, request_id: str
) -> DataFrame:
    """Delete the rows loaded from the given files (``file_name``) and return the ``row_count`` per file.

    Planned deletions are first logged per file and country to the audit table ``record``, which drives all later
    steps. ``<record>_requests`` tracks the requested files and completed steps. This makes requests idempotent:
    retrying an interrupted one completes it, and a finished one deletes nothing more, even if its files were reloaded.
    Reusing a ``request_id`` for different files raises an error. In the flat table, only the load partitions holding
    the files are rewritten, or the whole table if it is not partitioned by load. In the partitioned copy and summary,
    if they exist, only the affected countries are rewritten. Files that are not loaded are skipped.
    """
    spark = files_df.sparkSession
    requests_table = f"{record}_requests"
    request_filter = F.col("request_id") == request_id
    if "file_name" not in open_table_for_write(spark, tables.flat).schema.names:
        raise SchemaMismatchError(
            f"{tables.flat} does not say from which file its rows come"
        )
    file_names_df = files_df.select("file_name").dropna().distinct()

    def save_state(state: str) -> None:
        state_df = file_names_df.withColumns(
            {"request_id": F.lit(request_id), "state": F.lit(state)}
        )
        create_table(spark, requests_table, state_df.schema)
        append_once(state_df, requests_table, f"{state} {request_id}")

    save_state("asked")
    requested_df = (
        read_table(spark, requests_table)
        .filter(request_filter & (F.col("state") == "asked"))
        .select("file_name")
    )
    if (
        not requested_df.subtract(file_names_df)
        .union(file_names_df.subtract(requested_df))
        .isEmpty()
    ):
        raise WarehouseError(f"request {request_id} has named other files")

    to_delete_df = read_table(spark, tables.flat).join(
        requested_df, "file_name", "left_semi"
    )
    counts_df = to_delete_df.groupBy("file_name", *COUNTRY_KEYS).agg(
        F.count("*").alias("row_count")
    )
    counts_df = counts_df.withColumn("request_id", F.lit(request_id))
    create_table(spark, record, counts_df.schema)
    append_once(counts_df, record, request_id)
    audit_df = read_table(spark, record).filter(request_filter)
    for state, step in (
        ("removed", _delete_rows_by_file),
        ("finished", _restate_summary),
    ):
        if (
            not is_load_committed(spark, requests_table, f"{state} {request_id}")
            and not audit_df.isEmpty()
        ):
            step(audit_df, tables)
        save_state(state)
    return audit_df.groupBy("file_name").agg(F.sum("row_count").alias("row_count"))


def _delete_rows_by_file(taken: DataFrame, tables: WarehouseTables) -> None:
    # Delete from the copy directly. Rebuilding it from the flat table would add rows that the next run appends again.
    for table in (tables.flat, tables.partitioned):
        if _recover_and_check_exists(taken.sparkSession, table):
            delete_keys(taken.select("file_name"), table)


def _restate_summary(taken: DataFrame, tables: WarehouseTables) -> None:
    spark = taken.sparkSession
    affected_countries = count_rows_by_partition(taken, COUNTRY_KEYS)
    if _recover_and_check_exists(spark, tables.summary):
        remaining_df = read_table(spark, tables.flat).filter(
            partition_filter(COUNTRY_KEYS, affected_countries)
        )
        restate_partitions(
            compute_salary_stats(remaining_df), tables.summary, affected_countries
        )


def _recover_and_check_exists(spark: SparkSession, table: str) -> bool:
    return complete_pending_rewrite(spark, table) or discover_table(spark, table)
