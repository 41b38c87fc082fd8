"""End-to-end warehouse pipeline: landing folder, flat table, partitioned copy and salary summary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowhouse.functions.partition_keys import normalize_partition_keys
from stowhouse.operators.cleaning import clean_people
from stowhouse.operators.reconcile import require_same_rows
from stowhouse.operators.salaries import compute_salary_totals
from stowhouse.plans.publishing import publish_totals, republish_countries
from stowhouse.plans.stages import RetryPolicy
from stowhouse.schemas import (
    COUNTRY_KEYS,
    LOAD_PARTITION_COLUMN,
    PEOPLE_SCHEMA,
    PROVENANCE_SCHEMA,
    get_payload_schema,
)
from stowhouse.sources.landing import stream_landing
from stowhouse.sources.parquet import validate_file_schemas
from stowhouse.sources.storage import list_files, materialize, scratch_folder
from stowhouse.streaming.ingest import ingest
from stowhouse.warehouse.catalog import (
    create_database_for_table,
    create_table,
    read_table,
)
from stowhouse.warehouse.increments import ProcessedFileLog, follow
from stowhouse.warehouse.lots import get_load_schema
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table
from stowhouse.warehouse.writers import append_once


@dataclass(frozen=True)
class WarehouseTables:
    """Names of the tables maintained by the pipeline."""

    flat: str
    partitioned: str
    summary: str

    @classmethod
    def of(cls, database: str) -> "WarehouseTables":
        """Return the default table names in ``database``."""
        return cls(
            f"{database}.people",
            f"{database}.people_by_country",
            f"{database}.salary_stats_by_country",
        )

    @property
    def totals(self) -> str:
        """Name of the table of per-load partial aggregates used to compute the summary."""
        return f"{self.summary}_totals"


def run_warehouse(
    spark: SparkSession,
    landing: str,
    tables: WarehouseTables,
    checkpoint: str,
    retry: RetryPolicy = RetryPolicy(),
    layout: StructType = PEOPLE_SCHEMA,
) -> list[str]:
    """Ingest new files from ``landing``, then refresh the partitioned copy and the summary.

    Both are fully rebuilt on the first run and after the flat table is rewritten. Other runs are incremental:
    they validate, copy, verify and aggregate only the new rows, and overwrite only the affected country partitions
    of the summary. Rerun the job to resume after an interruption at any point. A missing flat table is created
    with the schema ``layout``. Returns the names of the downstream tables (copy and summary) that changed.
    """
    create_database_for_table(spark, tables.flat)
    create_table(spark, tables.flat, layout)
    retry.run("load", lambda: _load_new_files(spark, landing, tables.flat, checkpoint))
    stages = {
        tables.partitioned: _update_partitioned_copy,
        tables.summary: _update_summary,
    }
    return [
        table
        for table, stage in stages.items()
        if retry.run(f"update {table}", lambda: stage(spark, tables))
    ]


def _load_new_files(
    spark: SparkSession, landing: str, flat: str, checkpoint: str
) -> None:
    """Ingest new files only if all of them match the table schema. Footers of already loaded files are not reread."""
    schema = get_load_schema(open_table_for_write(spark, flat))
    file_log = ProcessedFileLog(spark, f"{checkpoint}/loaded")
    with scratch_folder(spark, "landed") as scratch:
        pending_files_df = materialize(
            file_log.unknown(list_files(spark, landing)), scratch
        )
        validate_file_schemas(pending_files_df, schema, PROVENANCE_SCHEMA.names)
        ingest(
            stream_landing(spark, landing, get_payload_schema(schema)).select(
                *schema.names
            ),
            flat,
            checkpoint,
        )
        if not pending_files_df.isEmpty():
            file_log.record(pending_files_df, applied=True)


def _update_partitioned_copy(spark: SparkSession, tables: WarehouseTables) -> bool:
    def rebuild(people_df: DataFrame) -> None:
        people_df = people_df.drop(LOAD_PARTITION_COLUMN)
        replace_table(people_df, tables.partitioned, COUNTRY_KEYS)
        require_same_rows(
            normalize_partition_keys(people_df, COUNTRY_KEYS),
            read_table(spark, tables.partitioned),
            tables.partitioned,
        )

    def append_increment(people_df: DataFrame, load_id: str) -> None:
        append_once(
            people_df.drop(LOAD_PARTITION_COLUMN),
            tables.partitioned,
            load_id,
            verify=True,
        )

    return follow(spark, tables.flat, tables.partitioned, rebuild, append_increment)


def _update_summary(spark: SparkSession, tables: WarehouseTables) -> bool:
    follow(
        spark,
        tables.flat,
        tables.totals,
        lambda people_df: replace_table(
            compute_salary_totals(clean_people(people_df)), tables.totals
        ),
        lambda people_df, load_id: append_once(
            compute_salary_totals(clean_people(people_df)), tables.totals, load_id
        ),
    )
    return follow(
        spark,
        tables.totals,
        tables.summary,
        lambda totals_df: publish_totals(totals_df, tables.summary),
        lambda new_totals_df, _: republish_countries(
            read_table(spark, tables.totals), new_totals_df, tables.summary
        ),
    )
