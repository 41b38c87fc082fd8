"""Streaming jobs that maintain small summary tables. They use no watermark, so late rows are always counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.partition_keys import partition_filter
from stowhouse.operators.cleaning import is_complete
from stowhouse.operators.headcounts import count_by
from stowhouse.operators.lines import get_valid_employees
from stowhouse.operators.salaries import compute_salary_stats
from stowhouse.schemas import MONTH_KEYS
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.streaming.runner import SMALL_STATE_SETTINGS, process_available_batches
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.partitions import count_rows_by_partition
from stowhouse.warehouse.rewrites import replace_table
from stowhouse.warehouse.writers import append_once, overwrite_partitions


def write_running_totals(totals: DataFrame, table: str, checkpoint: str) -> None:
    """Overwrite ``table`` with the running totals of a low-cardinality streaming aggregation after each batch."""
    create_table(totals.sparkSession, table, totals.schema)
    process_available_batches(
        totals,
        checkpoint,
        lambda batch, _: replace_table(batch, table),
        "complete",
        SMALL_STATE_SETTINGS,
    )


def update_salary_stats(landed: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain salary statistics over all landed person rows."""
    write_running_totals(compute_salary_stats(landed), table, checkpoint)


def update_daily_intake(landed: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain counts of files, rows and usable rows for each day on which the source wrote them.

    The stream is stateless. Each batch appends its counts per day and file to ``<table>_files``, then
    re-aggregates the affected days from that table. Both tables are partitioned by day.
    """
    partition_keys = ("intake_date",)
    file_stats_table = f"{table}_files"

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(F.to_date("file_time").alias("intake_date"), "file_name")
        return grouped.agg(
            F.count("*").alias("rows"), F.count_if(is_complete()).alias("usable")
        )

    def aggregate_by_day(file_stats: DataFrame) -> DataFrame:
        return file_stats.groupBy(*partition_keys).agg(
            F.countDistinct("file_name").alias("file_count"),
            F.sum("rows").alias("row_count"),
            F.sum("usable").alias("usable_rows"),
        )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with scratch_folder(batch.sparkSession, "intake") as scratch:
            file_stats = materialize(aggregate_by_file(batch), scratch)
            append_once(file_stats, file_stats_table, load_id)
            is_affected = partition_filter(
                partition_keys, count_rows_by_partition(file_stats, partition_keys)
            )
        overwrite_partitions(
            aggregate_by_day(
                read_table(batch.sparkSession, file_stats_table).filter(is_affected)
            ),
            table,
        )

    create_table(
        landed.sparkSession,
        file_stats_table,
        aggregate_by_file(landed).schema,
        partition_keys,
    )
    create_table(
        landed.sparkSession,
        table,
        aggregate_by_day(aggregate_by_file(landed)).schema,
        partition_keys,
    )
    process_available_batches(landed, checkpoint, write_batch)


def update_monthly_headcount(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the count of valid employee records per year and month."""
    write_running_totals(
        count_by(get_valid_employees(lines), MONTH_KEYS), table, checkpoint
    )
