"""Incremental refresh of a derived table, processing only the new files in its source.

Appending to a table only adds files, so a derived table logs the source files it has processed. Unlogged files
form the next increment, and a logged file that no longer exists means the source was rewritten. The log is stored
in the derived table's directory, so it persists across applications and is removed by a drop or a replacement.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowhouse.functions.names import quote_table
from stowhouse.session import create_local_df
from stowhouse.sources.storage import Storage, list_files, escape_glob
from stowhouse.warehouse.catalog import TableInfo, discover_table, read_table
from stowhouse.warehouse.rewrites import open_table_for_write

_FILES_SCHEMA = "path string, size_bytes long"
_APPLIED_MARKER = "_APPLIED"


class ProcessedFileLog:
    """A log of a job's input files (``path``, ``size_bytes``), stored in ``log_dir`` as one step per batch."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._storage = Storage(spark, log_dir)

    def steps(self) -> list[str]:
        return self._storage.find(self._folder, "step-*")

    def open_steps(self) -> list[str]:
        """Return the steps that are recorded but not yet marked as applied."""
        applied = {
            marker.partition("/")[0]
            for marker in self._storage.find(self._folder, f"step-*/{_APPLIED_MARKER}")
        }
        return [step for step in self.steps() if step not in applied]

    def files(self, *steps: str) -> DataFrame:
        """Return the files recorded in the given steps, or in all steps if none are given."""
        step_dirs = [
            escape_glob(f"{self._folder}/{step}") for step in steps or self.steps()
        ]
        return (
            self._spark.read.schema(_FILES_SCHEMA).json(step_dirs)
            if step_dirs
            else create_local_df(self._spark, [], _FILES_SCHEMA)
        )

    def unknown(self, files_df: DataFrame) -> DataFrame:
        """Return the files in ``files_df`` that are not recorded in any step."""
        return files_df.join(self.files(), files_df.columns, "left_anti")

    def record(self, files_df: DataFrame, applied: bool = False) -> None:
        """Atomically record ``files_df`` as a new step."""
        step_id = uuid.uuid4().hex
        staging_dir = f"{self._folder}/draft-{step_id}"
        files_df.write.json(staging_dir)
        if applied:
            self._storage.touch(f"{staging_dir}/{_APPLIED_MARKER}")
        self._storage.move(staging_dir, f"{self._folder}/step-{step_id}")

    def confirm(self, step: str) -> None:
        self._storage.touch(f"{self._folder}/{step}/{_APPLIED_MARKER}")


def follow(
    spark: SparkSession,
    source: str,
    target: str,
    full_refresh: Callable[[DataFrame], object],
    apply_increment: Callable[[DataFrame, str], object],
) -> bool:
    """Refresh ``target`` from ``source``, and return whether there was anything to process.

    ``apply_increment(df, load_id)`` receives the rows appended to the source since the last call. It must be
    idempotent: after an interruption it receives the same rows and ``load_id`` again, regardless of later appends.
    ``full_refresh(df)`` must replace the target. It receives all source rows if the target is missing, was
    replaced by another writer, or contains rows from a file that is no longer in the source.
    """
    source_info = open_table_for_write(spark, source)
    source_files_df = list_files(spark, source_info.location)
    file_log = (
        _get_processed_file_log(spark, target)
        if discover_table(spark, target)
        else None
    )
    if not (
        file_log
        and file_log.steps()
        and file_log.files()
        .join(source_files_df, source_files_df.columns, "left_anti")
        .isEmpty()
    ):
        spark.catalog.refreshTable(quote_table(source))
        full_refresh(read_table(spark, source))
        _get_processed_file_log(spark, target).record(source_files_df, applied=True)
        return True

    if not (new_files_df := file_log.unknown(source_files_df)).isEmpty():
        file_log.record(new_files_df)
    pending_steps = file_log.open_steps()
    for step in pending_steps:
        apply_increment(_read_table_files(file_log.files(step), source_info), step)
        file_log.confirm(step)
    return bool(pending_steps)


def _get_processed_file_log(spark: SparkSession, table: str) -> ProcessedFileLog:
    return ProcessedFileLog(
        spark, f"{open_table_for_write(spark, table).location}/_sources"
    )


def _read_table_files(files_df: DataFrame, table: TableInfo) -> DataFrame:
    """Read the given data files of a table. Their paths are collected to the driver, as for any file scan."""
    paths = [escape_glob(file.path) for file in files_df.select("path").collect()]
    return (
        files_df.sparkSession.read.schema(table.schema)
        .option("basePath", table.location)
        .parquet(*paths)
    )
