"""Ingest a landing folder, rejecting files that are corrupt or do not match the table schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.schemas import (
    PROVENANCE_SCHEMA,
    find_schema_mismatches,
    get_column_types,
    get_payload_schema,
)
from stowhouse.session import create_local_df, get_task_count
from stowhouse.sources.landing import list_landing_files, with_provenance
from stowhouse.sources.parquet import find_corrupt_files, read_footers
from stowhouse.sources.storage import escape_glob, materialize, scratch_folder
from stowhouse.warehouse.catalog import create_table, read_table, get_table_uid
from stowhouse.warehouse.rewrites import open_table_for_write
from stowhouse.warehouse.writers import append_once, is_load_committed

# Maximum number of files per step, which bounds the list of paths collected to the driver.
FILES_PER_STEP = 100_000

_UPLOAD_SCHEMA = "file_name string, size_bytes bigint, modified bigint, path string"
_SCHEMA_MISMATCH_SCHEMA = (
    "columns array<array<string>>, column_name string, reason string"
)
INTAKE_LOG_SCHEMA = f"{_UPLOAD_SCHEMA}, status string, column_name string, reason string, load_run int, step int"


class IntakeReport(NamedTuple):
    """Number of files loaded and rejected by a run."""

    loaded: int
    refused: int


def load_valid_files(
    spark: SparkSession, landing: str, table: str, record: str
) -> IntakeReport:
    """Load each new, valid file into ``table`` in full and log every file's status to the ``record`` table.

    Columns are matched by name, and 32-bit integers are widened. A file is marked 'refused', with one log row per
    error, if it is empty, truncated or corrupt, or has a missing or extra column or any other type mismatch.
    Rejected files stay in place, do not block other files, and are revalidated once their size or modification time
    changes. All other files are marked 'accepted' and then 'loaded'; a loaded file name is never loaded again.
    Provenance columns and ``load_run``, which counts the runs that found new files, are populated if the table has them.

    Safe to rerun after an interruption: a fully written load is finalized, and any other load is restarted.
    """
    create_table(spark, record, StructType.fromDDL(INTAKE_LOG_SCHEMA))
    table_schema = open_table_for_write(spark, table).schema
    payload_schema = get_payload_schema(table_schema, "load_run")
    last_run, step = (
        max_value or 0
        for max_value in read_table(spark, record)
        .agg(F.max("load_run"), F.max("step"))
        .first()
    )
    _commit_step(spark, table, record, step)
    current_run = F.lit(last_run + 1)

    with scratch_folder(spark, "intake") as scratch:
        while not (
            files_df := materialize(
                _find_pending_files(spark, landing, record).limit(FILES_PER_STEP),
                scratch,
            )
        ).isEmpty():
            step += 1
            validation_df = _validate_files(
                files_df, payload_schema, scratch
            ).withColumns({"load_run": current_run, "step": F.lit(step)})
            append_once(validation_df, record, f"judged-{step}")
            if paths := [
                escape_glob(file.path)
                for file in _get_accepted_files(spark, record, step)
                .select("path")
                .collect()
            ]:
                df = spark.read.schema(
                    StructType(PROVENANCE_SCHEMA.fields + payload_schema.fields)
                ).parquet(*paths)
                df = with_provenance(df, landing, payload_schema).withColumn(
                    "load_run", current_run
                )
                append_once(
                    df.select(*table_schema.names),
                    table,
                    _build_load_id(spark, record, step),
                )
                _commit_step(spark, table, record, step)

    count_exprs = (
        F.countDistinct(F.when(F.col("status") == status, F.col("file_name")))
        for status in IntakeReport._fields
    )
    return IntakeReport(
        *read_table(spark, record)
        .filter(F.col("load_run") == current_run)
        .agg(*count_exprs)
        .first()
    )


def get_unresolved_rejections(spark: SparkSession, record: str) -> DataFrame:
    """Return ``file_name``, ``column_name`` and ``reason`` for files whose latest upload was rejected."""
    log_df = read_table(spark, record)
    latest_df = log_df.join(
        log_df.groupBy("file_name").agg(F.max("step").alias("step")),
        ["file_name", "step"],
    )
    return latest_df.filter("status = 'refused'").select(
        "file_name", "column_name", "reason"
    )


def _find_pending_files(spark: SparkSession, landing: str, record: str) -> DataFrame:
    log_df = read_table(spark, record)
    unloaded_df = list_landing_files(spark, landing).join(
        log_df.filter("status = 'loaded'"), "file_name", "left_anti"
    )
    return unloaded_df.join(
        log_df.filter("status = 'refused'"),
        ["file_name", "size_bytes", "modified"],
        "left_anti",
    )


def _validate_files(
    files_df: DataFrame, payload_schema: StructType, scratch: str
) -> DataFrame:
    """Return ``files_df`` with a ``status`` and one row per error. Only files with a matching footer schema are fully scanned."""
    footers_df = materialize(
        read_footers(
            files_df.repartition(get_task_count(files_df.sparkSession), "path")
        ),
        scratch,
    )
    known_types = get_column_types(PROVENANCE_SCHEMA) | get_column_types(payload_schema)

    def find_schema_errors(file_schema: list[list[str]]) -> list[tuple[str, str]]:
        actual_types = dict(file_schema)
        column_names = [name for name, _ in file_schema]
        expected_types = {
            name: data_type
            for name, data_type in known_types.items()
            if name in actual_types or name in payload_schema.names
        }
        duplicate_errors = [
            (name, "occurs twice")
            for name in actual_types
            if column_names.count(name) > 1
        ]
        return (
            find_schema_mismatches(actual_types, expected_types, widen=True)
            + duplicate_errors
        )

    file_schemas = [
        row.columns
        for row in footers_df.select("columns").dropna().distinct().collect()
    ]
    mismatches = [
        (file_schema, *error)
        for file_schema in file_schemas
        for error in find_schema_errors(file_schema)
    ]
    mismatches = create_local_df(
        files_df.sparkSession, mismatches, _SCHEMA_MISMATCH_SCHEMA
    )
    corrupt_df = (
        footers_df.select("path", "fault")
        .dropna()
        .union(find_corrupt_files(footers_df.join(mismatches, "columns", "left_anti")))
    )
    errors_df = footers_df.join(mismatches, "columns").select(
        "path", "column_name", "reason"
    )
    errors_df = errors_df.unionByName(
        corrupt_df.withColumnRenamed("fault", "reason"), allowMissingColumns=True
    )
    return files_df.join(errors_df, "path", "left").withColumn(
        "status", F.expr("IF(reason IS NULL, 'accepted', 'refused')")
    )


def _get_accepted_files(spark: SparkSession, record: str, step: int) -> DataFrame:
    return read_table(spark, record).filter(
        (F.col("step") == step) & (F.col("status") == "accepted")
    )


def _commit_step(spark: SparkSession, table: str, record: str, step: int) -> None:
    """If a step's rows were fully written, finalize the append and log its files as loaded."""
    if is_load_committed(spark, table, load_id := _build_load_id(spark, record, step)):
        append_once(read_table(spark, table).limit(0), table, load_id)
        append_once(
            _get_accepted_files(spark, record, step).withColumn(
                "status", F.lit("loaded")
            ),
            record,
            f"loaded-{step}",
        )


def _build_load_id(spark: SparkSession, record: str, step: int) -> str:
    return f"{get_table_uid(spark, open_table_for_write(spark, record))}-{step}"
