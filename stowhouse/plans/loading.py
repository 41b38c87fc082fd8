"""Load files into tables and copy data between tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowhouse.operators.cleaning import cast_text_people, flag_text_people
from stowhouse.operators.layout import cluster_by_keys, split_count, take_rows
from stowhouse.operators.lines import get_valid_employees, get_rejected_lines
from stowhouse.operators.versions import get_latest_versions
from stowhouse.schemas import (
    COUNTRY_KEYS,
    EMPLOYEES_SCHEMA,
    LOAD_PARTITION_COLUMN,
    MONTH_KEYS,
    PEOPLE_SCHEMA,
    PROVENANCE_SCHEMA,
    VERSION_ORDER,
    get_payload_schema,
)
from stowhouse.session import run_concurrently
from stowhouse.sources.landing import read_landing
from stowhouse.sources.parquet import validate_folder_schema
from stowhouse.warehouse.buckets import upsert_by_key
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.lots import get_load_schema, with_load_partition
from stowhouse.warehouse.rewrites import (
    complete_pending_rewrite,
    open_table_for_write,
    replace_table,
)
from stowhouse.warehouse.writers import append, append_once, save_table

CONTACT_COLUMNS = ("country", "email", "gender")
MAX_EXTRACT_ROWS = 1_000_000


class ExtractReport(NamedTuple):
    """Row and split counts of an extract's source, and the number of splits written."""

    source_rows: int
    source_splits: int
    written_splits: int


def load_files(
    spark: SparkSession, path: str, table: str, load_id: str | None = None
) -> None:
    """Validate all Parquet files at ``path`` against the table schema, then append them.

    Provenance columns are populated if the table has them, and the source files stay in place. Reloading the
    files creates duplicate rows unless both loads use the same ``load_id``.
    """
    schema = get_load_schema(open_table_for_write(spark, table))
    validate_folder_schema(spark, path, schema, ignore=PROVENANCE_SCHEMA.names)
    df = read_landing(spark, path, get_payload_schema(schema)).select(*schema.names)
    if load_id is None:
        append(df, table)
    else:
        append_once(df, table, load_id)


def copy_partitioned(
    spark: SparkSession, flat: str, partitioned: str, keys: Sequence[str] = COUNTRY_KEYS
) -> None:
    """Rebuild ``partitioned`` as a copy of the table ``flat``, partitioned by ``keys``."""
    complete_pending_rewrite(spark, flat)
    replace_table(
        read_table(spark, flat).drop(LOAD_PARTITION_COLUMN), partitioned, keys
    )


def load_and_partition(
    spark: SparkSession,
    path: str,
    flat: str,
    partitioned: str,
    schema: StructType = PEOPLE_SCHEMA,
    keys: Sequence[str] = COUNTRY_KEYS,
    load_id: str | None = None,
) -> None:
    """Load landing files into a flat table, creating it if missing, and rebuild its partitioned copy."""
    create_table(spark, flat, schema)
    load_files(spark, path, flat, load_id)
    copy_partitioned(spark, flat, partitioned, keys)


def load_with_quarantine(
    valid_df: DataFrame,
    table: str,
    invalid_df: DataFrame,
    quarantine_table: str,
    load_id: str,
) -> None:
    """Append valid rows to ``table`` and invalid rows to ``quarantine_table`` (created if missing), once per ``load_id``."""
    create_table(invalid_df.sparkSession, quarantine_table, invalid_df.schema)
    append_tasks = [
        partial(append_once, valid_df, table, load_id),
        partial(append_once, invalid_df, quarantine_table, load_id),
    ]
    run_concurrently(valid_df.sparkSession, append_tasks)


def load_employee_lines(
    lines_df: DataFrame, table: str, quarantine_table: str, load_id: str
) -> None:
    """Load valid employee lines into a table partitioned by month, and quarantine invalid lines.

    Idempotent per ``load_id``: rerunning an interrupted or successful load adds no duplicates.
    """
    create_table(lines_df.sparkSession, table, EMPLOYEES_SCHEMA, MONTH_KEYS)
    load_with_quarantine(
        get_valid_employees(lines_df),
        table,
        get_rejected_lines(lines_df),
        quarantine_table,
        load_id,
    )


def load_text_people(
    text: DataFrame, table: str, quarantine_table: str, load_id: str
) -> None:
    """Cast string-typed person records to the warehouse schema and load them.

    Records whose id or salary cannot be cast go to ``quarantine_table`` with their raw values and validation flags.
    """
    flagged_df = flag_text_people(text)
    valid_df = cast_text_people(flagged_df.filter("NOT (bad_id OR bad_salary)")).select(
        *PEOPLE_SCHEMA.names
    )
    create_table(text.sparkSession, table, PEOPLE_SCHEMA)
    load_with_quarantine(
        valid_df,
        table,
        flagged_df.filter("bad_id OR bad_salary"),
        quarantine_table,
        load_id,
    )


def merge_changes(
    changes_df: DataFrame,
    table: str,
    quarantine_table: str,
    load_id: str,
    key: str = "id",
) -> None:
    """Upsert the latest change for each key into ``table``. Rows with a null key go to ``quarantine_table``."""
    spark = changes_df.sparkSession
    null_key_df = changes_df.filter(changes_df[key].isNull())
    create_table(spark, quarantine_table, null_key_df.schema)
    latest_df = get_latest_versions(
        with_load_partition(changes_df, open_table_for_write(spark, table), load_id),
        key,
        VERSION_ORDER,
    )
    write_tasks = [
        partial(append_once, null_key_df, quarantine_table, load_id),
        partial(upsert_by_key, latest_df, table, key),
    ]
    run_concurrently(spark, write_tasks)


def extract(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Sequence[str] = CONTACT_COLUMNS,
    cluster_by: Sequence[str] = COUNTRY_KEYS,
    max_rows: int = MAX_EXTRACT_ROWS,
) -> ExtractReport:
    """Save ``columns`` from up to ``max_rows`` source rows as a new flat table, clustered by ``cluster_by``."""
    df = read_table(spark, source)
    row_count = df.count()
    source_splits = split_count(df)
    if row_count > max_rows:
        df = take_rows(df, max_rows)
    clustered = cluster_by_keys(df.select(*columns), cluster_by)
    save_table(clustered.rows.sortWithinPartitions(*cluster_by), target)
    return ExtractReport(row_count, source_splits, clustered.splits_after)
