"""Crash-safe table and partition rewrites.

New rows are first written to a staging table while the old ones stay readable. Renaming the staging table to
``<table>__next`` (a full table version) or ``<table>__patch`` (new versions of some partitions) commits
the change. Applying a committed change is idempotent, and every writer starts by applying any change left
pending by an interrupted run.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import SchemaMismatchError, WarehouseError
from stowhouse.functions.names import quote_table
from stowhouse.functions.partition_keys import (
    MAX_PARTITIONS,
    Partition,
    partition_filter,
    key_text,
)
from stowhouse.sources.storage import Storage
from stowhouse.warehouse.catalog import (
    BucketSpec,
    TableInfo,
    register_external_table,
    create_table,
    get_default_table_location,
    describe_table,
    drop_table,
    discover_table,
    has_metastore,
    read_table,
    table_exists,
    get_table_uid,
)
from stowhouse.warehouse.inserts import (
    align_to_schema,
    insert,
    move_files,
    plan_partitioned_write,
    spread,
)
from stowhouse.warehouse.partitions import (
    add_partitions,
    find_partitions,
    list_partitions,
    drop_partitions,
)

_NEXT_VERSION_SUFFIX = "__next"
_PATCH_SUFFIX = "__patch"
# Marker file written to a patch once the table's old partitions are dropped. After that they hold only patch files.
_CLEARED = "_CLEARED"

# Patch column holding the zero-based index of each row's output file.
FILE_NUMBER_COLUMN = "file_number"


def open_table_for_write(spark: SparkSession, table: str) -> TableInfo:
    """Complete any interrupted rewrite and return the table's metadata."""
    complete_pending_rewrite(spark, table)
    return describe_table(spark, table)


def create_empty_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str],
    compression: str,
    bucketing: BucketSpec | None = None,
) -> bool:
    """Create a table if it does not exist. Return True if it is new and no interrupted rewrite was recovered."""
    is_new = create_table(
        spark, table, schema, partition_by, compression, bucketing=bucketing
    )
    return not complete_pending_rewrite(spark, table) and is_new


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    max_partitions: int = MAX_PARTITIONS,
    bucketing: BucketSpec | None = None,
) -> None:
    """Overwrite ``table`` with ``df``, creating the table if it does not exist.

    Partitions with no rows in ``df`` are removed from the catalog and from storage. If the write fails,
    the old version is preserved. ``df`` may be derived from the table itself.
    """
    spark = df.sparkSession
    complete_pending_rewrite(spark, table)
    partition_sizes = plan_partitioned_write(df, partition_by, max_partitions)
    repartitioned_df = spread(df, partition_by, partition_sizes, bucketing)

    def insert_rows(empty_table: str) -> None:
        insert(
            align_to_schema(
                repartitioned_df, read_table(spark, empty_table).schema, table
            ),
            empty_table,
        )

    if create_empty_table(
        spark, table, df.schema, partition_by, compression, bucketing
    ):
        insert_rows(table)
        return
    table_info = describe_table(spark, table)
    _validate_replaceable(table_info, df, partition_by, bucketing)
    with _staging_table(spark, table, _NEXT_VERSION_SUFFIX) as staging_table:
        create_table(
            spark,
            staging_table,
            df.schema,
            partition_by,
            compression,
            get_table_uid(spark, table_info),
            bucketing,
        )
        insert_rows(staging_table)
    complete_pending_rewrite(spark, table)


def rewrite_table(
    spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite a table with ``change`` applied to its rows, keeping its schema, partitioning, bucketing and compression."""
    table_info = open_table_for_write(spark, table)
    transformed_df = align_to_schema(
        change(read_table(spark, table)), table_info.schema, table
    )
    replace_table(
        transformed_df,
        table,
        table_info.partition_by,
        table_info.compression,
        bucketing=table_info.bucketing,
    )


def rewrite_partitions(
    rows: DataFrame, table: str, partitions: Collection[Partition] = ()
) -> list[Partition]:
    """Overwrite the partitions present in ``rows`` and return them. ``rows`` may be read from those partitions.

    If ``rows`` has ``FILE_NUMBER_COLUMN`` in addition to the table's columns, rows with the same number are written to
    one file. Pass ``partitions`` if they are already known to avoid an extra scan of ``rows``.
    """
    spark = rows.sparkSession
    table_info = describe_table(spark, table)
    partition_keys = table_info.partition_by
    partitions = partitions or plan_partitioned_write(
        rows, table_info.partition_by, MAX_PARTITIONS
    )
    if FILE_NUMBER_COLUMN in rows.columns and not table_info.bucketing:
        rows = rows.repartitionById(
            1 + (rows.agg(F.max(FILE_NUMBER_COLUMN)).first()[0] or 0),
            FILE_NUMBER_COLUMN,
        )
    else:
        rows = spread(rows, partition_keys, partitions, table_info.bucketing)
    with _staging_table(spark, table, _PATCH_SUFFIX) as staging_table:
        create_table(
            spark,
            staging_table,
            table_info.schema,
            partition_keys,
            table_info.compression,
            bucketing=table_info.bucketing,
        )
        insert(
            align_to_schema(rows.drop(FILE_NUMBER_COLUMN), table_info.schema, table),
            staging_table,
        )
    complete_pending_rewrite(spark, table)
    return list(partitions)


def complete_pending_rewrite(spark: SparkSession, table: str) -> bool:
    """Apply any pending committed change and return whether there was one."""
    if not has_metastore(spark) and discover_table(spark, table):
        _recover_committed_change(spark, table)
    handlers = {
        _NEXT_VERSION_SUFFIX: _promote_version,
        _PATCH_SUFFIX: _apply_partition_patch,
    }
    pending_handlers = [
        handler
        for suffix, handler in handlers.items()
        if table_exists(spark, table + suffix)
    ]
    for handler in pending_handlers:
        handler(spark, table)
    return bool(pending_handlers)


def _recover_committed_change(spark: SparkSession, table: str) -> None:
    """Re-register a committed change from its directory, which is all that survives a crash without a metastore."""
    location = get_default_table_location(spark, table)
    storage = Storage(spark, location)
    for suffix in (_NEXT_VERSION_SUFFIX, _PATCH_SUFFIX):
        if storage.exists(location + suffix) and not discover_table(
            spark, table + suffix
        ):
            table_info = describe_table(spark, table)
            register_external_table(
                spark,
                table + suffix,
                location + suffix,
                table_info.schema,
                table_info.partition_by,
            )


def _validate_replaceable(
    table: TableInfo,
    df: DataFrame,
    partition_by: Sequence[str],
    bucketing: BucketSpec | None,
) -> None:
    if table.kind == "VIEW":
        raise WarehouseError(f"{table.name} is a view")
    if table.kind != "MANAGED":
        align_to_schema(df, table.schema, table.name)
        if tuple(partition_by) != table.partition_by:
            raise SchemaMismatchError(
                f"{table.name} is partitioned by {table.partition_by}"
            )
        if bucketing != table.bucketing:
            raise SchemaMismatchError(
                f"{table.name} is external and keeps its arrangement ({table.bucketing})"
            )


def _new_staging_suffix() -> str:
    return f"__draft_{uuid.uuid4().hex[:8]}"


@contextmanager
def _staging_table(spark: SparkSession, table: str, suffix: str) -> Iterator[str]:
    staging_table = table + _new_staging_suffix()
    try:
        yield staging_table
        _rename(spark, staging_table, table + suffix)
    except Exception:
        _drop(spark, staging_table)
        raise


def _promote_version(spark: SparkSession, table: str) -> None:
    next_version = describe_table(spark, table + _NEXT_VERSION_SUFFIX)
    if table_exists(spark, table) and {
        next_version.kind,
        describe_table(spark, table).kind,
    } != {"MANAGED"}:
        # An external table keeps its location, so copy the rows instead of renaming.
        _sync_partitions(spark, next_version.name, next_version.partition_by)
        aligned_df = align_to_schema(
            read_table(spark, next_version.name), read_table(spark, table).schema, table
        )
        partition_sizes = plan_partitioned_write(
            aligned_df, next_version.partition_by, MAX_PARTITIONS
        )
        insert(
            spread(aligned_df, next_version.partition_by, partition_sizes),
            table,
            overwrite="table",
        )
        _retire(spark, next_version.name)
    else:
        _drop(spark, table)
        _rename(spark, next_version.name, table)
        _sync_partitions(spark, table, next_version.partition_by)


def _apply_partition_patch(spark: SparkSession, table: str) -> None:
    """Drop the patched partitions and move the patch's files into the table, to avoid writing the rows twice."""
    table_info = describe_table(spark, table)
    patch_info = describe_table(spark, table + _PATCH_SUFFIX)
    partition_keys = table_info.partition_by
    partitions = set(
        map(
            tuple,
            list_partitions(spark, patch_info.name)
            .select(*map(key_text, partition_keys))
            .collect(),
        )
    )
    if {table_info.kind, patch_info.kind} == {"MANAGED"} and table_info.is_parquet:
        storage = Storage(spark, patch_info.location)
        marker_path = f"{patch_info.location}/{_CLEARED}"
        if not storage.exists(marker_path):
            drop_partitions(
                spark,
                table_info,
                find_partitions(
                    spark, table_info, partition_filter(partition_keys, partitions)
                ),
            )
            storage.touch(marker_path)
        add_partitions(spark, table_info, partitions)
        move_files(spark, patch_info.location, table_info)
    else:
        # Dropping partitions of such a table would leave the old files behind, so overwrite them with a copy of the rows.
        _sync_partitions(spark, patch_info.name, partition_keys)
        insert(
            spread(
                read_table(spark, patch_info.name),
                partition_keys,
                partitions,
                table_info.bucketing,
            ),
            table,
            overwrite="partitions",
        )
    _retire(spark, patch_info.name)


def _retire(spark: SparkSession, change: str) -> None:
    """Drop the table of an applied change. Rename it first so that a partial cleanup is never reapplied."""
    change_info = describe_table(spark, change)
    suffix = _new_staging_suffix()
    if change_info.kind == "MANAGED":
        _rename(spark, change, change + suffix)
        _drop(spark, change + suffix)
    else:
        # These files belong to an earlier application, so move them instead of deleting them.
        Storage(spark, change_info.location).move(
            change_info.location, change_info.location + suffix
        )
        _drop(spark, change)


def _sync_partitions(
    spark: SparkSession, table: str, partition_by: Sequence[str]
) -> None:
    # Spark's in-memory catalog moves a renamed table's directory but leaves its partitions pointing at the old one.
    if partition_by and not has_metastore(spark):
        spark.sql(f"MSCK REPAIR TABLE {quote_table(table)} SYNC PARTITIONS")


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} RENAME TO {quote_table(new_name)}")


def _drop(spark: SparkSession, table: str) -> None:
    drop_table(spark, table)
