"""Write DataFrames to tables.

Every writer matches columns by name and type. A partitioned write first counts rows per partition, both to
reject an excessive partition count before any file is written and to decide how to repartition. This scans
the input's partition columns an extra time, so persist inputs that are expensive to compute. Each table is
assumed to have one writer at a time.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from urllib.parse import quote as escape_url

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.errors import DataValidationError, WarehouseError
from stowhouse.functions.names import quote_table
from stowhouse.functions.partition_keys import (
    MAX_PARTITIONS,
    Partition,
    normalize_partition_keys,
    null_safe_equality_filter,
    partition_filter,
)
from stowhouse.operators.reconcile import require_same_rows
from stowhouse.sources.parquet import read_parquet
from stowhouse.sources.storage import Storage, escape_glob
from stowhouse.warehouse.catalog import (
    BucketSpec,
    TableInfo,
    drop_table,
    read_table,
    get_table_uid,
)
from stowhouse.warehouse.inserts import (
    align_to_schema,
    insert,
    move_files,
    plan_partitioned_write,
    spread,
)
from stowhouse.warehouse.lots import get_load_schema, with_load_partition
from stowhouse.warehouse.partitions import (
    add_partitions,
    list_partitions,
    count_rows_by_partition,
)
from stowhouse.warehouse.rewrites import create_empty_table, open_table_for_write

log = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"


def save_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    max_partitions: int = MAX_PARTITIONS,
    bucketing: BucketSpec | None = None,
) -> None:
    """Save ``df`` as a new table with the same schema. The table must not already exist."""
    spark = df.sparkSession
    partition_sizes = plan_partitioned_write(df, partition_by, max_partitions)
    if not create_empty_table(
        spark, table, df.schema, partition_by, compression, bucketing
    ):
        raise WarehouseError(f"{table} already exists")
    aligned_df = align_to_schema(df, read_table(spark, table).schema, table)
    insert(spread(aligned_df, partition_by, partition_sizes, bucketing), table)


def write_partitioned_parquet(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    max_partitions: int = MAX_PARTITIONS,
) -> None:
    """Write ``df`` to a new directory as partitioned Parquet, without registering it in the catalog."""
    partition_sizes = plan_partitioned_write(df, partition_by, max_partitions)
    spread(df, partition_by, partition_sizes).write.partitionBy(*partition_by).parquet(
        folder, compression="snappy"
    )


def append(
    df: DataFrame,
    table: str,
    *,
    verify: bool = False,
    max_partitions: int = MAX_PARTITIONS,
) -> None:
    """Append rows to a table using dynamic partitioning. Existing files are not modified.

    With ``verify``, raise ``DataValidationError`` unless each partition grew by exactly the number of rows written to it.
    """
    spark = df.sparkSession
    table_info = open_table_for_write(spark, table)
    aligned_df = with_load_partition(
        align_to_schema(df, get_load_schema(table_info), table),
        table_info,
        uuid.uuid4().hex,
    )
    partition_keys = table_info.partition_by
    input_counts = (
        count_rows_by_partition(aligned_df, partition_keys, max_partitions)
        if partition_keys or verify
        else {}
    )
    counts_before = (
        _count_stored_partition_rows(spark, table_info, input_counts)
        if verify
        else None
    )
    insert(
        spread(aligned_df, partition_keys, input_counts, table_info.bucketing), table
    )
    if verify:
        added_counts = _count_stored_partition_rows(spark, table_info, input_counts)
        added_counts.subtract(counts_before)
        mismatches = {
            key: (count, added_counts[key])
            for key, count in input_counts.items()
            if added_counts[key] != count
        }
        if mismatches:
            raise DataValidationError(
                f"{table}: rows sent and rows gained differ in {mismatches}"
            )


def _count_stored_partition_rows(
    spark: SparkSession, table: TableInfo, partitions: Mapping[Partition, int]
) -> Counter:
    stored_df = read_table(spark, table.name)
    if table.partition_by:
        stored_df = stored_df.filter(partition_filter(table.partition_by, partitions))
    return Counter(
        count_rows_by_partition(stored_df, table.partition_by, max(len(partitions), 1))
    )


def append_to_partition(
    df: DataFrame, table: str, partition_spec: Mapping[str, object]
) -> None:
    """Append all rows to one static partition, overriding their own partition values. Create the partition if needed."""
    spark = df.sparkSession
    table_info = open_table_for_write(spark, table)
    if set(partition_spec) != set(table_info.partition_by):
        raise ValueError(
            f"{table} is partitioned by {table_info.partition_by}, not by {tuple(partition_spec)}"
        )
    partition_literals = {
        key: F.lit(partition_spec[key]).cast(table_info.schema[key].dataType)
        for key in table_info.partition_by
    }
    insert(
        align_to_schema(df.withColumns(partition_literals), table_info.schema, table),
        table,
    )
    if df.isEmpty():
        add_partitions(
            spark,
            table_info,
            count_rows_by_partition(
                spark.range(1).withColumns(partition_literals), table_info.partition_by
            ),
        )
    if (
        list_partitions(spark, table)
        .filter(null_safe_equality_filter(partition_spec))
        .isEmpty()
    ):
        raise DataValidationError(
            f"{table} does not list the partition {dict(partition_spec)}"
        )


def overwrite_partitions(
    df: DataFrame, table: str, max_partitions: int = MAX_PARTITIONS
) -> list[Partition]:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return them.

    The write is idempotent, even after an interrupted run. ``df`` must not be read from the target table.
    """
    table_info = open_table_for_write(df.sparkSession, table)
    if not table_info.partition_by:
        raise WarehouseError(f"{table} has no partitions")
    aligned_df = align_to_schema(df, table_info.schema, table)
    partition_sizes = count_rows_by_partition(
        aligned_df, table_info.partition_by, max_partitions
    )
    if partition_sizes:
        insert(
            spread(
                aligned_df,
                table_info.partition_by,
                partition_sizes,
                table_info.bucketing,
            ),
            table,
            overwrite="partitions",
        )
    return list(partition_sizes)


def append_once(
    df: DataFrame,
    table: str,
    load_id: str,
    max_partitions: int = MAX_PARTITIONS,
    *,
    verify: bool = False,
) -> bool:
    """Append the rows of a load exactly once, even if the call is interrupted and retried.

    The rows are written to a per-load staging directory next to the table and committed with a marker file.
    Only then are the files moved into the table. A retry finds the marker, skips the write, and moves any
    remaining files. Unlike Spark's streaming file sink, this produces a plain table that batch jobs can
    append to and other engines can read. Load IDs are tracked until the table is dropped. Returns whether
    ``df`` was read.

    With ``verify``, raise ``DataValidationError`` before modifying the table if the staged rows differ from the input.
    """
    spark = df.sparkSession
    table_info = open_table_for_write(spark, table)
    if not table_info.is_parquet:
        raise WarehouseError(f"{table} is not stored as Parquet")
    aligned_df = align_to_schema(df, get_load_schema(table_info), table)
    partition_keys = table_info.partition_by
    load_folder = _get_load_folder(spark, table_info, load_id)
    storage = Storage(spark, load_folder)

    commit_markers = storage.find(load_folder, f"attempt-*/{_COMPLETE}")
    if commit_markers:
        log.info("load %s was already written for %s", load_id, table)
        attempt_folder = (
            f"{load_folder}/{commit_markers[0].removesuffix('/' + _COMPLETE)}"
        )
    else:
        attempt_folder = f"{load_folder}/attempt-{uuid.uuid4().hex}"
        aligned_df = with_load_partition(aligned_df, table_info, load_id)
        partition_sizes = plan_partitioned_write(
            aligned_df, partition_keys, max_partitions
        )
        _write_like(
            spread(aligned_df, partition_keys, partition_sizes, table_info.bucketing),
            table_info,
            attempt_folder,
        )
        if verify:
            staged_df = read_parquet(
                spark, escape_glob(attempt_folder), table_info.schema
            )
            require_same_rows(
                normalize_partition_keys(aligned_df, partition_keys),
                staged_df,
                f"load {load_id} of {table}",
            )
        add_partitions(spark, table_info, partition_sizes)
        storage.touch(f"{attempt_folder}/{_COMPLETE}")

    move_files(spark, attempt_folder, table_info)
    return not commit_markers


def is_load_committed(spark: SparkSession, table: str, load_id: str) -> bool:
    """Return whether ``append_once`` has committed the load, in which case a retry does not read its input."""
    load_folder = _get_load_folder(spark, open_table_for_write(spark, table), load_id)
    return bool(Storage(spark, load_folder).find(load_folder, f"attempt-*/{_COMPLETE}"))


def _get_load_folder(spark: SparkSession, table: TableInfo, load_id: str) -> str:
    database_folder, _, table_folder = table.location.rpartition("/")
    return f"{database_folder}/_loads/{table_folder}{get_table_uid(spark, table)}/load-{escape_url(load_id, safe='')}"


def _write_like(rows: DataFrame, table: TableInfo, folder: str) -> None:
    """Write Parquet files to a new directory with the partitioning, bucketing and compression of ``table``."""
    writer = (
        rows.write.format("parquet")
        .partitionBy(*table.partition_by)
        .option("compression", table.compression)
    )
    if table.bucketing is None:
        writer.save(folder)
        return
    # Spark only supports bucketed writes to tables. Use a temporary external table, whose files survive the drop.
    (bucket_key, num_buckets), temp_table = (
        table.bucketing,
        f"{table.name}__draft_{uuid.uuid4().hex[:8]}",
    )
    writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
        quote_table(temp_table), path=folder
    )
    drop_table(rows.sparkSession, temp_table)
