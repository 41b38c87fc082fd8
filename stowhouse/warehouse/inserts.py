"""Steps shared by all table writes: align the schema, repartition and insert."""

import threading
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.names import quote, quote_table
from stowhouse.functions.partition_keys import Partition
from stowhouse.operators.skew import find_hot_keys, is_in_values
from stowhouse.schemas import get_column_types, validate_schema
from stowhouse.session import session_settings
from stowhouse.sources.storage import Storage
from stowhouse.warehouse.catalog import BucketSpec, TableInfo
from stowhouse.warehouse.partitions import count_rows_by_partition

# The partition overwrite mode is a session setting, so one thread must not change it during another's overwrite.
_OVERWRITE_LOCK = threading.Lock()


def align_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``, raising if names or types differ.

    Spark inserts by position, so it would not detect two swapped string columns.
    """
    validate_schema(get_column_types(df.schema), get_column_types(schema), label)
    return df.select(*map(quote, schema.names))


def plan_partitioned_write(
    df: DataFrame, partition_by: Sequence[str], max_partitions: int
) -> dict[Partition, int]:
    """Return the row count per partition to be written, enforcing the partition limit. Empty if unpartitioned."""
    return (
        count_rows_by_partition(df, partition_by, max_partitions)
        if partition_by
        else {}
    )


def spread(
    df: DataFrame,
    partition_by: Sequence[str],
    partitions: Collection[Partition],
    bucketing: BucketSpec | None = None,
) -> DataFrame:
    """Repartition rows so that a partitioned write produces few files and avoids task skew.

    Adaptive query execution balances the shuffle by coalescing small partitions and splitting skewed ones.
    With ``bucketing``, each task writes one bucket, except that rows with a hot key are distributed across tasks.
    """
    if bucketing:
        bucket_key = F.col(quote(bucketing.key))
        hot_keys = find_hot_keys(df, *bucketing)
        is_hot_key = is_in_values(bucket_key, hot_keys) | (
            bucket_key.isNull() & F.lit(None in hot_keys)
        )
        shuffle_key = F.when(is_hot_key, F.spark_partition_id()).otherwise(
            F.hash(bucket_key)
        )
        return df.repartitionById(
            bucketing.buckets, F.pmod(shuffle_key, F.lit(bucketing.buckets))
        )
    if len(partitions) <= 1:
        return df
    return df.hint(
        "rebalance", 4 * len(partitions), *(F.col(quote(key)) for key in partition_by)
    )


def insert(df: DataFrame, table: str, overwrite: str | None = None) -> None:
    """Insert schema-aligned rows: append, or overwrite the whole ``"table"`` or only the ``"partitions"`` written."""
    if overwrite is None:
        df.write.insertInto(quote_table(table))
        return
    # Set the mode on the session: insertInto ignores the partitionOverwriteMode option and would truncate the table.
    overwrite_mode = {"table": "static", "partitions": "dynamic"}[overwrite]
    with _OVERWRITE_LOCK, session_settings(
        df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}
    ):
        df.write.insertInto(quote_table(table), overwrite=True)


def move_files(spark: SparkSession, staging_dir: str, table: TableInfo) -> None:
    """Move data files into ``table`` from ``staging_dir``, which must have the same partition layout."""
    storage = Storage(spark, staging_dir)
    staged_files = storage.find(
        staging_dir, "*=*/" * len(table.partition_by) + "part-*"
    )
    for partition_dir in {file.rpartition("/")[0] for file in staged_files}:
        storage.make_folder(f"{table.location}/{partition_dir}")
    storage.move_all(
        {f"{staging_dir}/{file}": f"{table.location}/{file}" for file in staged_files}
    )
    spark.catalog.refreshTable(quote_table(table.name))
