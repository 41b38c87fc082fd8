"""Tables partitioned by a hash of their key, so that an upsert rewrites only the affected buckets.

The partition column is named ``<key>_bucket_of_<count>``, so its definition can be derived from the table schema.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.partition_keys import MAX_PARTITIONS, partition_filter
from stowhouse.warehouse.catalog import TableInfo, read_table
from stowhouse.warehouse.maintenance import upsert
from stowhouse.warehouse.partitions import count_rows_by_partition
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table

# Minimum bucket count, and target rows per bucket for larger tables. Changing one key rewrites one bucket.
BUCKETS, ROWS_PER_BUCKET = 8, 250_000
# Rebucket only once a table has outgrown its bucket count by this factor, to keep full rewrites rare.
BUCKET_GROWTH_FACTOR = 4


def compute_bucket_count(n_rows: int) -> int:
    """Return the target bucket count for ``n_rows`` rows, capped at the partition limit."""
    return min(max(n_rows // ROWS_PER_BUCKET, BUCKETS), MAX_PARTITIONS)


def bucket_column_name(key: str, num_buckets: int = BUCKETS) -> str:
    return f"{key}_bucket_of_{num_buckets}"


def with_bucket(rows: DataFrame, key: str, num_buckets: int = BUCKETS) -> DataFrame:
    """Add the bucket column. Rows with a null key share one bucket."""
    return rows.withColumn(
        bucket_column_name(key, num_buckets),
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int"),
    )


def without_bucket_columns(schema: StructType) -> StructType:
    """Return the schema without its derived bucket columns, leaving those that a writer supplies."""
    return StructType(
        [field for field in schema if not re.search(r"_bucket_of_\d+$", field.name)]
    )


def get_bucket_count(table: TableInfo, key: str) -> int | None:
    """Return the table's bucket count for ``key``, or None if it is not bucketed by that key."""
    matches = (
        re.fullmatch(rf"{re.escape(key)}_bucket_of_(\d+)", column)
        for column in table.partition_by
    )
    return next((int(match[1]) for match in matches if match), None)


def read_matching_buckets(keys_df: DataFrame, table: str, key: str) -> DataFrame:
    """Read the buckets that the keys in ``keys_df`` hash to, and drop the bucket column."""
    num_buckets = get_bucket_count(
        open_table_for_write(keys_df.sparkSession, table), key
    )
    partition_cols = [bucket_column_name(key, num_buckets)]
    matching_partitions = count_rows_by_partition(
        with_bucket(keys_df, key, num_buckets), partition_cols
    )
    return (
        read_table(keys_df.sparkSession, table)
        .filter(partition_filter(partition_cols, matching_partitions))
        .drop(*partition_cols)
    )


def upsert_by_key(changes: DataFrame, table: str, key: str) -> None:
    """Upsert by ``key``. For a bucketed table, read only the affected buckets and rebucket if they grow too large."""
    table_info = open_table_for_write(changes.sparkSession, table)
    merge_keys = [key]
    if num_buckets := get_bucket_count(table_info, key):
        changes = with_bucket(changes, key, num_buckets)
        merge_keys = [key, bucket_column_name(key, num_buckets)]
    upsert(changes.select(*table_info.schema.names), table, merge_keys)
    grow_buckets(changes.sparkSession, table, key)


def grow_buckets(spark: SparkSession, table: str, key: str) -> None:
    """Rewrite a table partitioned only by bucket with more buckets, if its first two have grown too large."""
    table_info = open_table_for_write(spark, table)
    if (
        not (num_buckets := get_bucket_count(table_info, key))
        or num_buckets >= MAX_PARTITIONS
        or len(table_info.partition_by) > 1
    ):
        return
    df = read_table(spark, table)
    bucket_col = bucket_column_name(key, num_buckets)
    target_buckets = compute_bucket_count(
        num_buckets
        * min(
            count_rows_by_partition(
                df.filter(F.col(bucket_col) < 2), [bucket_col]
            ).values(),
            default=0,
        )
    )
    if target_buckets > BUCKETS and target_buckets >= min(
        BUCKET_GROWTH_FACTOR * num_buckets, MAX_PARTITIONS
    ):
        rebucketed_df = with_bucket(df.drop(bucket_col), key, target_buckets)
        replace_table(
            rebucketed_df,
            table,
            [bucket_column_name(key, target_buckets)],
            table_info.compression,
        )
