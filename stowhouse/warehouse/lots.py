"""Tables partitioned by load, so that rolling back a source file rewrites only the partition that contains it.

These tables are partitioned only by ``LOAD_PARTITION_COLUMN``, which the writers populate. Each load has its own
partitions, and within a load all rows from the same source file share a partition. This suits tables with few,
large loads, because compaction does not merge files across partitions.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.partition_keys import MAX_PARTITIONS
from stowhouse.schemas import LOAD_PARTITION_COLUMN, with_file_name_field
from stowhouse.warehouse.catalog import TableInfo, create_table

# Target rows per load partition, which is roughly how many rows are rewritten when a small file is rolled back.
ROWS_PER_LOAD_PARTITION = 1_000_000


def create_load_partitioned_table(
    spark: SparkSession, table: str, schema: StructType
) -> bool:
    """Create a table with ``schema``, ``file_name`` and the load partition column. Return False if it already exists."""
    return create_table(
        spark,
        table,
        StructType(list(with_file_name_field(schema))).add(
            LOAD_PARTITION_COLUMN, "string"
        ),
        [LOAD_PARTITION_COLUMN],
    )


def is_load_partitioned(table: TableInfo) -> bool:
    return table.partition_by == (LOAD_PARTITION_COLUMN,)


def get_load_schema(table: TableInfo) -> StructType:
    """Return the schema that a load must supply: every column except the load partition column."""
    return (
        StructType(table.schema.fields[:-1])
        if is_load_partitioned(table)
        else table.schema
    )


def with_load_partition(df: DataFrame, table: TableInfo, load_id: str) -> DataFrame:
    """Add the load partition column if ``table`` is partitioned by load. This triggers a count of ``df``."""
    if not is_load_partitioned(table):
        return df
    num_partitions = min(1 + df.count() // ROWS_PER_LOAD_PARTITION, MAX_PARTITIONS)
    load_hash = hashlib.sha256(load_id.encode()).hexdigest()[:16]
    return df.withColumn(
        LOAD_PARTITION_COLUMN,
        F.format_string(
            f"{load_hash}_%d", F.pmod(F.xxhash64("file_name"), F.lit(num_partitions))
        ),
    )
