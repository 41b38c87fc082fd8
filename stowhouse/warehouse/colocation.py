"""Tables bucketed and sorted by the same key, so that they can be joined repeatedly without a shuffle.

The bucket spec is part of the table definition. It persists across applications and applies to every writer.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stowhouse.errors import SchemaMismatchError
from stowhouse.operators.skew import find_hot_keys
from stowhouse.session import session_settings
from stowhouse.warehouse.catalog import BucketSpec, read_table
from stowhouse.warehouse.rewrites import open_table_for_write

# Each bucket is processed by one task. MAX_BUCKETS is the largest power of two within Spark's bucket limit.
ROWS_PER_BUCKET, MAX_BUCKETS = 4_000_000, 1 << 16

_BUCKETED_JOIN_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    # Rows that match on the bucket key plus additional join keys are also co-partitioned.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class ColocatedTables(NamedTuple):
    """DataFrames of co-bucketed ``tables``, their shared bucket ``key``, and its hot values (``crowded``)."""

    tables: list[DataFrame]
    key: str
    crowded: list


def choose_bucket_spec(largest_df: DataFrame, key: str) -> BucketSpec:
    """Choose a bucket spec for tables that will be joined, sized for the largest one and the available cores."""
    min_buckets = max(
        -(-largest_df.count() // ROWS_PER_BUCKET),
        largest_df.sparkSession.sparkContext.defaultParallelism,
    )
    return BucketSpec(key, min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS))


@contextmanager
def side_by_side(spark: SparkSession, *tables: str) -> Iterator[ColocatedTables]:
    """Open co-bucketed tables. Within the block, joins and aggregations that include the bucket key need no shuffle.

    Raises ``SchemaMismatchError`` if the tables differ in bucket key, key type or bucket count, where Spark would
    silently fall back to a shuffle. Nothing is written to the tables.
    """
    table_infos = [open_table_for_write(spark, table) for table in tables]
    layouts = {
        table.bucketing
        and (*table.bucketing, table.schema[table.bucketing.key].dataType)
        for table in table_infos
    }
    if len(layouts) > 1 or None in layouts:
        raise SchemaMismatchError(
            "not bucketed alike: "
            + ", ".join(f"{table.name} ({table.bucketing})" for table in table_infos)
        )
    dfs, (key, num_buckets) = [
        read_table(spark, table) for table in tables
    ], table_infos[0].bucketing
    hot_keys = {
        value
        for df in dfs
        for value in find_hot_keys(df, key, num_buckets)
        if value is not None
    }
    with session_settings(spark, _BUCKETED_JOIN_SETTINGS):
        yield ColocatedTables(dfs, key, sorted(hot_keys))
