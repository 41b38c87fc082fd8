"""Resynchronize a replica of a partitioned table with its source."""

from pyspark.sql import DataFrame

from stowhouse.errors import WarehouseError
from stowhouse.functions.partition_keys import (
    normalize_partition_keys,
    partition_filter,
)
from stowhouse.operators.reconcile import reconcile_groups, require_same_rows
from stowhouse.sources.storage import materialize
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.maintenance import drop_partitions
from stowhouse.warehouse.partitions import count_rows_by_partition
from stowhouse.warehouse.rewrites import open_table_for_write
from stowhouse.warehouse.writers import overwrite_partitions


def repair_replica(source_df: DataFrame, replica_table: str) -> DataFrame:
    """Sync ``replica_table`` to match ``source_df`` exactly, and return the pre-repair comparison.

    Matching partitions are skipped, mismatched partitions are overwritten and verified, and partitions absent
    from the source are dropped. Safe to rerun after an interruption.
    """
    spark = source_df.sparkSession
    partition_keys = open_table_for_write(spark, replica_table).partition_by
    if not partition_keys:
        raise WarehouseError(f"{replica_table} has no partitions")
    source_df = normalize_partition_keys(source_df, partition_keys)
    comparison_df = materialize(
        reconcile_groups(source_df, read_table(spark, replica_table), partition_keys)
    )

    extra_partitions = count_rows_by_partition(
        comparison_df.filter("status = 'extra'"), partition_keys
    )
    needs_repair = partition_filter(
        partition_keys,
        count_rows_by_partition(
            comparison_df.filter("status NOT IN ('equal', 'extra')"), partition_keys
        ),
    )
    overwrite_partitions(source_df.filter(needs_repair), replica_table)
    drop_partitions(
        spark, replica_table, partition_filter(partition_keys, extra_partitions)
    )
    require_same_rows(
        source_df.filter(needs_repair),
        read_table(spark, replica_table).filter(needs_repair),
        replica_table,
    )
    return comparison_df
