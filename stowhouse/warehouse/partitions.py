"""Helpers to count partitions before a write, and to list, read, add and drop table partitions."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.errors import TooManyPartitionsError
from stowhouse.functions.names import quote, quote_table
from stowhouse.functions.partition_keys import (
    DEFAULT_PARTITION,
    MAX_PARTITIONS,
    Partition,
    normalize_partition_keys,
    null_safe_equality_filter,
    key_text,
)
from stowhouse.functions.text import unescape_path
from stowhouse.session import session_settings
from stowhouse.sources.storage import list_files
from stowhouse.warehouse.catalog import TableInfo, describe_table, read_table


def count_rows_by_partition(
    df: DataFrame, partition_by: Sequence[str], max_partitions: int = MAX_PARTITIONS
) -> dict[Partition, int]:
    """Return the row count of ``df`` per partition, scanning only the partition columns.

    Raises ``TooManyPartitionsError`` above ``max_partitions``, which also bounds the size of the result.
    """
    counts_df = (
        normalize_partition_keys(df, partition_by)
        .groupBy(*map(quote, partition_by))
        .agg(F.count("*").alias("_rows"))
    )
    counts = (
        counts_df.select(*map(key_text, partition_by), "_rows")
        .limit(max_partitions + 1)
        .collect()
    )
    if len(counts) > max_partitions:
        raise TooManyPartitionsError(
            f"({', '.join(partition_by)}) makes more than {max_partitions} partitions"
        )
    return {tuple(row[:-1]): row[-1] for row in counts}


def read_partition(
    spark: SparkSession, table: str, partition_spec: Mapping[str, object]
) -> DataFrame:
    """Read one partition, returning no rows if it does not exist. All other partitions are pruned."""
    return read_table(spark, table).filter(null_safe_equality_filter(partition_spec))


def read_partition_with_count(
    spark: SparkSession, table: str, partition_spec: Mapping[str, object]
) -> tuple[DataFrame, int]:
    """Return the result of ``read_partition`` and its row count."""
    df = read_partition(spark, table, partition_spec)
    return df, df.count()


def _parse_partition_values(table: TableInfo, path_segments: Column) -> list[Column]:
    """Extract the partition values, as strings, from the trailing ``key=value`` elements of ``path_segments``."""
    partition_dirs = (
        F.element_at(path_segments, index)
        for index in range(-len(table.partition_by), 0)
    )
    return [
        F.nullif(
            unescape_path(F.substring_index(dir_name, "=", -1)),
            F.lit(DEFAULT_PARTITION),
        )
        for dir_name in partition_dirs
    ]


def _typed_partition_columns(table: TableInfo, path_segments: Column) -> list[Column]:
    key_value_pairs = zip(
        table.partition_by, _parse_partition_values(table, path_segments)
    )
    return [
        value.cast(table.schema[key].dataType).alias(key)
        for key, value in key_value_pairs
    ]


def _read_catalog_partitions(spark: SparkSession, table: TableInfo) -> DataFrame:
    path_segments = F.split("partition", "/")
    partitions_df = spark.sql(f"SHOW PARTITIONS {quote_table(table.name)}")
    return partitions_df.select(
        *_typed_partition_columns(table, path_segments),
        F.array(*_parse_partition_values(table, path_segments)).alias("_partition"),
    )


def find_partitions(
    spark: SparkSession, table: TableInfo, condition: Column
) -> list[Partition]:
    """Return the registered partitions that match ``condition``, with values formatted as in the catalog."""
    return [
        tuple(row[0])
        for row in _read_catalog_partitions(spark, table)
        .filter(condition)
        .select("_partition")
        .collect()
    ]


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the typed partition values of every partition registered in the catalog."""
    return _read_catalog_partitions(spark, describe_table(spark, table)).drop(
        "_partition"
    )


def get_partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return ``file_count`` and ``size_bytes`` for each registered partition by listing the table directory."""
    table_info = describe_table(spark, table)
    path_segments = F.expr(
        "slice(split(path, '/'), 1, array_size(split(path, '/')) - 1)"
    )
    files_df = list_files(spark, table_info.location).select(
        *_typed_partition_columns(table_info, path_segments), "size_bytes"
    )
    return _aggregate_by_catalog_partition(
        _read_catalog_partitions(spark, table_info),
        files_df,
        F.count("size_bytes").alias("file_count"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"),
    )


def get_partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``row_count`` of each registered partition by scanning the table."""
    table_info = describe_table(spark, table)
    df = read_table(spark, table).select(
        *table_info.partition_by, F.lit(True).alias("stored")
    )
    return _aggregate_by_catalog_partition(
        _read_catalog_partitions(spark, table_info),
        df,
        F.count("stored").alias("row_count"),
    )


def _aggregate_by_catalog_partition(
    partitions_df: DataFrame, df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    partitions_df = partitions_df.drop("_partition")
    combined_df = partitions_df.withColumn("_listed", F.lit(True)).unionByName(
        df, allowMissingColumns=True
    )
    aggregated_df = combined_df.groupBy(*partitions_df.columns).agg(
        *agg_exprs, F.bool_or("_listed").alias("_listed")
    )
    return aggregated_df.filter("_listed").drop("_listed")


def add_partitions(
    spark: SparkSession, table: TableInfo, partitions: Collection[Partition]
) -> None:
    """Register partitions in the catalog, skipping those that already exist."""
    _alter_partitions(spark, table, "ADD IF NOT EXISTS", " ", partitions)


def drop_partitions(
    spark: SparkSession, table: TableInfo, partitions: Collection[Partition]
) -> None:
    """Drop partitions from the catalog, skipping missing ones. For a managed table, Spark also deletes the files."""
    # Without this setting, Spark normalizes month=01 to month=1, finds no such partition and silently skips it.
    with session_settings(
        spark, {"spark.sql.legacy.skipTypeValidationOnAlterPartition": "true"}
    ):
        _alter_partitions(spark, table, "DROP IF EXISTS", ", ", partitions)


def _alter_partitions(
    spark: SparkSession,
    table: TableInfo,
    action: str,
    separator: str,
    partitions: Collection[Partition],
) -> None:
    for batch in batched(partitions, 500):
        clauses, param_names = [], {}
        for partition in batch:
            assignments = []
            for key, value in zip(table.partition_by, partition, strict=True):
                placeholder = (
                    "NULL"
                    if value is None
                    else ":" + param_names.setdefault(value, f"v{len(param_names)}")
                )
                assignments.append(f"{quote(key)} = {placeholder}")
            clauses.append(f"PARTITION ({', '.join(assignments)})")
        spark.sql(
            f"ALTER TABLE {quote_table(table.name)} {action} {separator.join(clauses)}",
            args={param_name: value for value, param_name in param_names.items()},
        )
