"""Partition and file layout utilities: clustering by key, row-limited extracts and sorted output."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.hashes import row_position_hash

# Spark pads part-file numbers to five digits; beyond that, file names no longer sort in partition order.
_MAX_SORTED_FILES = 100_000


def split_count(df: DataFrame) -> int:
    """Return the number of Spark partitions (splits) in the DataFrame."""
    return df.rdd.getNumPartitions()


class ClusteringResult(NamedTuple):
    """A repartitioned DataFrame with its partition counts before and after the shuffle."""

    rows: DataFrame
    splits_before: int
    splits_after: int


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> ClusteringResult:
    """Hash-partition rows so that each key lands in exactly one of ``num_partitions`` partitions.

    A hot key therefore skews its partition; ``report_key_distribution`` shows by how much. The table writers
    do not use this function, and instead let a large key span several tasks.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return ClusteringResult(
        df.repartition(num_partitions, *keys), split_count(df), num_partitions
    )


def report_key_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count and partition count, plus the ID and total row count of its first partition."""
    counts = (
        df.select(*keys, F.spark_partition_id().alias("split_id"))
        .groupBy(*keys, "split_id")
        .count()
    )
    counts = counts.withColumn(
        "split_rows", F.sum("count").over(Window.partitionBy("split_id"))
    )
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").cast("int").alias("split_count"),
        F.min("split_id").alias("split_id"),
        F.min_by("split_rows", "split_id").alias("split_rows"),
    )


def take_rows(parquet_df: DataFrame, n: int) -> DataFrame:
    """Return any ``n`` rows of a Parquet table, or all if it has fewer, reading only the files needed.

    A ``limit`` in the middle of a plan reads up to ``n`` rows in every task and shuffles them to a single task.
    Instead, per-file row counts determine which files to read, largest first, and where to stop in the last one.
    """
    path = F.col("_metadata.file_path")
    file_counts = parquet_df.groupBy(path.alias("path")).count()
    # Every listed file has at least one row, so at most ``n`` files are needed.
    order_by = [F.desc("count"), F.asc("path")]
    largest_files = file_counts.orderBy(*order_by).limit(n)
    remaining_rows = n - F.sum("count").over(Window.orderBy(*order_by)) + F.col("count")
    selected_files = (
        largest_files.withColumn("needed", remaining_rows)
        .filter("needed > 0")
        .orderBy(*order_by)
        .collect()
    )
    if not selected_files:
        return parquet_df.limit(0)
    last_file = selected_files[-1]
    is_selected = path.isin([file.path for file in selected_files])
    return parquet_df.filter(
        is_selected
        & ((path != last_file.path) | (F.col("_metadata.row_index") < last_file.needed))
    )


def write_sorted(parquet_df: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write a Parquet table to a new directory, globally sorted by ``keys`` when read in file name order.

    The range partitioning is salted with a hash of each row's storage position to spread hot keys across tasks.
    """
    shuffle_partitions = int(
        parquet_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_files = min(max(shuffle_partitions, split_count(parquet_df)), _MAX_SORTED_FILES)
    salted_df = parquet_df.withColumn(
        "_tie_break", row_position_hash()
    ).repartitionByRange(num_files, *keys, "_tie_break")
    salted_df.drop("_tie_break").sortWithinPartitions(*keys).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def read_sorted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_sorted`` and add a 1-based ``row_position`` without shuffling the data rows."""
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_index"),
        )
    )
    # One row per file, so the window and the broadcast are bounded by _MAX_SORTED_FILES.
    offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count") + 1
    file_offsets = df.groupBy("_file").count().select("_file", offset.alias("_start"))
    joined_df = df.join(F.broadcast(file_offsets), "_file")
    return joined_df.select(
        (F.col("_start") + F.col("_index")).alias("row_position"), *schema.names
    )
