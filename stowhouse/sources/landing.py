"""Read, list and replay the landing directory, where Parquet files are staged for loading.

Every landed row has the provenance columns ``file_name``, ``row_no`` and ``file_time``. If a file does not supply
them, they are derived from its metadata, with ``file_name`` set to its path relative to the landing directory.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.partition_keys import DEFAULT_PARTITION
from stowhouse.functions.text import unescape_path
from stowhouse.functions.times import from_epoch_micros, to_epoch_micros
from stowhouse.schemas import PROVENANCE_SCHEMA
from stowhouse.session import create_local_df, get_task_count
from stowhouse.sources.parquet import read_parquet_recursive
from stowhouse.sources.storage import Storage, list_files

# Process a backlog in micro-batches of this size to bound the work repeated after a restart.
MAX_BYTES_PER_BATCH = 512 * 1024**3
# Alternative limit that puts all available files in one micro-batch, for jobs that depend on delivery order.
UNLIMITED_BATCH_BYTES = 2**62

_SCHEME_AND_HOST_PATTERN = r"^[^/]*(//[^/]*)?"


def _relative_path(spark: SparkSession, base_dir: str, path: Column) -> Column:
    """Return ``path`` relative to ``base_dir``, so that same-named files in different subdirectories stay distinct."""
    depth = len(
        re.sub(
            _SCHEME_AND_HOST_PATTERN, "", Storage(spark, base_dir).qualified(base_dir)
        )
        .rstrip("/")
        .split("/")
    )
    segments = F.split(F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""), "/")
    return F.array_join(
        F.slice(
            segments, F.least(F.lit(depth + 1), F.size(segments)), F.size(segments)
        ),
        "/",
    )


def with_provenance(df: DataFrame, landing_dir: str, schema: StructType) -> DataFrame:
    """Select the provenance and ``schema`` columns of rows read from files under ``landing_dir``."""
    relative_path = unescape_path(
        _relative_path(df.sparkSession, landing_dir, F.col("_metadata.file_path"))
    )
    modified_at = from_epoch_micros(F.unix_micros("_metadata.file_modification_time"))
    return df.select(
        F.coalesce("file_name", relative_path).alias("file_name"),
        F.coalesce("row_no", F.col("_metadata.row_index") + 1).alias("row_no"),
        F.coalesce("file_time", modified_at).alias("file_time"),
        *schema.names,
    )


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read the provenance and ``schema`` columns of all rows currently in the landing directory."""
    df = read_parquet_recursive(
        spark, landing_dir, StructType(PROVENANCE_SCHEMA.fields + schema.fields)
    )
    return with_provenance(df, landing_dir, schema)


def stream_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory as a streaming DataFrame that processes each file once."""
    # By default Spark stops tracking, and then ignores, files more than a week older than the newest one.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch,
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(source_dir)
    )


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the landing directory as a stream, with the same columns as ``read_landing``."""
    stream_df = stream_files(
        spark,
        landing_dir,
        StructType(PROVENANCE_SCHEMA.fields + schema.fields),
        "parquet",
        bytes_per_batch,
    )
    return with_provenance(stream_df, landing_dir, schema)


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each file's ``file_name``, ``size_bytes``, ``modified`` (in microseconds) and ``path`` without opening it.

    Spark lists zero-byte files but never scans them, so they are reported with a size and modification time of 0.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    uris_df = create_local_df(
        spark, ([uri] for uri in listing_df.inputFiles()), "uri string"
    )
    files_df = listing_df.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )
    files_df = files_df.union(uris_df.select(unescape_path("uri"), F.lit(0), F.lit(0)))
    return files_df.groupBy(
        _relative_path(spark, landing_dir, F.col("path")).alias("file_name")
    ).agg(
        F.max("length").alias("size_bytes"),
        F.max("modified").alias("modified"),
        F.max_by("path", "length").alias("path"),
    )


def build_landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each file's ``file_name`` (relative path), ``row_count`` and ``size_bytes``, including files with no rows."""
    rows_df = read_landing(spark, landing_dir, StructType()).select(
        "_metadata.file_path"
    )
    counts_df = rows_df.groupBy("file_path").agg(F.count("*").alias("row_count"))
    files_df = (
        list_files(spark, landing_dir)
        .select("*", "_metadata.file_path")
        .join(counts_df, "file_path", "left")
    )
    file_name = _relative_path(spark, landing_dir, F.col("path")).alias("file_name")
    return files_df.select(
        file_name, F.coalesce("row_count", F.lit(0)).alias("row_count"), "size_bytes"
    )


def replay_archive(
    archive_df: DataFrame,
    landing_dir: str,
    num_deliveries: int,
    include_file_name: bool = True,
) -> Iterator[int]:
    """Recreate landing files from archived rows, writing one Parquet file per ``file_name`` regardless of size.

    Each file is moved atomically into ``landing_dir`` in one of ``num_deliveries`` deliveries, and the generator
    yields after each delivery. Files are assigned round-robin, so later deliveries also contain old files. If
    ``include_file_name`` is false, the files omit the ``file_name`` column.
    """
    spark = archive_df.sparkSession
    staging_dir = f"{landing_dir}/_holding-{uuid.uuid4().hex}"
    df = archive_df.withColumn("delivery", F.col("file_name")).repartition(
        get_task_count(spark), "delivery"
    )
    df = df if include_file_name else df.drop("file_name")
    df.write.option("maxRecordsPerFile", 0).partitionBy("delivery").parquet(staging_dir)
    storage = Storage(spark, landing_dir)
    staged_files = storage.find(staging_dir, "delivery=*/part-*")
    for delivery_index in range(num_deliveries):
        storage.move_all(
            {
                f"{staging_dir}/{file}": f"{landing_dir}/{_escape_delivery_name(file)}"
                for file in staged_files[delivery_index::num_deliveries]
            }
        )
        yield delivery_index


def replay_archive_once(
    archive_df: DataFrame, landing_dir: str, include_file_name: bool = True
) -> None:
    """Run ``replay_archive`` with a single delivery."""
    list(replay_archive(archive_df, landing_dir, 1, include_file_name))


def decode_file_name(stored_name: Column | str) -> Column:
    """Recover the original ``file_name`` of a file written by ``replay_archive``, which escapes invalid file names."""
    name = unescape_path(stored_name)
    return F.when(name == DEFAULT_PARTITION, "").otherwise(name)


def replay_deliveries(
    archive_df: DataFrame, landing_dir: str, delivery_col: Column, num_deliveries: int
) -> Iterator[int]:
    """Replay archived rows into ``landing_dir`` by their zero-based ``delivery_col``, yielding after each delivery.

    Each delivery is a subdirectory that appears atomically. Its rows include their provenance columns, so they
    do not have to be grouped by file and no shuffle is needed.
    """
    staging_dir = f"{landing_dir}/_holding-{uuid.uuid4().hex}"
    storage = Storage(archive_df.sparkSession, landing_dir)
    archive_df.withColumn("delivery", delivery_col).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    for delivery_index in range(num_deliveries):
        if storage.exists(f"{staging_dir}/delivery={delivery_index}"):
            storage.move(
                f"{staging_dir}/delivery={delivery_index}",
                f"{landing_dir}/delivery-{delivery_index}",
            )
        yield delivery_index


def assign_deliveries_by_time(archive_df: DataFrame, num_deliveries: int) -> Column:
    """Return a delivery index column that splits rows into roughly equal-sized buckets ordered by ``file_time``."""
    percentiles = F.lit([n / num_deliveries for n in range(1, num_deliveries)])
    boundaries = (
        archive_df.agg(
            F.percentile_approx(to_epoch_micros("file_time"), percentiles)
        ).first()[0]
        or []
    )
    return sum(
        (
            (to_epoch_micros("file_time") > boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )


def _escape_delivery_name(staged_path: str) -> str:
    """Return a staged file's landing name, escaped so that Spark does not treat it as a hidden file or a glob."""
    name = unquote(staged_path.partition("/")[0].removeprefix("delivery="))
    return re.sub(
        r"^[._]|_$|[^\w .\-\x80-\U0010ffff]",
        lambda match: f"%{ord(match[0]):02X}",
        name,
    )
