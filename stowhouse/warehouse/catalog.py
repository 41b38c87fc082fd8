"""Database and table DDL and metadata. Works with Spark's in-memory catalog and with a Hive metastore."""

import json
import logging
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count, takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.names import quote, quote_table
from stowhouse.session import create_local_df
from stowhouse.sources.storage import Storage, scratch_folder

log = logging.getLogger(__name__)

# Holds a managed table's definition and UID. It lives in the table directory and is deleted when the table is dropped.
TABLE_METADATA_FILE = "_table.json"
# Each metadata update is a new file, so a crash cannot leave it partially written. The highest version is current.
_VERSIONED_METADATA_FILE = "_table_{:06}.json"

# Re-registering a table temporarily changes the database location, so no other table may be created meanwhile.
_DDL_LOCK = threading.RLock()


class BucketSpec(NamedTuple):
    """Rows are hashed by ``key`` into ``buckets`` buckets and sorted by ``key`` within each file."""

    key: str
    buckets: int


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table. ``kind`` is MANAGED, EXTERNAL or VIEW."""

    name: str
    kind: str
    location: str | None
    schema: StructType
    partition_by: tuple[str, ...]
    is_parquet: bool
    compression: str
    bucketing: BucketSpec | None


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    """Return a table's catalog metadata."""
    description = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table(table)} AS JSON").collect()[0][0]
    )
    has_single_bucket_col = len(description.get("bucket_columns", ())) == 1
    return TableInfo(
        name=table,
        kind=description["type"],
        location=description.get("location"),
        schema=read_table(spark, table).schema,
        partition_by=tuple(description.get("partition_columns", ())),
        is_parquet="parquet"
        in f"{description.get('provider')} {description.get('serde_library')}".lower(),
        compression=description.get("storage_properties", {}).get(
            "compression", "snappy"
        ),
        bucketing=(
            BucketSpec(*description["bucket_columns"], int(description["num_buckets"]))
            if has_single_bucket_col
            else None
        ),
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table`` or ``database.table``. Partition columns come last."""
    return spark.table(quote_table(table))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(quote_table(table))


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the catalog persists across applications."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def get_default_table_location(spark: SparkSession, table: str) -> str:
    """Return the warehouse directory for a managed table with this name."""
    database, _, name = table.lower().rpartition(".")
    return f"{_get_database_location(spark, database or spark.catalog.currentDatabase())}/{name}"


def _get_database_location(spark: SparkSession, database: str) -> str:
    return unquote(spark.catalog.getDatabase(database).locationUri)


def _execute_ddl_with_location(
    spark: SparkSession, statement: str, location: str
) -> None:
    # Qualify the path: unlike readers and writers, SQL resolves relative locations against the warehouse directory.
    spark.sql(
        f"{statement} LOCATION :location",
        args={"location": Storage(spark, location).qualified(location)},
    )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote(name)}"
    if location is None:
        spark.sql(statement)
    else:
        _execute_ddl_with_location(spark, statement, location)


def create_database_for_table(spark: SparkSession, table: str) -> None:
    """Create the database in a qualified table name if it does not exist."""
    if "." in table:
        create_database(spark, table.split(".")[-2])


def list_databases(spark: SparkSession) -> DataFrame:
    """Return one ``database_name`` row per database."""
    return spark.sql("SHOW DATABASES").toDF("database_name")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return ``database_name`` and ``table_name`` for each table or view in a database, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {quote(database)}").filter("NOT isTemporary")
    return tables_df.select(
        F.col("namespace").alias("database_name"),
        F.col("tableName").alias("table_name"),
    )


@contextmanager
def using_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the current database to ``name`` for the duration of a ``with`` block."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote(name))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _build_create_table_sql(
    table: str,
    schema: StructType,
    partition_by: Sequence[str],
    compression: str,
    bucketing: Sequence | None = None,
) -> str:
    if not compression.replace("_", "").isalnum():
        raise ValueError(f"not a compression codec: {compression!r}")
    columns = ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    layout = (
        f"PARTITIONED BY ({', '.join(map(quote, partition_by))})"
        if partition_by
        else ""
    )
    if bucketing:
        key = quote(bucketing[0])
        num_buckets = int(bucketing[1])
        layout += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    return (
        f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({columns}) "
        f"USING PARQUET OPTIONS (compression '{compression}') {layout}"
    )


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    identity: str | None = None,
    bucketing: BucketSpec | None = None,
) -> bool:
    """Create a managed Parquet table if it does not exist, and return whether it was created.

    A table that an earlier application left in storage counts as existing; see ``discover_table``. A directory at
    the table's location that the warehouse did not create is registered as an external table. When creating a new
    version of a table, pass that table's UID as ``identity``.
    """
    with _DDL_LOCK:
        if table_exists(spark, table):
            return False
        location = get_default_table_location(spark, table)
        try:
            spark.sql(
                _build_create_table_sql(
                    table, schema, partition_by, compression, bucketing
                )
            )
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS" or has_metastore(
                spark
            ):
                raise
            if not discover_table(spark, table):
                log.info(
                    "%s is not in the catalog; attaching the folder of its name", table
                )
                register_external_table(
                    spark, table, location, schema, partition_by, compression
                )
            return False
    metadata = {
        "schema": schema.jsonValue(),
        "partition_by": list(partition_by),
        "compression": compression,
    }
    metadata |= {
        "bucketing": bucketing,
        "identity": uuid.uuid4().hex if identity is None else identity,
    }
    Storage(spark, location).write_text(
        f"{location}/{TABLE_METADATA_FILE}", json.dumps(metadata)
    )
    return True


def _read_table_metadata(spark: SparkSession, location: str) -> dict:
    storage = Storage(spark, location)
    paths = _list_metadata_files(storage, location)
    return json.loads(storage.read_text(paths[-1]) or "{}") if paths else {}


def _list_metadata_files(storage: Storage, location: str) -> list[str]:
    names = chain([TABLE_METADATA_FILE], map(_VERSIONED_METADATA_FILE.format, count(1)))
    return list(takewhile(storage.exists, (f"{location}/{name}" for name in names)))


def update_table_schema(
    spark: SparkSession, table: TableInfo, schema: StructType
) -> None:
    """Update a table's schema, first in its stored metadata and then in the catalog. Data files are not modified."""
    if metadata := _read_table_metadata(spark, table.location):
        storage = Storage(spark, table.location)
        temp_path = f"{table.location}/_draft-{uuid.uuid4().hex}.json"
        storage.write_text(
            temp_path, json.dumps(metadata | {"schema": schema.jsonValue()})
        )
        version = len(_list_metadata_files(storage, table.location))
        storage.move(
            temp_path, f"{table.location}/{_VERSIONED_METADATA_FILE.format(version)}"
        )
    # Use the JVM catalog API: SQL can add a column to a Parquet table but cannot change a column's type.
    jvm_session = spark._jsparkSession
    identifier = (
        jvm_session.sessionState()
        .sqlParser()
        .parseTableIdentifier(quote_table(table.name))
    )
    jvm_session.sessionState().catalog().alterTableSchema(
        identifier, jvm_session.parseDataType(schema.json())
    )
    spark.catalog.refreshTable(quote_table(table.name))


def get_table_uid(spark: SparkSession, table: TableInfo) -> str:
    """Return the table's UID, which survives rewrites but not a drop. Empty for an external table."""
    return _read_table_metadata(spark, table.location).get("identity", "")


def discover_table(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists in the catalog or was left in the database directory by an earlier application.

    The in-memory catalog is lost when the application exits, but the files remain. A table found only in storage
    is re-registered with its schema and partitions. It is registered as managed, so a drop also deletes its files.
    """
    with _DDL_LOCK:
        if (in_catalog := table_exists(spark, table)) or has_metastore(spark):
            return in_catalog
        location = get_default_table_location(spark, table)
        if not (metadata := _read_table_metadata(spark, location)):
            return False
        schema = StructType.fromJson(metadata["schema"])
        partition_by = metadata["partition_by"]
        database = quote(table.rpartition(".")[0] or spark.catalog.currentDatabase())
        # Spark only creates a managed table in an empty directory, but allows changing its location afterwards.
        with scratch_folder(spark, "adoption") as empty_dir:
            _execute_ddl_with_location(
                spark, f"ALTER DATABASE {database} SET", empty_dir
            )
            try:
                spark.sql(
                    _build_create_table_sql(
                        table,
                        schema,
                        partition_by,
                        metadata["compression"],
                        metadata.get("bucketing"),
                    )
                )
                _execute_ddl_with_location(
                    spark, f"ALTER TABLE {quote_table(table)} SET", location
                )
            finally:
                _execute_ddl_with_location(
                    spark, f"ALTER DATABASE {database} SET", location.rpartition("/")[0]
                )
        if partition_by:
            spark.catalog.recoverPartitions(quote_table(table))
        return True


def open_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist, and discover the tables earlier applications left in its directory."""
    create_database(spark, name, location)
    database_dir = _get_database_location(spark, name)
    for metadata_path in Storage(spark, database_dir).find(
        database_dir, f"*/{TABLE_METADATA_FILE}"
    ):
        discover_table(spark, f"{name}.{metadata_path.partition('/')[0]}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. For a managed table, Spark also deletes the files."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    """Create an external table over existing files and recover its partitions.

    No files are modified. Calling this again only registers partitions added since the last call.
    """
    _execute_ddl_with_location(
        spark,
        _build_create_table_sql(table, schema, partition_by, compression),
        location,
    )
    if partition_by:
        spark.catalog.recoverPartitions(quote_table(table))


def describe_columns(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Return one row of catalog metadata per column of each table."""
    rows = []
    for table in (describe_table(spark, name) for name in tables):
        for position, field in enumerate(table.schema, start=1):
            column_info = (
                field.name,
                position,
                field.dataType.simpleString(),
                field.nullable,
            )
            rows.append(
                (
                    table.name.split(".")[-1],
                    *column_info,
                    field.name in table.partition_by,
                    table.kind,
                )
            )
    return create_local_df(
        spark,
        rows,
        "table_name string, column_name string, column_position int, data_type string, "
        "is_nullable boolean, is_partition boolean, table_type string",
    )
