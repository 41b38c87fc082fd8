"""Input datasets for the built-in queries, and an isolated workspace for their output."""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from stowhouse.schemas import (
    EMPLOYEES_SCHEMA,
    LANDED_PEOPLE_SCHEMA,
    MONTH_KEYS,
    PEOPLE_SCHEMA,
    RAW_LINES_SCHEMA,
    PEOPLE_STRING_SCHEMA,
)
from stowhouse.sources.landing import (
    UNLIMITED_BATCH_BYTES,
    replay_deliveries,
    assign_deliveries_by_time,
    replay_archive_once,
    replay_archive,
    stream_files,
    stream_landing,
)
from stowhouse.sources.parquet import read_parquet
from stowhouse.sources.storage import new_scratch_path
from stowhouse.warehouse.catalog import (
    register_external_table,
    create_database,
    read_table,
)
from stowhouse.warehouse.writers import save_table

# Datasets in a data directory; each is a Parquet file or directory named <dataset>.parquet.
DATASET_SCHEMAS = {
    "people": PEOPLE_SCHEMA,
    "people_landing": LANDED_PEOPLE_SCHEMA,
    "people_text": PEOPLE_STRING_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "employees_batch": EMPLOYEES_SCHEMA,
    "employees_replica": EMPLOYEES_SCHEMA,
    "employees_raw": RAW_LINES_SCHEMA,
}

# Number of deliveries used to replay an archived landing directory. The stream is restarted after each one.
DELIVERY_COUNT = 2


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


class Workspace:
    """A new database and scratch directory in shared storage.

    Both outlive the query, because the DataFrame it returns reads from them lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "workspace")
        self.database = f"stowhouse_{uuid.uuid4().hex[:12]}"
        create_database(spark, self.database, self.path("tables"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def dataset(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, name)

    def read(self, table: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read a table, selecting ``columns`` in the given order."""
        return read_table(self.spark, table).select(*columns)

    def store(self, name: str, partition_by: Sequence[str] = ()) -> str:
        """Copy a dataset into a table of the same name and return the qualified table name."""
        save_table(self.dataset(name), self.table(name), partition_by)
        return self.table(name)

    def store_employees(self) -> str:
        """Save the employees table, partitioned by year and month as in the warehouse, and return its name."""
        return self.store("employees", MONTH_KEYS)

    def attach(self, name: str) -> str:
        """Register a dataset as an external table without copying it and return the qualified table name."""
        register_external_table(
            self.spark,
            self.table(name),
            dataset_path(self.data_dir, name),
            DATASET_SCHEMAS[name],
        )
        return self.table(name)

    def land_people(self) -> str:
        """Recreate the landing directory archived in ``people_landing`` and return its path."""
        replay_archive_once(self.dataset("people_landing"), self.path("landing"))
        return self.path("landing")

    def people_arrivals(self) -> Iterator[DataFrame]:
        """Replay the ``people_landing`` files, yielding a stream over the landing directory after each delivery."""
        for _ in replay_archive(
            self.dataset("people_landing"), self.path("landing"), DELIVERY_COUNT
        ):
            yield stream_landing(self.spark, self.path("landing"), PEOPLE_SCHEMA)

    def timely_arrivals(
        self, landed_df: DataFrame, dir_name: str
    ) -> Iterator[DataFrame]:
        """Replay landed people rows into a directory in ``file_time`` order, yielding its stream after each delivery."""
        for _ in replay_deliveries(
            landed_df,
            self.path(dir_name),
            assign_deliveries_by_time(landed_df, DELIVERY_COUNT),
            DELIVERY_COUNT,
        ):
            yield stream_landing(
                self.spark, self.path(dir_name), PEOPLE_SCHEMA, UNLIMITED_BATCH_BYTES
            )

    def line_arrivals(self) -> Iterator[DataFrame]:
        """Replay the ``employees_raw`` files, yielding a stream of raw lines after each delivery."""
        for _ in replay_archive(
            self.dataset("employees_raw"), self.path("raw"), DELIVERY_COUNT
        ):
            yield stream_files(self.spark, self.path("raw"), RAW_LINES_SCHEMA)
