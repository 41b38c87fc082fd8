"""SparkSession helpers. Every job runs on a session supplied by its caller."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    *,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from spark-submit or the Spark defaults."""
    settings = dict(settings or {})
    builder = SparkSession.builder.appName("stowhouse").config(
        map=DEFAULT_SETTINGS | settings
    )
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    if is_local(spark):
        local_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            # Listing thousands of directories on a local disk is faster than launching a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
        for key, value in filter_unset_settings(spark, local_settings).items():
            spark.conf.set(key, value)
        if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
            log.warning(
                "the JVM has no UTF-8 locale and cannot name local partition folders with accents"
            )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for expensive work on few rows, such as a list of files to open."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and settings but its own temporary views and caches."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_settings.get(key) != value and new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session


def invalidate_file_listing_cache(spark: SparkSession) -> None:
    """Invalidate the session's cached table file listings so that it sees writes from other sessions."""
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Its size is known to the planner and it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
