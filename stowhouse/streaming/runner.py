"""Run a streaming query over all available data, checkpointing so that the next run can resume."""

import json
from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from stowhouse.session import (
    invalidate_file_listing_cache,
    session_settings,
    filter_unset_settings,
)
from stowhouse.sources.storage import Storage

# For state that grows with the data: store it on disk in RocksDB and upload only the changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For state with a few thousand groups: use few partitions, since each state partition writes a file per batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

# For watermarked streams. Use one watermark for both late-row filtering and state eviction (by default, the former
# lags one batch behind), and end each run with a no-data batch that applies the final watermark.
EVENT_TIME_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

type BatchWriter = Callable[[DataFrame, str], object]


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    batch_writer: BatchWriter,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_writer(batch, load_id)`` for every available micro-batch, then stop.

    On restart, Spark replays the uncommitted batch with the same rows and ``load_id``, so an idempotent writer
    gives exactly-once results. An aggregation saves its state as the batch is consumed, so its writer must read
    the batch once, in full. ``settings`` are defaults and do not override values set on the session.
    """
    spark = stream.sparkSession
    aqe_settings = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }
    # The query ID is stable for the life of the checkpoint, but the first batch may start before it is available.
    query_id_future = Future()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for streams, but the writers need it to handle skewed keys.
        with session_settings(batch.sparkSession, aqe_settings):
            batch_writer(batch, f"{query_id_future.result()}-{batch_id}")

    stream_writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with session_settings(spark, filter_unset_settings(spark, settings or {})):
        query = stream_writer.option("checkpointLocation", checkpoint).start()
        query_id_future.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
        invalidate_file_listing_cache(spark)


def parse_batch_id(load_id: str) -> int:
    """Extract the zero-based batch ID from a ``load_id`` generated by ``process_available_batches``."""
    return int(load_id.rpartition("-")[2])


def read_batch_watermark(spark: SparkSession, checkpoint: str, load_id: str) -> int:
    """Return a batch's watermark in microseconds. Spark records it in the offset log before the batch runs."""
    offset_log_entry = Storage(spark, checkpoint).read_text(
        f"{checkpoint}/offsets/{parse_batch_id(load_id)}"
    )
    return 1000 * json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]


def get_last_batch_id(
    spark: SparkSession, checkpoint: str, finished: bool = True
) -> int | None:
    """Return the ID of the last committed batch (last started if ``finished`` is false), or None if there is none."""
    log_files = Storage(spark, checkpoint).find(
        f"{checkpoint}/{'commits' if finished else 'offsets'}", "[0-9]*"
    )
    return max(map(int, filter(str.isdigit, log_files)), default=None)
