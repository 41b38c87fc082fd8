"""Delivery bursts: session windows over ``file_time`` that late files can extend or merge, with no lateness limit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.times import (
    MICROS_PER_DAY,
    MICROSECOND,
    floor_div,
    to_epoch_micros,
)
from stowhouse.operators.sessions import compute_session_anchors, with_sessions
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.streaming.runner import process_available_batches
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table
from stowhouse.warehouse.writers import append_once

BURSTS_SCHEMA = "burst_start timestamp_ntz, burst_end timestamp_ntz, file_count bigint, row_count bigint"

_FILE_STATS_SCHEMA = (
    "file_name string, file_time timestamp_ntz, row_count bigint, period bigint"
)
_PERIOD_MICROS = 30 * MICROS_PER_DAY


def update_bursts(
    landed: DataFrame, table: str, checkpoint: str, gap: timedelta = timedelta(hours=12)
) -> None:
    """Maintain one row per burst in ``table``. A burst is a session with at most ``gap`` between consecutive rows.

    Spark's streaming session windows either evict a burst at the watermark or store all of its file names in one
    state value, so this stream is stateless. Each batch appends a few anchor rows per file to ``<table>_files``
    (see ``compute_session_anchors``), then recomputes and replaces the affected bursts from that table.
    Partitions for other periods are not read. Replaying a batch is idempotent.
    """
    file_stats_table = f"{table}_files"

    def write_batch(batch: DataFrame, load_id: str) -> None:
        spark = batch.sparkSession
        event_time = to_epoch_micros("file_time")
        with scratch_folder(spark, "bursts") as scratch:
            anchors = materialize(
                compute_session_anchors(batch, ["file_name"], "file_time", gap), scratch
            )
            min_time, max_time = anchors.agg(
                F.min(event_time), F.max(event_time)
            ).first()
            if min_time is None:
                return
            append_once(
                anchors.withColumn("period", floor_div(event_time, _PERIOD_MICROS)),
                file_stats_table,
                load_id,
            )

            open_table_for_write(spark, table)
            existing_df = read_table(spark, table)
            is_affected = _within(
                min_time - gap // MICROSECOND, max_time + gap // MICROSECOND
            )
            min_start = F.min(to_epoch_micros("burst_start"))
            max_end = F.max(to_epoch_micros("burst_end"))
            expanded_bounds = F.least(min_start, F.lit(min_time)), F.greatest(
                max_end, F.lit(max_time)
            )
            min_time, max_time = (
                existing_df.filter(is_affected).agg(*expanded_bounds).first()
            )
            period_filter = F.col("period").between(
                min_time // _PERIOD_MICROS, max_time // _PERIOD_MICROS
            )
            file_stats = read_table(spark, file_stats_table).filter(
                period_filter & event_time.between(min_time, max_time)
            )
            bursts = with_sessions(file_stats, [], "file_time", gap, scratch).groupBy(
                "session_start", "session_end"
            )
            bursts = bursts.agg(F.countDistinct("file_name"), F.sum("row_count"))
            replace_table(
                existing_df.filter(~is_affected).union(bursts).hint("rebalance"), table
            )

    create_table(
        landed.sparkSession,
        file_stats_table,
        StructType.fromDDL(_FILE_STATS_SCHEMA),
        ["period"],
    )
    create_table(landed.sparkSession, table, StructType.fromDDL(BURSTS_SCHEMA))
    process_available_batches(
        landed.select("file_name", "file_time"), checkpoint, write_batch
    )


def _within(start_micros: int, end_micros: int) -> Column:
    return (to_epoch_micros("burst_end") >= start_micros) & (
        to_epoch_micros("burst_start") <= end_micros
    )
