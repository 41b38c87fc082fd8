"""Finalized daily totals from watermarked event-time windows, with late rows quarantined instead of dropped."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.times import (
    MICROS_PER_DAY,
    MICROSECOND,
    floor_div,
    from_epoch_micros,
    to_epoch_micros,
)
from stowhouse.session import create_local_df, session_settings
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.streaming.runner import (
    EVENT_TIME_SETTINGS,
    SMALL_STATE_SETTINGS,
    read_batch_watermark,
    process_available_batches,
    get_last_batch_id,
)
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.writers import append_once

DAY_TOTALS_SCHEMA = "intake_date date, accepted_rows bigint"

# The watermark starts at 1970 and would drop earlier rows, so event time is ``file_time`` plus this offset.
_TIME_OFFSET_MICROS = 720_000 * MICROS_PER_DAY


def close_intake_days(
    landed: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    watermark_delay: timedelta = timedelta(days=3),
) -> None:
    """Count landed rows per ``file_time`` day and append each day's total to ``table`` when its window closes.

    After each batch, days that ended at least ``watermark_delay`` before the maximum event time are closed. Their
    totals are written once and evicted from state, so only the few open days remain. Late rows, whose day closed
    before their batch, are written unchanged to ``quarantine``. Restarts do not affect the result.
    """
    spark = landed.sparkSession
    event_time = F.timestamp_micros(
        to_epoch_micros("file_time") + _TIME_OFFSET_MICROS
    ).alias("event_time")
    events = landed.select(event_time).withWatermark(
        "event_time", f"{watermark_delay // MICROSECOND} microseconds"
    )
    daily_counts = events.groupBy(F.window("event_time", "1 day")).count()
    # Spark silently drops late rows, so union in the raw rows to make them available in the same batch.
    closed_df = daily_counts.select(
        F.struct(*_day_total_columns(F.col("window"), F.col("count"))).alias("closed")
    )
    combined_df = closed_df.unionByName(
        landed.select(F.struct("*").alias("row")), allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        day_end = (
            floor_div(to_epoch_micros("row.file_time"), MICROS_PER_DAY) + 1
        ) * MICROS_PER_DAY + _TIME_OFFSET_MICROS
        output_df = batch.filter(
            F.isnotnull("closed")
            | (day_end <= read_batch_watermark(spark, checkpoint, load_id))
        )
        with scratch_folder(batch.sparkSession, "closing") as scratch:
            output_df = materialize(output_df, scratch)
            counts = output_df.agg(F.count("closed"), F.count("row")).first()
            for struct_col, target_table, count in zip(
                ("closed", "row"), (table, quarantine), counts
            ):
                if count:
                    append_once(
                        output_df.filter(F.isnotnull(struct_col)).select(
                            f"{struct_col}.*"
                        ),
                        target_table,
                        load_id,
                    )

    create_table(spark, table, StructType.fromDDL(DAY_TOTALS_SCHEMA))
    create_table(spark, quarantine, landed.schema)
    with session_settings(spark, EVENT_TIME_SETTINGS):
        process_available_batches(
            combined_df, checkpoint, write_batch, "append", SMALL_STATE_SETTINGS
        )


def read_open_day_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the running totals of open days from the state store. The stream keeps no other state."""
    if get_last_batch_id(spark, checkpoint) is None:
        return create_local_df(spark, [], DAY_TOTALS_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*_day_total_columns(F.col("key.window"), F.col("value.count")))


def reconcile_intake_counts(
    spark: SparkSession, table: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Return ``accepted_rows``, ``late_rows`` and ``is_closed`` per ``intake_date``.

    Call this between runs. Every row is counted exactly once.
    """
    closed_df = read_table(spark, table).selectExpr(
        "*", "0L AS late_rows", "true AS is_closed"
    )
    late_df = read_table(spark, quarantine).selectExpr(
        "to_date(file_time)", "0L", "1L", "true"
    )
    combined_df = reduce(
        DataFrame.union,
        [
            closed_df,
            late_df,
            read_open_day_totals(spark, checkpoint).selectExpr("*", "0L", "false"),
        ],
    )
    sums = (F.sum(name).alias(name) for name in ("accepted_rows", "late_rows"))
    return combined_df.groupBy("intake_date").agg(
        *sums, F.bool_or("is_closed").alias("is_closed")
    )


def _day_total_columns(window: Column, count: Column) -> tuple[Column, Column]:
    day = F.to_date(
        from_epoch_micros(F.unix_micros(window["start"]) - _TIME_OFFSET_MICROS)
    )
    return day.alias("intake_date"), count.alias("accepted_rows")
