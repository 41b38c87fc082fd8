"""Streaming ingestion of landed rows. Each job creates its target tables if they do not exist."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.functions.partition_keys import MAX_PARTITIONS
from stowhouse.functions.times import MICROS_PER_DAY, floor_div, to_epoch_micros
from stowhouse.operators.cleaning import clean_people, get_incomplete_people
from stowhouse.operators.versions import (
    get_latest_versions,
    update_version_history,
    build_version_history,
)
from stowhouse.schemas import COUNTRY_KEYS, VERSION_ORDER
from stowhouse.session import create_local_df, run_concurrently
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.streaming.runner import LARGE_STATE_SETTINGS, process_available_batches
from stowhouse.warehouse.buckets import (
    BUCKETS,
    bucket_column_name,
    read_matching_buckets,
    upsert_by_key,
    with_bucket,
)
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table
from stowhouse.warehouse.writers import append_once

# Partition column of the history archive, in weeks since 1970. It is an upper bound on each row's actual week.
_WEEK_COLUMN = "up_to_week"


def ingest(
    stream: DataFrame, table: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> None:
    """Append the rows of each new file to ``table`` exactly once."""
    create_table(stream.sparkSession, table, stream.schema, partition_by)
    process_available_batches(
        stream, checkpoint, lambda batch, load_id: append_once(batch, table, load_id)
    )


def ingest_cleaned(
    landed: DataFrame, table: str, quarantine: str, checkpoint: str
) -> None:
    """Append cleaned person rows to a table partitioned by country, and incomplete rows to ``quarantine``."""
    spark = landed.sparkSession

    def clean_rows(df: DataFrame) -> DataFrame:
        return clean_people(df).drop("file_time")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        outputs = [
            (clean_rows(batch), table),
            (get_incomplete_people(batch), quarantine),
        ]
        run_concurrently(
            batch.sparkSession,
            [partial(append_once, *output, load_id) for output in outputs],
        )

    create_table(spark, table, clean_rows(landed).schema, COUNTRY_KEYS)
    create_table(spark, quarantine, get_incomplete_people(landed).schema)
    process_available_batches(landed, checkpoint, write_batch)


def ingest_deduplicated(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Append rows to ``table``, deduplicating within and across batches.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store keeps a hash of every distinct
    row on disk, and the cost of a batch depends only on its own size. A salted first pass removes most copies of
    heavily duplicated rows to avoid skew.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal values get the same hash.
    values = (
        F.expr(quote(name) + " + 0" * (dtype in ("float", "double")))
        for name, dtype in stream.dtypes
    )
    row_hash = F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )
    salted_df = stream.withColumns(
        {"_digest": row_hash, "_salt": F.spark_partition_id() % 64}
    )
    deduplicated_df = (
        salted_df.dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_salt")
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        if not append_once(batch, table, load_id):
            # An interrupted run already wrote these rows, but the batch must still be consumed to update the state.
            batch.write.format("noop").mode("append").save()

    create_table(stream.sparkSession, table, stream.schema)
    process_available_batches(
        deduplicated_df, checkpoint, write_batch, "append", LARGE_STATE_SETTINGS
    )


def ingest_latest(
    landed: DataFrame,
    table: str,
    checkpoint: str,
    key: str = "id",
    buckets: int = BUCKETS,
) -> None:
    """Upsert the latest landed row for each key into ``table``, with its ``file_name`` and ``update_count``.

    The state store holds the latest row per key, so an older row that arrives late never overwrites it. Each batch
    upserts full rows for the affected keys, which makes replays idempotent, and rewrites only their buckets.
    A new table starts with ``buckets`` buckets and gains more as it grows.
    """
    payload_columns = [name for name in landed.columns if name not in VERSION_ORDER]
    latest_df = get_latest_versions(landed, key, VERSION_ORDER).select(
        *payload_columns, "file_name", "update_count"
    )
    create_table(
        landed.sparkSession,
        table,
        with_bucket(latest_df, key, buckets).schema,
        [bucket_column_name(key, buckets)],
    )
    process_available_batches(
        latest_df,
        checkpoint,
        lambda batch, _: upsert_by_key(batch, table, key),
        "update",
        LARGE_STATE_SETTINGS,
    )


def ingest_history(
    landed: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    key: str = "id",
    buckets: int = BUCKETS,
) -> None:
    """Maintain each key's versions and validity periods (SCD Type 2) in ``table``; see ``build_version_history``.

    A late file can split a period that unchanged rows had only extended, so all rows are archived in ``<table>_rows``,
    partitioned by week. Each batch recomputes the history of its keys from each key's earliest new row onward, and
    skips partitions before the batch's earliest week. Rows with a null key go to ``quarantine``.
    """
    spark = landed.sparkSession
    archive_table = f"{table}_rows"
    week = floor_div(to_epoch_micros("file_time"), 7 * MICROS_PER_DAY)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        batch_spark = batch.sparkSession
        valid_df = batch.filter(F.isnotnull(key))
        append_once(batch.filter(F.isnull(key)), quarantine, load_id)
        min_week, max_week = valid_df.agg(F.min(week), F.max(week)).first()
        if min_week is None:
            return
        append_once(
            valid_df.withColumn(
                _WEEK_COLUMN, F.greatest(week, F.lit(max_week - MAX_PARTITIONS + 1))
            ),
            archive_table,
            load_id,
        )
        recent_df = (
            read_table(batch_spark, archive_table)
            .filter(F.col(_WEEK_COLUMN) >= min_week)
            .drop(_WEEK_COLUMN)
        )
        with scratch_folder(batch_spark, "history") as scratch:
            start_times = materialize(
                valid_df.groupBy(key).agg(F.min("file_time").alias("_since")), scratch
            )
            upsert_by_key(
                update_version_history(
                    read_matching_buckets(start_times, table, key),
                    recent_df,
                    start_times,
                    key,
                ),
                table,
                key,
            )

    empty_df = create_local_df(spark, [], landed.schema)
    empty_history_df = with_bucket(build_version_history(empty_df, key), key, buckets)
    create_table(spark, quarantine, landed.schema)
    create_table(
        spark,
        archive_table,
        empty_df.withColumn(_WEEK_COLUMN, week).schema,
        [_WEEK_COLUMN],
    )
    create_table(
        spark, table, empty_history_df.schema, [bucket_column_name(key, buckets)]
    )
    if open_table_for_write(spark, archive_table).partition_by != (_WEEK_COLUMN,):
        # One-time migration: repartition a bucket-partitioned archive by week.
        replace_table(
            read_table(spark, archive_table).select(
                *landed.columns, week.alias(_WEEK_COLUMN)
            ),
            archive_table,
            [_WEEK_COLUMN],
        )
    process_available_batches(landed, checkpoint, write_batch)
