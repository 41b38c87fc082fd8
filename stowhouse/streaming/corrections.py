"""Stream-stream interval join that matches each incomplete record to subsequent complete records with the same id.

Spark's built-in stream-stream join produces every matching pair and processes each join key in one task, so a
frequently revised id would cause severe skew. Instead, both sides are buffered in tables, partitioned by day so
that expired state can be dropped without a scan. Matches are counted using running totals per id, ordered by event
time, so the pairs are never materialized.
"""

import json
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import WarehouseError
from stowhouse.functions.times import (
    MICROS_PER_DAY,
    MICROSECOND,
    floor_div,
    to_epoch_micros,
)
from stowhouse.operators.timelines import accumulate
from stowhouse.session import run_concurrently
from stowhouse.sources.storage import Storage, materialize, scratch_folder
from stowhouse.streaming.runner import (
    parse_batch_id,
    process_available_batches,
    get_last_batch_id,
)
from stowhouse.warehouse.catalog import create_table, read_table
from stowhouse.warehouse.maintenance import drop_partitions
from stowhouse.warehouse.writers import append_once

_ROW_SCHEMA = "file_name string, row_no bigint, id bigint"
_TOTALS_SCHEMA = (
    "count bigint, first struct<time: bigint, file_name: string, row_no: bigint>"
)
# Sentinels that sort before and after any timestamp, in microseconds.
_NEVER, _FOREVER = -(2**62), 2**62


class MaxEventTimes(NamedTuple):
    """Maximum event time seen on each input stream, in microseconds."""

    incomplete: int = _NEVER
    complete: int = _NEVER


class CorrectionJoin:
    """Interval join that writes ``correction_count``, ``correction_file`` and ``correction_row_no`` to ``table``.

    A complete row corrects an incomplete row with the same non-null ``id`` if its ``file_time`` is between zero and
    ``within`` later. A match is stored by the batch in which its second side arrives. An incomplete row is emitted
    to ``table``, matched or not, once both streams have passed the end of its join window or have ended. Each stream
    must arrive in event-time order, but either may run ahead of the other. Rows older than their own stream's
    maximum event time go to ``<table>_late``. An interrupted batch is replayed without creating duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        checkpoint: str,
        within: timedelta = timedelta(days=7),
    ):
        self._spark = spark
        self._checkpoint = checkpoint
        self._within = within // MICROSECOND
        self._storage = Storage(spark, checkpoint)
        self._end_marker = f"{checkpoint}/clocks/ended"
        self.table, self.late = table, f"{table}_late"
        self.waiting = f"{table}_waiting"
        self.held = f"{table}_held"
        self.matches = f"{table}_matches"
        table_schemas = {
            self.table: f"{_ROW_SCHEMA}, correction_count bigint, correction_file string, correction_row_no bigint",
            self.late: f"{_ROW_SCHEMA}, is_complete boolean",
            self.waiting: f"{_ROW_SCHEMA}, time bigint, batch bigint, day bigint",
            self.held: f"id bigint, time bigint, {_TOTALS_SCHEMA}, batch bigint, day bigint",
            self.matches: f"{_ROW_SCHEMA}, time bigint, {_TOTALS_SCHEMA}, day bigint",
        }
        for table_name, ddl in table_schemas.items():
            schema = StructType.fromDDL(ddl)
            create_table(
                spark, table_name, schema, ["day"] if "day" in schema.names else []
            )

    def advance(self, incomplete: DataFrame, complete: DataFrame) -> None:
        """Process the rows that have landed on both streams since the last run."""
        columns = (
            "file_name",
            "row_no",
            F.col("id").cast("long").alias("id"),
            to_epoch_micros("file_time").alias("time"),
        )
        streams_by_side = {False: incomplete, True: complete}
        streams = [
            df.select(*columns, F.lit(side).alias("is_complete"))
            for side, df in streams_by_side.items()
        ]
        process_available_batches(
            streams[0].union(streams[1]), self._checkpoint, self._take_in
        )

    def finish(self) -> None:
        """Mark both streams as ended, emit all pending rows and clear the join state."""
        last_batch_id = get_last_batch_id(self._spark, self._checkpoint)
        if last_batch_id != get_last_batch_id(
            self._spark, self._checkpoint, finished=False
        ):
            raise WarehouseError(
                f"a run for {self.table} was stopped; run it again first"
            )
        self._storage.touch(self._end_marker)
        self._settle(
            self._spark,
            self._clocks(last_batch_id),
            MaxEventTimes(_FOREVER, _FOREVER),
            "end",
        )

    def so_far(self) -> DataFrame:
        """Return the finalized rows in ``table`` plus pending rows with their current matches. Call between runs."""
        watermark = self._horizon(
            self._clocks(get_last_batch_id(self._spark, self._checkpoint))
        )
        return read_table(self._spark, self.table).union(
            self._report(self._spark, watermark, _FOREVER)
        )

    def _take_in(self, batch: DataFrame, load_id: str) -> None:
        if self._storage.exists(self._end_marker):
            raise WarehouseError(
                f"the feeds of {self.table} have ended, but more rows have arrived"
            )
        spark = batch.sparkSession
        batch_id = parse_batch_id(load_id)
        prev_max_times = self._clocks(batch_id - 1 if batch_id else None)
        is_complete = F.col("is_complete")
        is_late = F.col("time") < F.when(
            is_complete, prev_max_times.complete
        ).otherwise(prev_max_times.incomplete)
        with scratch_folder(spark, "corrections") as scratch:
            rows = materialize(
                batch.withColumns(
                    {"batch": F.lit(batch_id).cast("long"), "day": _epoch_day()}
                ),
                scratch,
            )
            max_time_aggs = (
                F.max(F.when(is_complete == side, F.col("time")))
                for side in (False, True)
            )
            *max_times, late_count = rows.agg(
                *map(F.greatest, max_time_aggs, map(F.lit, prev_max_times)),
                F.count_if(is_late),
            ).first()

            first_row = F.min(F.struct("time", "file_name", "row_no")).alias("first")
            complete_groups = rows.filter(
                is_complete & ~is_late & F.isnotnull("id")
            ).groupBy("id", "time", "batch", "day")
            rows_by_table = {
                self.waiting: rows.filter(~is_complete & ~is_late).drop("is_complete")
            }
            rows_by_table[self.held] = complete_groups.agg(
                F.count("*").alias("count"), first_row
            )
            if late_count:
                rows_by_table[self.late] = rows.filter(is_late).drop(
                    "time", "batch", "day"
                )
            run_concurrently(
                spark,
                [
                    partial(append_once, df, table, load_id)
                    for table, df in rows_by_table.items()
                ],
            )
            append_once(
                materialize(self._new_matches(rows, batch_id, scratch), scratch),
                self.matches,
                load_id,
            )
        self._settle(spark, prev_max_times, MaxEventTimes(*max_times), load_id)
        self._storage.write_text(
            f"{self._checkpoint}/clocks/{batch_id}", json.dumps(max_times)
        )

    def _new_matches(self, rows: DataFrame, batch_id: int, scratch: str) -> DataFrame:
        """For each pending row, aggregate the matches where at least one side arrived in batch ``batch_id``."""
        spark = rows.sparkSession
        is_new = F.col("batch") == batch_id
        event_time = F.col("time")
        ids = materialize(rows.select("id").distinct(), scratch)
        state_dfs = (
            read_table(spark, table).join(ids, "id", "left_semi")
            for table in (self.waiting, self.held)
        )
        incomplete_df, complete_df = run_concurrently(
            spark, [partial(materialize, df, scratch) for df in state_dfs]
        )

        # Matches in the join window = complete rows from the window start onward, minus those after the window end.
        probes = incomplete_df.withColumn("sign", F.explode(F.lit([1, -1])))
        probe_time = F.when(F.col("sign") > 0, event_time).otherwise(
            event_time + self._within + 1
        )
        measures = {"count": (F.col("count"), F.sum), "first": (F.col("first"), F.min)}
        measures |= {
            f"new_{name}": (F.when(is_new, value), agg_fn)
            for name, (value, agg_fn) in measures.items()
        }
        running_totals = accumulate(
            probes,
            complete_df,
            ["id"],
            (probe_time, event_time),
            measures,
            backward=False,
            scratch=scratch,
        )
        match_count, first_match = (
            F.when(is_new, F.col(name)).otherwise(F.col(f"new_{name}"))
            for name in ("count", "first")
        )
        match_aggs = F.sum(F.col("sign") * match_count).alias("count"), F.min(
            first_match
        ).alias("first")
        return (
            running_totals.groupBy("file_name", "row_no", "id", "time", "day")
            .agg(*match_aggs)
            .filter("count > 0")
        )

    def _settle(
        self,
        spark: SparkSession,
        before: MaxEventTimes,
        now: MaxEventTimes,
        load_id: str,
    ) -> None:
        """Emit rows whose join window closed between ``before`` and ``now``, and drop expired state partitions."""
        watermark = self._horizon(now)
        if self._horizon(before) < watermark:
            append_once(
                self._report(spark, self._horizon(before), watermark),
                self.table,
                load_id,
            )
        for table, retention_cutoff in (
            (self.waiting, watermark),
            (self.matches, watermark),
            (self.held, now.incomplete),
        ):
            drop_partitions(
                spark, table, F.col("day") < retention_cutoff // MICROS_PER_DAY
            )

    def _report(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        """Return the join results for pending rows with an event time in ``[start, end)``."""
        rows = read_table(spark, self.waiting).unionByName(
            read_table(spark, self.matches), allowMissingColumns=True
        )
        in_range = F.col("day").between(
            start // MICROS_PER_DAY, end // MICROS_PER_DAY
        ) & F.col("time").between(start, end - 1)
        return (
            rows.filter(in_range)
            .groupBy("file_name", "row_no", "id")
            .agg(
                F.coalesce(F.sum("count"), F.lit(0)).alias("correction_count"),
                F.min("first")["file_name"].alias("correction_file"),
                F.min("first")["row_no"].alias("correction_row_no"),
            )
        )

    def _horizon(self, max_times: MaxEventTimes) -> int:
        """Return the join watermark: both streams have passed the join window of every row before this time."""
        return min(max_times) - self._within

    def _clocks(self, batch_id: int | None) -> MaxEventTimes:
        if batch_id is None:
            return MaxEventTimes()
        return MaxEventTimes(
            *json.loads(
                self._storage.read_text(f"{self._checkpoint}/clocks/{batch_id}")
            )
        )


def _epoch_day() -> Column:
    return floor_div(F.col("time"), MICROS_PER_DAY)
