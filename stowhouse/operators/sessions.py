"""Sessionization: group rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.functions.times import MICROSECOND, floor_div, to_epoch_micros
from stowhouse.operators.joins import join_null_safe
from stowhouse.sources.storage import materialize


def compute_session_anchors(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Reduce ``df`` to anchor rows (``keys``, ``time_col``, ``row_count``) that produce the same sessions.

    Time is divided into buckets of length ``gap``. A key's rows in one bucket always share a session, even if more
    arrive later, so only the first and last timestamps are needed. The counts sum to the number of timestamped rows.
    """
    keys = list(map(quote, keys))
    ts = F.col(quote(time_col))
    first = F.struct(F.min(ts).alias(time_col), F.count("*").alias("row_count"))
    last = F.struct(F.max(ts).alias(time_col), F.lit(0).cast("long").alias("row_count"))
    anchors = F.when(F.min(ts) < F.max(ts), F.array(first, last)).otherwise(
        F.array(first)
    )
    buckets_df = (
        df.filter(ts.isNotNull())
        .groupBy(*keys, _time_bucket(ts, gap))
        .agg(anchors.alias("_ends"))
    )
    return buckets_df.select(*keys, F.inline("_ends"))


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    scratch: str | None = None,
) -> DataFrame:
    """Add ``session_start`` and ``session_end``, the first and last ``time_col`` values of each row's session.

    Consecutive rows with equal ``keys`` (null-safe) share a session if they are at most ``gap`` apart. ``time_col``
    is timezone-naive; a null timestamp gives a null session. Only the rows from ``compute_session_anchors`` are
    sessionized, so even a hot key sends at most two rows per time bucket to its task. The sessions are
    materialized, in ``scratch`` if given.
    """
    ts = F.col(quote(time_col))
    quoted_keys = list(map(quote, keys))
    window = F.session_window(
        F.timestamp_micros(to_epoch_micros(ts)), f"{gap // MICROSECOND} microseconds"
    )
    sessions = compute_session_anchors(df, keys, time_col, gap).groupBy(
        *quoted_keys, window
    )
    sessions = sessions.agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end")
    )
    buckets = F.explode(
        F.sequence(
            _time_bucket(F.col("session_start"), gap),
            _time_bucket(F.col("session_end"), gap),
        )
    )
    lookup_df = materialize(
        sessions.select(
            *quoted_keys, "session_start", "session_end", buckets.alias("_slot")
        ),
        scratch,
    )
    return join_null_safe(
        df.withColumn("_slot", _time_bucket(ts, gap)),
        lookup_df,
        [*keys, "_slot"],
        "left",
    ).drop("_slot")


def _time_bucket(ts: Column, gap: timedelta) -> Column:
    if gap < MICROSECOND:
        raise ValueError("the gap must be positive")
    return floor_div(to_epoch_micros(ts), gap // MICROSECOND)
