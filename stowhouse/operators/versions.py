"""Record versioning: latest-version deduplication, version history (SCD Type 2) and conflict detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.functions.hashes import row_hash
from stowhouse.functions.names import quote
from stowhouse.schemas import VERSION_ORDER
from stowhouse.sources.storage import materialize


def get_latest_versions(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row by ``order_cols`` for each non-null ``key``, with its ``update_count``.

    Uses an aggregate rather than a window: each task reduces a hot key to one row before the shuffle,
    and the same expression works on a stream.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_cols]
    latest = F.max(F.struct(*order_cols, *other_cols)).alias("latest")
    latest_df = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(latest, F.count("*").alias("update_count"))
    )
    return latest_df.select(key, "latest.*", "update_count").select(
        *df.columns, "update_count"
    )


def find_conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that have conflicting rows, with the ``differing_columns`` in schema order.

    Most keys have one version, so a first pass shuffles only 128-bit row hashes to find those with more.
    Only their rows are then compared column by column. Exact duplicates are aggregated before the comparison,
    which spreads a hot key across all tasks.
    """
    value_cols = [name for name in df.columns if name != key]
    keyed_df = df.filter(F.isnotnull(key))
    hashed_df = keyed_df.select(
        key,
        row_hash(value_cols, 1).alias("_one"),
        row_hash(value_cols, 2).alias("_two"),
    )
    flagged_df = hashed_df.groupBy(key).agg(
        F.expr("min(_one) != max(_one) OR min(_two) != max(_two) AS _varies")
    )
    conflicts_df = keyed_df.join(
        materialize(flagged_df.filter("_varies").select(key)), key, "left_semi"
    )

    versions_df = conflicts_df.groupBy(key, *value_cols).agg(
        F.count("*").alias("_copies")
    )
    diff_exprs = [
        F.when(
            F.expr(
                f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
            ),
            name,
        )
        for name, column in zip(value_cols, map(quote, value_cols))
    ]
    return versions_df.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *diff_exprs).alias("differing_columns"),
    )


def build_version_history(
    landed_df: DataFrame, key: str, rows_per_stretch: int = 1 << 16
) -> DataFrame:
    """Return each key's versions with ``version_no``, ``valid_from`` and ``valid_to`` (null for the current version).

    Rows are ordered by ``file_time``, ``file_name`` and ``row_no``; a row that differs from the previous one starts
    a new version. To avoid sorting a hot key in one task, files are split into chunks of ``rows_per_stretch`` rows
    that are compared independently, and only each chunk's first and last values are then sorted per key.
    """
    value_cols = [name for name in landed_df.columns if name not in VERSION_ORDER]
    chunk_keys = [key, "file_time", "file_name", "_stretch"]
    chunked_df = landed_df.filter(F.isnotnull(key)).withColumn(
        "_stretch", F.floor(F.col("row_no") / rows_per_stretch)
    )
    chunked_df = chunked_df.select(
        *chunk_keys, "row_no", F.struct(*value_cols).alias("_value")
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("row_no")
    runs_df = chunked_df.withColumn(
        "_repeats", F.lag("_value").over(chunk_window).eqNullSafe(F.col("_value"))
    ).filter("NOT _repeats")
    runs_df = runs_df.withColumn("_nth", F.row_number().over(chunk_window))

    chunk_aggs = {
        "_first": F.min_by("_value", "_nth"),
        "_last": F.max_by("_value", "_nth"),
        "_runs": F.count("*"),
    }
    chunk_stats_df = runs_df.groupBy(*chunk_keys).agg(
        *(expr.alias(name) for name, expr in chunk_aggs.items())
    )
    asc_window, desc_window = (
        Window.partitionBy(key).orderBy(*map(order, chunk_keys[1:]))
        for order in (F.asc, F.desc)
    )
    continues_previous = (
        F.lag("_last").over(asc_window).eqNullSafe(F.col("_first")).cast("int")
    )
    new_version_count = F.col("_runs") - F.col("_continues")
    later_chunks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_stats_df = chunk_stats_df.withColumn("_continues", continues_previous).select(
        *chunk_keys,
        "_runs",
        "_continues",
        (F.sum(new_version_count).over(asc_window) - F.col("_runs")).alias("_before"),
        F.last(F.when(new_version_count > 0, F.col("file_time")), ignorenulls=True)
        .over(later_chunks_window)
        .alias("_next"),
    )
    return (
        runs_df.join(chunk_stats_df, chunk_keys)
        .filter("_nth > _continues")
        .select(
            "_value.*",
            (F.col("_before") + F.col("_nth")).alias("version_no"),
            F.col("file_time").alias("valid_from"),
            F.expr("IF(_nth < _runs, file_time, _next) AS valid_to"),
        )
    )


def update_version_history(
    history_df: DataFrame, landed_df: DataFrame, changed_keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the full ``build_version_history`` result for keys with new rows, without rereading their earlier rows.

    ``changed_keys_df`` has one row per key, with ``_since``, the earliest ``file_time`` of its new rows. ``landed_df``
    must hold all of the key's rows from that time on. Versions in ``history_df`` that ended before then are unchanged.
    The version valid just before ``_since`` seeds the recomputation of later versions, replacing all earlier rows.
    ``history_df`` may already include the new rows.
    """
    value_cols = [name for name in landed_df.columns if name not in VERSION_ORDER]
    since = F.col("_since")
    prior_df = history_df.join(changed_keys_df, key).filter(F.col("valid_from") < since)
    is_closed = F.coalesce(F.col("valid_to") < since, F.lit(False))
    seed_df = prior_df.filter(~is_closed)
    order_cols = (
        F.col("valid_from").alias("file_time"),
        F.lit("").alias("file_name"),
        F.lit(0).alias("row_no"),
    )
    recent_df = (
        landed_df.join(changed_keys_df, key)
        .filter(F.col("file_time") >= since)
        .drop("_since")
    )
    rebuilt_df = build_version_history(
        recent_df.unionByName(seed_df.select(*value_cols, *order_cols)), key
    )
    rebuilt_df = rebuilt_df.join(
        seed_df.select(key, (F.col("version_no") - 1).alias("_ended")), key, "left"
    )
    rebuilt_df = rebuilt_df.withColumn(
        "version_no", F.expr("version_no + coalesce(_ended, 0)")
    )
    return (
        prior_df.filter(is_closed)
        .select(*history_df.columns)
        .union(rebuilt_df.select(*history_df.columns))
    )
