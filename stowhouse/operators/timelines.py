"""Skew-resistant running aggregates over each key's timeline.

A window partitioned by key sorts all of a key's rows in one task. Instead, sampled split points range-partition
large keys into slices of roughly equal size. Probes and events are merged in time order within each slice, and
earlier slices are summarized in one carry-in row. Keys too small to split, nearly all of them, need one shuffle.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.sources.storage import materialize

# Approximate cap on split points across all keys. They are broadcast, so must stay bounded for any input size.
MAX_SPLIT_POINTS = 1 << 15
# Rows sampled per split point. Higher values give more evenly sized slices.
SAMPLES_PER_SPLIT_POINT = 16

# An aggregate that can be reapplied to its own partial results, such as ``F.sum``, ``F.min`` or ``F.max``.
type Combine = Callable[[Column], Column]


def accumulate(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[Column, Column],
    measures: Mapping[str, tuple[Column, Combine]],
    *,
    backward: bool = True,
    strict: bool = False,
    slices: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Add ``measures`` to each probe row, aggregated over the events with the same key as of the probe's time.

    ``time_cols`` holds the probe and event time columns. If ``backward`` is false, events from the probe's time
    onwards are used instead. ``strict`` excludes events at exactly the probe's time. A measure is null if no events
    match, and null keys or times never match. The combined input is split into roughly ``slices`` ranges, by default
    four per shuffle partition; this does not affect the result. Both inputs are scanned several times, so
    materialize any that is expensive to compute. The split points are materialized, in ``scratch`` if given.
    """
    merged_df = _union_and_slice(
        probes_df,
        events_df,
        keys,
        time_cols,
        measures,
        backward,
        strict,
        slices,
        scratch,
    )
    time_order = F.asc_nulls_first("time") if backward else F.desc_nulls_first("time")
    slice_window = Window.partitionBy("key", "slice").orderBy(
        time_order, F.col("probe").isNull() == strict
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    agg_funcs = {
        f"measure{i}": agg_func for i, (_, agg_func) in enumerate(measures.values())
    }
    running_aggs = {
        name: agg_func(F.col(name)).over(running_window)
        for name, agg_func in agg_funcs.items()
    }
    result_df = merged_df.withColumns(running_aggs).filter("probe IS NOT NULL")
    return result_df.select(
        "probe.*",
        *(F.col(agg_col).alias(name) for agg_col, name in zip(running_aggs, measures)),
    )


def _union_and_slice(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[Column, Column],
    measures: Mapping[str, tuple[Column, Combine]],
    backward: bool,
    strict: bool,
    slices: int | None,
    scratch: str | None,
) -> DataFrame:
    """Union probes, events and carry-in rows, each with ``key``, ``slice`` and ``time`` (null for carry-in rows).

    Slice 2n lies between split points n - 1 and n, and slice 2n + 1 is the exact time of split point n. The carry-in
    row holds the full aggregate for that time, so its events are omitted and its probes are spread across all split
    points with that time.
    """
    value_cols = {
        f"measure{i}": value for i, (value, _) in enumerate(measures.values())
    }
    agg_exprs = [
        agg_func(F.col(name))
        for name, (_, agg_func) in zip(value_cols, measures.values())
    ]
    probes_df, events_df = _select_working_columns(
        probes_df, keys, time_cols[0], probe=F.struct("*")
    ), _select_working_columns(events_df, keys, time_cols[1], **value_cols)
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in _union_key_times(probes_df, events_df).schema
    }
    probes_df, events_df = probes_df.withColumns(casts), events_df.withColumns(
        casts
    ).filter("usable")
    split_points_df = _sample_split_points(
        _union_key_times(probes_df, events_df), slices, backward, scratch
    )
    probes_df, events_df = (
        _add_split_point_indexes(df, split_points_df, backward)
        for df in (probes_df, events_df)
    )

    left_idx = F.col("passed")
    right_idx = F.col("reached")
    partition_id = F.spark_partition_id()
    boundary_slice = (
        2
        * (left_idx + F.pmod(partition_id, F.greatest(right_idx - left_idx, F.lit(1))))
        + 1
    )
    slice_id = (
        F.when(~F.col("usable"), -1 - partition_id)
        .when(left_idx == right_idx, 2 * left_idx)
        .otherwise(boundary_slice)
    )
    # The first slice in which the event applies to every probe.
    first_carry_slice = (
        F.greatest(2 * left_idx + 1, 2 * right_idx) if strict else 2 * left_idx + 1
    )
    partials = (
        events_df.filter("is_cut")
        .withColumn("slice", first_carry_slice)
        .select("key", "slice", *value_cols)
    )
    all_slices_df = split_points_df.select(
        "key", F.explode(F.sequence(F.lit(1), 2 * F.size("cuts"))).alias("slice")
    )
    partials = partials.unionByName(all_slices_df, allowMissingColumns=True).groupBy(
        "key", "slice"
    )
    partials = partials.agg(
        *(expr.alias(name) for name, expr in zip(value_cols, agg_exprs))
    )
    running_window = Window.partitionBy("key").orderBy("slice")
    carry_in_df = partials.withColumns(
        {name: expr.over(running_window) for name, expr in zip(value_cols, agg_exprs)}
    )

    sliced_df = probes_df.unionByName(
        events_df.filter(left_idx == right_idx), allowMissingColumns=True
    )
    sliced_df = sliced_df.select(
        "key", slice_id.alias("slice"), "time", "probe", *value_cols
    )
    return sliced_df.unionByName(carry_in_df, allowMissingColumns=True)


def _select_working_columns(
    rows: DataFrame, keys: Sequence[str], time: Column, **payload: Column
) -> DataFrame:
    """Project to the internal working columns, so that input column names cannot collide with them."""
    key_cols = [F.col(quote(key)) for key in keys] or [F.lit(0)]
    key = F.struct(*(key_col.alias(f"part{i}") for i, key_col in enumerate(key_cols)))
    all_non_null = reduce(
        operator.and_, (column.isNotNull() for column in (*key_cols, time))
    )
    columns = {"key": key, "time": time, "usable": all_non_null} | payload
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _union_key_times(probes_df: DataFrame, events_df: DataFrame) -> DataFrame:
    return (
        probes_df.filter("usable")
        .select("key", "time")
        .union(events_df.filter("usable").select("key", "time"))
    )


def _sample_split_points(
    key_times_df: DataFrame, slices: int | None, backward: bool, scratch: str | None
) -> DataFrame:
    """Sample the split points (``cuts``) of each ``key`` that has any, materialized so retries cannot resample."""
    slices = min(
        slices
        or 4 * int(key_times_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLIT_POINTS,
    )
    sample_df = key_times_df.sample(
        min(slices * SAMPLES_PER_SPLIT_POINT / max(key_times_df.count(), 1), 1.0),
        seed=0,
    )
    # The sample is sorted in a single task, but MAX_SPLIT_POINTS bounds its size.
    ranked_df = sample_df.withColumn(
        "rank", F.row_number().over(Window.orderBy("key", "time"))
    )
    points_by_key = ranked_df.filter(
        F.col("rank") % SAMPLES_PER_SPLIT_POINT == 0
    ).groupBy("key")
    return materialize(
        points_by_key.agg(F.sort_array(F.collect_list("time"), backward).alias("cuts")),
        scratch,
    )


def _add_split_point_indexes(
    rows: DataFrame, split_points_df: DataFrame, backward: bool
) -> DataFrame:
    """Add the left (``passed``) and right (``reached``) insertion indexes of each time in its key's split points."""
    steps = F.lit(
        [1 << power for power in range(MAX_SPLIT_POINTS.bit_length(), -1, -1)]
    )

    def binary_search(precedes: Callable[[Column, Column], Column]) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                precedes(F.get("cuts", index + step - 1), F.col("time")), index + step
            ).otherwise(index)

        return F.when(F.isnull("cuts"), 0).otherwise(
            F.aggregate(steps, F.lit(0), advance)
        )

    before, not_after = (
        (operator.lt, operator.le) if backward else (operator.gt, operator.ge)
    )
    index_cols = {
        "is_cut": F.isnotnull("cuts"),
        "passed": binary_search(before),
        "reached": binary_search(not_after),
    }
    return (
        rows.join(F.broadcast(split_points_df), "key", "left")
        .withColumns(index_cols)
        .drop("cuts")
    )
