"""Interval coverage per key: active interval counts over time, and interval union, difference and intersection.

Intervals are half-open, and a null start or end is unbounded. Empty and reversed intervals cover nothing. Null is
treated as a regular key. A sweep line replaces pairwise comparison: starts and ends are pre-aggregated into net
changes per point in time before the first shuffle, then cumulatively summed in time slices. This spreads a skewed key,
even one with a third of all rows, across tasks. See ``timelines.accumulate`` for details and ``slices``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.operators.joins import require_disjoint_columns
from stowhouse.operators.spans import Interval, resolve_common_type
from stowhouse.operators.timelines import accumulate
from stowhouse.sources.storage import materialize, scratch_folder

type _Sides = Sequence[tuple[DataFrame, Interval]]


def count_active_intervals(
    rows: DataFrame,
    span: Interval,
    keys: Sequence[str] = (),
    count_column: str = "open_count",
    slices: int | None = None,
) -> DataFrame:
    """Return ``keys``, ``span`` and ``count_column`` for each maximal range with a constant active interval count.

    Duplicate rows are counted separately. Ranges with no active interval are omitted.
    """
    require_disjoint_columns([*keys, *span], [count_column])
    change_points_df = _compute_change_points(
        [(rows, span)], keys, lambda depth: depth, slices
    )
    return change_points_df.select(
        *_build_interval_columns(span, keys), F.col("level").alias(count_column)
    )


def merge_intervals(
    rows: DataFrame, span: Interval, keys: Sequence[str] = (), slices: int | None = None
) -> DataFrame:
    """Merge overlapping and adjacent intervals, returning ``keys`` and ``span`` for each maximal covered range."""
    return _compute_change_points(
        [(rows, span)], keys, lambda depth: depth > 0, slices
    ).select(*_build_interval_columns(span, keys))


def subtract_intervals(
    rows: DataFrame,
    span: Interval,
    others: DataFrame,
    other_span: Interval,
    keys: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Return ``keys`` and ``span`` for each maximal range covered by ``rows`` but not by ``others``, per key."""
    change_points_df = _compute_change_points(
        [(rows, span), (others, other_span)],
        keys,
        lambda depth, other_depth: (depth > 0) & (other_depth == 0),
        slices,
    )
    return change_points_df.select(*_build_interval_columns(span, keys))


def intersect_intervals(
    rows: DataFrame,
    span: Interval,
    others: DataFrame,
    other_span: Interval,
    keys: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Return ``keys`` and ``span`` for each maximal range covered by both ``rows`` and ``others``, per key."""
    change_points_df = _compute_change_points(
        [(rows, span), (others, other_span)],
        keys,
        lambda depth, other_depth: (depth > 0) & (other_depth > 0),
        slices,
    )
    return change_points_df.select(*_build_interval_columns(span, keys))


def _compute_change_points(
    sides: _Sides,
    keys: Sequence[str],
    level_fn: Callable[..., Column],
    slices: int | None,
) -> DataFrame:
    """Return each ``moment`` at which a ``group``'s ``level`` changes to a positive value, with the ``next`` change.

    ``level_fn`` computes the level from the number of active intervals on each side.
    """
    time_cols = (F.col("moment"), F.col("moment"))
    side_indices = range(len(sides))
    level_before = level_fn(
        *(F.expr(f"depth{i} - change{i}") for i in side_indices)
    ).cast("long")
    level_after = level_fn(*(F.col(f"depth{i}") for i in side_indices)).cast("long")
    with scratch_folder(sides[0][0].sparkSession, "coverage") as scratch:
        changes_df = materialize(_compute_net_changes(sides, keys), scratch)
        running_sums = {f"depth{i}": (F.col(f"change{i}"), F.sum) for i in side_indices}
        depths_df = accumulate(
            changes_df,
            changes_df,
            ["group"],
            time_cols,
            running_sums,
            slices=slices,
            scratch=scratch,
        )
        change_points_df = materialize(
            depths_df.filter(level_before != level_after).select(
                "group", "moment", level_after.alias("level")
            )
        )
    next_change = {"next": (F.col("moment"), F.min)}
    active_df = change_points_df.filter("level > 0")
    return accumulate(
        active_df,
        change_points_df,
        ["group"],
        time_cols,
        next_change,
        backward=False,
        strict=True,
        slices=slices,
    )


def _compute_net_changes(sides: _Sides, keys: Sequence[str]) -> DataFrame:
    """Return the net change in each side's active interval count, for every ``moment`` at which any count changes.

    Keys and times are wrapped in structs so they are never null. The struct for an unbounded start sorts first.
    """
    bound_type = resolve_common_type(*sides)
    key_cols = {f"key{i}": F.col(quote(key)) for i, key in enumerate(keys)}

    def explode_endpoints(side: int) -> DataFrame:
        rows, span = sides[side]
        endpoints = (
            F.struct(bound.cast(bound_type).alias("at"), F.lit(delta).alias("by"))
            for bound, delta in zip(span.bounds(), (1, -1))
        )
        aliased_keys = (column.alias(name) for name, column in key_cols.items())
        return rows.filter(span.has_extent()).select(
            *aliased_keys, F.lit(side).alias("side"), F.inline(F.array(*endpoints))
        )

    side_indices = range(len(sides))
    endpoints_df = reduce(
        lambda acc, df: acc.union(df), map(explode_endpoints, side_indices)
    ).filter("`at` IS NOT NULL OR `by` > 0")
    grouped = endpoints_df.groupBy(
        F.struct(F.lit(0).alias("whole"), *key_cols).alias("group"),
        F.struct("at").alias("moment"),
    )
    changes_df = grouped.agg(
        *(F.expr(f"sum(IF(side = {i}, `by`, 0)) AS change{i}") for i in side_indices)
    )
    return changes_df.filter(" OR ".join(f"change{i} != 0" for i in side_indices))


def _build_interval_columns(span: Interval, keys: Sequence[str]) -> list[Column]:
    key_cols = [F.col("group")[f"key{i}"].alias(key) for i, key in enumerate(keys)]
    return [
        *key_cols,
        F.col("moment")["at"].alias(span.start),
        F.col("next")["at"].alias(span.end),
    ]
