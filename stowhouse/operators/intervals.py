"""Range and interval joins implemented as equi-joins on bins, avoiding Spark's nested loop join.

Intervals are half-open, and a null start or end is unbounded. Each interval uses a bin width close to its own length,
so it spans at most four bins however long it is. A point falls in one bin of each width in use, so it joins to an
interval at most once and the result needs no deduplication. There is no bin size to tune.

A bin that is hot on both sides could still compare all its rows without finding a match, for example when a million
contracts end on the day of a million payments. Such a bin is split into cells that its intervals fully cover, so every
pair in a cell matches. The cost therefore scales with the input and output sizes.

Bounds may be timestamps, dates or numbers, of the same kind on both sides. Decimals are distinguished only to double
precision. The inputs are scanned more than once, so materialize any that is expensive to compute. That also lets Spark
broadcast a small side; in a shuffle join, adaptive query execution splits a hot bin or cell.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, FractionalType

from stowhouse.functions.names import quote
from stowhouse.functions.times import to_sortable_long
from stowhouse.operators.joins import require_disjoint_columns
from stowhouse.operators.overlaps import filter_by_overlap
from stowhouse.operators.spans import Interval, Span, resolve_common_type
from stowhouse.sources.storage import materialize

# Bin width grows by a factor of 2 ** LEVEL_BITS per level. Fewer levels mean fewer copies of each point.
LEVEL_BITS = 3
# A bin is hot if both sides have more than this many rows in it. Below that, comparing is cheaper than splitting.
CROWD = 4096
# Expected number of rows sampled from a bin at the threshold during hot bin detection.
_SAMPLES_PER_HOT_BIN = 32

_TEMP_COLUMNS = (
    "_tick",
    "_first",
    "_last",
    "_level",
    "_bin",
    "_rows",
    "_finest",
    "_fine",
    "_cell",
)

type How = Literal["inner", "left", "left_semi", "left_anti"]


def range_join(
    points: DataFrame,
    at: str,
    intervals: DataFrame,
    span: Interval,
    keys: Sequence[str] = (),
    how: How = "inner",
) -> DataFrame:
    """Join ``points`` to the rows of ``intervals`` with equal ``keys`` whose ``span`` contains ``at``.

    A null key or point matches nothing. See ``overlap_join`` for ``how`` and the column name requirements.
    """

    def inner_join() -> DataFrame:
        point, (start, end) = F.col(quote(at)), span.bounds()
        in_range = (start.isNull() | (start <= point)) & (end.isNull() | (point < end))
        return _join_on_bins(
            points.filter(point.isNotNull()), at, intervals, span, keys
        ).filter(in_range)

    return _join(points, at, intervals, span, keys, how, inner_join)


def overlap_join(
    left: DataFrame,
    left_span: Interval,
    right: DataFrame,
    right_span: Interval,
    keys: Sequence[str] = (),
    how: How = "inner",
) -> DataFrame:
    """Join the rows of ``left`` and ``right`` that have equal ``keys`` and overlapping intervals.

    Of two overlapping intervals, exactly one starts later (the right one on a tie), and its start lies within
    the other. The result is therefore the union of two range joins. Adjacent intervals do not overlap, and an empty
    or reversed interval overlaps nothing.

    ``how`` has the same meaning as in ``DataFrame.join``. Semi and anti joins generate no pairs, however many would
    match. For the other join types, the non-key column names of the two sides must be disjoint.
    """

    def inner_join() -> DataFrame:
        valid_left_df = left.filter(left_span.has_extent())
        valid_right_df = right.filter(right_span.has_extent())
        (left_start, left_end), (right_start, right_end) = (
            left_span.bounds(),
            right_span.bounds(),
        )
        overlaps = F.coalesce(
            F.greatest(left_start, right_start) < F.least(left_end, right_end),
            F.lit(True),
        )
        right_is_later = left_start.isNull() | F.coalesce(
            left_start <= right_start, F.lit(False)
        )
        left_later_df = _join_on_bins(
            valid_left_df.filter(left_start.isNotNull()),
            left_span.start,
            valid_right_df,
            right_span,
            keys,
        )
        right_later_df = _join_on_bins(
            valid_right_df, right_span.start, valid_left_df, left_span, keys
        )
        return left_later_df.filter(overlaps & ~right_is_later).unionByName(
            right_later_df.filter(overlaps & right_is_later)
        )

    return _join(left, left_span, right, right_span, keys, how, inner_join)


def _join(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Interval,
    keys: Sequence[str],
    how: How,
    inner_join: Callable[[], DataFrame],
) -> DataFrame:
    if how in ("left_semi", "left_anti"):
        return filter_by_overlap(
            left, left_span, right, right_span, keys, matched=how == "left_semi"
        )
    if how not in ("inner", "left"):
        raise ValueError(f"not a kind of join: {how!r}")
    require_disjoint_columns(
        [*left.columns, *_TEMP_COLUMNS], set(right.columns) - set(keys)
    )
    require_disjoint_columns(left.columns, _TEMP_COLUMNS)
    resolve_common_type((left, left_span), (right, right_span))
    if how == "inner":
        return inner_join()
    unmatched_df = filter_by_overlap(
        left, left_span, right, right_span, keys, matched=False
    )
    return inner_join().unionByName(unmatched_df, allowMissingColumns=True)


def _join_on_bins(
    points: DataFrame,
    at: str,
    intervals: DataFrame,
    span: Interval,
    keys: Sequence[str],
) -> DataFrame:
    """Return the candidate pairs that share a bin or cell, a superset of those whose interval contains the point.

    A null point sorts first and is contained only in intervals with an unbounded start.
    """
    columns = [
        *points.columns,
        *(name for name in intervals.columns if name not in keys),
    ]
    point_tick, first_tick, last_tick = _build_tick_ranges(points, at, intervals, span)
    min_tick, max_tick, n_points = points.agg(
        F.min(point_tick), F.max(point_tick), F.count("*")
    ).first()
    min_tick, max_tick = min_tick or 0, max_tick or 0
    null_tick, min_tick, max_tick = (
        F.lit(tick).cast("long")
        for tick in (max(min_tick - 1, -(2**63)), min_tick, max_tick)
    )

    # Clip intervals to the range of the points, as nothing outside it can match. This also closes unbounded intervals.
    first_tick = F.when(span.bounds()[0].isNull(), null_tick).otherwise(
        F.greatest(first_tick, min_tick)
    )
    clipped_bounds = {
        "_first": first_tick,
        "_last": F.greatest(F.least(last_tick, max_tick), null_tick),
    }
    clipped_df = (
        intervals.filter(span.has_extent())
        .withColumns(clipped_bounds)
        .filter("_first <= _last")
    )
    half_length = F.greatest(
        (F.shiftright("_last", 1) - F.shiftright("_first", 1)).cast("double"),
        F.lit(1.0),
    )
    with_level_df = clipped_df.withColumn(
        "_level", (F.ceil(F.log2(half_length) / LEVEL_BITS) * LEVEL_BITS).cast("int")
    )
    level_counts = dict(with_level_df.groupBy("_level").count().collect())

    points = points.withColumn("_tick", F.coalesce(point_tick, null_tick))
    points = points.withColumn(
        "_level", F.explode(F.lit(list(level_counts)).cast("array<int>"))
    )
    points = points.withColumn("_bin", F.expr("shiftright(_tick, _level)"))
    bins = F.expr("sequence(shiftright(_first, _level), shiftright(_last, _level))")
    intervals, join_keys = with_level_df.withColumn("_bin", F.explode(bins)), [
        *keys,
        "_level",
        "_bin",
    ]
    if min(n_points, max(level_counts.values(), default=0)) > CROWD:
        hot_bins_df = materialize(
            _find_hot_bins(points, join_keys).join(
                _find_hot_bins(intervals, join_keys), join_keys
            )
        )
        if not hot_bins_df.isEmpty():
            (points, intervals), join_keys = _split_hot_bins(
                points, intervals, hot_bins_df
            ), [*keys, "_level", "_fine", "_cell"]
    return points.join(intervals, join_keys).select(*map(quote, columns))


def _build_tick_ranges(
    points: DataFrame, at: str, intervals: DataFrame, span: Interval
) -> tuple[Column, Column, Column]:
    """Return a point's tick (a sortable long) and an interval's inclusive first and last ticks, null if unbounded."""
    types = [
        points.schema[at].dataType,
        *(intervals.schema[name].dataType for name in span),
    ]
    common_type = (
        DoubleType()
        if any(isinstance(dtype, FractionalType) for dtype in types)
        else types[0]
    )
    point, start, end = (
        to_sortable_long(F.col(quote(name)), common_type) for name in (at, *span)
    )
    # Cast to double, a decimal or long just below an interval's end may round to the same tick as the end.
    is_lossy = common_type == DoubleType() and not all(
        isinstance(dtype, FloatType | DoubleType) for dtype in types
    )
    return point, start, end if is_lossy else F.try_subtract(end, F.lit(1))


def _find_hot_bins(rows: DataFrame, bin_keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which bins have over ``CROWD`` rows. This affects only performance, not the result."""
    fraction = min(_SAMPLES_PER_HOT_BIN / CROWD, 1.0)
    sample_counts_df = (
        rows.sample(fraction, seed=0)
        .groupBy(*map(quote, bin_keys))
        .agg(F.count("*").alias("_rows"))
    )
    return sample_counts_df.filter(F.col("_rows") > CROWD * fraction).drop("_rows")


def _split_hot_bins(
    points: DataFrame, intervals: DataFrame, hot_bins_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Key both sides by ``_cell``, which is 2 ** ``_fine`` ticks wide. A bin not in ``hot_bins_df`` is a single cell.

    In a hot bin, a point falls in one cell of each width, and an interval is decomposed into the widest cells it
    fully covers, as in a segment tree. There are at most two per width: the first cell if it is the right half of
    its parent, and the last cell if it is the left half.
    """
    flagged_df = hot_bins_df.withColumn("_finest", F.lit(0))
    cell_levels = F.explode(F.expr("sequence(coalesce(_finest, _level), _level)"))
    sides = (
        side.join(flagged_df, hot_bins_df.columns, "left")
        for side in (points, intervals)
    )
    points, intervals = (side.withColumn("_fine", cell_levels) for side in sides)

    bin_start = "shiftleft(_bin, _level)"
    bin_end = "(shiftleft(_bin, _level) | ~shiftleft(-1L, _level))"
    first_tick = F.expr(
        f"IF(_finest IS NULL, {bin_start}, greatest(_first, {bin_start}))"
    )
    last_tick = F.expr(f"IF(_finest IS NULL, {bin_end}, least(_last, {bin_end}))")
    first_cell = F.expr(
        "shiftright(_first, _fine) + int((_first & ~shiftleft(-1L, _fine)) != 0)"
    )
    last_cell = F.expr(
        "shiftright(_last, _fine) - int((_last | shiftleft(-1L, _fine)) != -1)"
    )
    cell_ranges_df = intervals.withColumns(
        {"_first": first_tick, "_last": last_tick}
    ).withColumns({"_first": first_cell, "_last": last_cell})
    boundary_cells = F.expr(
        "array(IF((_first & 1) = 1, _first, NULL), IF((_last & 1) = 0, _last, NULL))"
    )
    interval_cells_df = (
        cell_ranges_df.filter("_first <= _last")
        .withColumn("_cell", F.explode(boundary_cells))
        .filter("_cell IS NOT NULL")
    )
    return (
        points.withColumn("_cell", F.expr("shiftright(_tick, _fine)")),
        interval_cells_df,
    )
