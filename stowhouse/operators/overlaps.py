"""Per-row overlap checks, counts and sums, computed without an interval join.

The intervals overlapping a given interval are those that start before it ends, minus those that have ended by its
start. Both are running totals over the key's timeline, so a million mutually overlapping rows cost no more than a
million disjoint ones. A hot key, such as one with a third of all rows, is spread across tasks; see
``timelines.accumulate``, which also documents ``slices``.

Either side may contain intervals or points. Intervals are half-open, and a null start or end is unbounded. Null keys,
null points and empty or reversed intervals never match. The two sides may share column names or be the same table.
Both are scanned several times, so materialize any input that is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType

from stowhouse.functions.names import quote
from stowhouse.operators.joins import require_disjoint_columns
from stowhouse.operators.spans import Span, resolve_common_type
from stowhouse.operators.timelines import accumulate
from stowhouse.sources.storage import materialize

# One digit below the maximum decimal precision, so that the difference of two running totals is never rounded.
_DECIMAL_PRECISION = 37


def filter_by_overlap(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    keys: Sequence[str] = (),
    *,
    matched: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Return the ``left`` rows that overlap a ``right`` row with the same ``keys``, or the rest if ``matched`` is false.

    Needs only one merge pass: among the right rows that start before a left row ends, the maximum end must be
    after the left row's start.
    """
    time_type = resolve_common_type((left, left_span), (right, right_span))
    max_end_col = _make_unique_column_name(left)
    (left_start, left_end), (right_start, right_end) = _build_sortable_bounds(
        left_span, time_type
    ), _build_sortable_bounds(right_span, time_type)
    measures = {max_end_col: (right_end, F.max)}
    max_end_df = accumulate(
        left, right, keys, (left_end, right_start), measures, strict=True, slices=slices
    )
    return max_end_df.filter(
        F.coalesce(F.col(quote(max_end_col)) > left_start, F.lit(False)) == matched
    ).drop(max_end_col)


def aggregate_overlaps(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    keys: Sequence[str] = (),
    *,
    count: str = "match_count",
    sums: Mapping[str, str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Return each ``left`` row once, with the ``count`` of overlapping ``right`` rows that have the same ``keys``.

    ``sums`` maps additional output column names to the ``right`` columns to sum over those rows. Nulls count as
    zero, and rows with no match get zero. Only integral and decimal columns are supported, because subtracting
    floating-point running totals would lose small values to large ones elsewhere on the timeline. The first of
    the two merge passes is materialized.
    """
    require_disjoint_columns(left.columns, [count, *(sums or {})])
    sum_specs = {count: (F.lit(1), LongType(), LongType())}
    sum_specs |= {
        name: _prepare_sum_column(right, column)
        for name, column in (sums or {}).items()
    }
    time_type = resolve_common_type((left, left_span), (right, right_span))
    prefix = _make_unique_column_name(left)
    (left_start, left_end), (right_start, right_end) = _build_sortable_bounds(
        left_span, time_type
    ), _build_sortable_bounds(right_span, time_type)

    def add_running_totals(
        df: DataFrame, state: str, time_cols: tuple[Column, Column], strict: bool
    ) -> DataFrame:
        measures = {
            f"{prefix}_{state}_{name}": (value, F.sum)
            for name, (value, *_) in sum_specs.items()
        }
        return accumulate(
            df, right, keys, time_cols, measures, strict=strict, slices=slices
        )

    def compute_overlap_total(name: str) -> Column:
        _, running_type, result_type = sum_specs[name]
        started, ended = (
            F.coalesce(F.col(quote(f"{prefix}_{state}_{name}")), F.lit(0))
            for state in ("begun", "over")
        )
        return (
            (started.cast(running_type) - ended.cast(running_type))
            .cast(result_type)
            .alias(name)
        )

    started_df = materialize(
        add_running_totals(left, "begun", (left_end, right_start), strict=True)
    )
    totals_df = add_running_totals(
        started_df, "over", (left_start, right_end), strict=False
    )
    return totals_df.select(
        *map(quote, left.columns), *map(compute_overlap_total, sum_specs)
    )


def _build_sortable_bounds(span: Span, time_type: DataType) -> list[Column]:
    """Return a span's start and end as structs that sort chronologically, or nulls if the span is empty.

    Unbounded starts sort first and unbounded ends last. A point's end sorts after its start but before any later time.
    """
    if isinstance(span, str):
        time_col = F.col(quote(span))
        is_nonempty, bounds = time_col.isNotNull(), [
            (F.lit(0), time_col, 0),
            (F.lit(0), time_col, 1),
        ]
    else:
        is_nonempty, (start, end) = span.has_extent(), span.bounds()
        bounds = [
            (-start.isNull().cast("int"), start, 0),
            (end.isNull().cast("int"), end, 0),
        ]
    return [
        F.when(
            is_nonempty,
            F.struct(
                infinity_sign.alias("beyond"),
                time_col.cast(time_type).alias("at"),
                F.lit(tiebreaker).alias("after"),
            ),
        )
        for infinity_sign, time_col, tiebreaker in bounds
    ]


def _prepare_sum_column(
    df: DataFrame, column: str
) -> tuple[Column, DataType, DataType]:
    """Return the column cast for exact summation, its running-total type and its result type."""
    match data_type := df.select(quote(column)).schema[0].dataType:
        case IntegralType():
            running_type = DecimalType(_DECIMAL_PRECISION, 0)
            result_type = LongType()
        case DecimalType():
            running_type = DecimalType(_DECIMAL_PRECISION, data_type.scale)
            result_type = DecimalType(_DECIMAL_PRECISION + 1, data_type.scale)
        case _:
            raise TypeError(
                f"{column} is {data_type.simpleString()}; only whole numbers and decimals add up exactly"
            )
    return F.col(quote(column)).cast(running_type), running_type, result_type


def _make_unique_column_name(df: DataFrame) -> str:
    return "_" + max(df.columns, key=len)
