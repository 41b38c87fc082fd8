"""As-of joins: match each row to the previous, next or nearest row in time from another table."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.operators.joins import require_disjoint_columns
from stowhouse.operators.timelines import accumulate
from stowhouse.sources.storage import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    direction: Literal["backward", "forward", "nearest"] = "backward",
    strict: bool = False,
    tolerance: timedelta | float | None = None,
    then_by: Sequence[str] = (),
    prefix: str = "",
    slices: int | None = None,
) -> DataFrame:
    """Left join each row of ``left`` to the single closest row in time of ``right`` with the same ``keys``.

    ``backward`` picks the last row at or before the left row's time and ``forward`` the first at or after it, ordered
    by ``right_time`` and ``then_by``; remaining ties are broken arbitrarily. ``nearest`` picks the closer of the two,
    preferring the backward match on a tie; it runs two passes and materializes the first. ``strict`` excludes equal
    times, and ``tolerance``, if given, limits the time difference. The non-key columns of ``right`` are added with
    ``prefix`` prepended to their names. They are null when there is no match, including for a null key or time.

    No candidate pairs are generated. A skewed key, even one with a third of all rows, is processed in time slices, and
    rows with the same timestamp are also spread across tasks. See ``timelines.accumulate`` for details and ``slices``.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"not a direction: {direction!r}")
    added_columns = {
        prefix + name: F.col(quote(name)) for name in right.columns if name not in keys
    }
    require_disjoint_columns(left.columns, added_columns)
    left_time_col = F.col(quote(left_time))
    match_name = "_" + max(left.columns, key=len)

    sort_key = F.struct(
        *(
            F.col(quote(name)).alias(f"by{i}")
            for i, name in enumerate([right_time, *then_by])
        )
    )
    payload = F.struct(*(column.alias(name) for name, column in added_columns.items()))
    candidate = F.struct(sort_key.alias("order"), payload.alias("row"))
    time_cols = left_time_col, F.col(quote(right_time))

    def add_match(df: DataFrame, name: str, backward: bool) -> DataFrame:
        agg_fn = F.max_by if backward else F.min_by
        measures = {
            name: (
                candidate,
                lambda candidates: agg_fn(candidates, candidates["order"]),
            )
        }
        return accumulate(
            df,
            right,
            keys,
            time_cols,
            measures,
            backward=backward,
            strict=strict,
            slices=slices,
        )

    def time_distance(match: Column) -> Column:
        return F.abs(left_time_col - match["order"]["by0"])

    joined_df, match = add_match(
        left, match_name, backward=direction != "forward"
    ), F.col(quote(match_name))
    if direction == "nearest":
        joined_df = add_match(materialize(joined_df), f"_{match_name}", backward=False)
        next_match = F.col(quote(f"_{match_name}"))
        match = F.when(
            match.isNull() | (time_distance(next_match) < time_distance(match)),
            next_match,
        ).otherwise(match)
    if tolerance is not None:
        match = F.when(time_distance(match) <= F.lit(tolerance), match)
    return joined_df.select(
        *map(quote, left.columns),
        *(match["row"][name].alias(name) for name in added_columns),
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_column: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Return the version history per ``keys``, with ``valid_to`` set to the next version's time, or null.

    Rows with the same keys and time are deduplicated, keeping the last by ``then_by``. Rows with a null key or time
    are dropped.
    """
    group_cols = [F.col(quote(name)) for name in (*keys, time_column)]
    record = F.struct(*map(quote, df.columns))
    latest_record = F.max_by(
        record, F.struct(*map(quote, (time_column, *then_by)))
    ).alias("_row")
    non_null_df = df.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in (*keys, time_column))
    )
    versions_df = materialize(
        non_null_df.groupBy(*group_cols).agg(latest_record).select("_row.*")
    )
    end_times_df = versions_df.select(
        *group_cols[:-1], group_cols[-1].alias("valid_to")
    )
    return as_of_join(
        versions_df,
        end_times_df,
        keys,
        time_column,
        "valid_to",
        direction="forward",
        strict=True,
    )
