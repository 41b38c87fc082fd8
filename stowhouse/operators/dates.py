"""Parse date strings whose day/month order varies by source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.functions.text import is_blank, matches
from stowhouse.functions.times import try_make_date
from stowhouse.operators.joins import join_null_safe
from stowhouse.sources.storage import materialize

# Supported date patterns, keyed by separator. Only the first has a fixed order: year, month, day.
DATE_PATTERNS = {
    "-": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "/": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    ".": r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}",
}


def count_date_order_votes(
    df: DataFrame, text_column: str, source_columns: Sequence[str]
) -> DataFrame:
    """Count ``day_first_votes`` and ``month_first_votes``, grouped by ``source_columns`` and ``separator``.

    A row votes if ``text_column`` is a valid date in only one order, like 25/12/1990. Groups without votes are omitted.
    """
    candidates_df = _add_date_candidates(
        df.select(*map(quote, (*source_columns, text_column))), text_column
    )
    valid_day_first = F.isnotnull("_day_first")
    valid_month_first = F.isnotnull("_month_first")
    # Use count_if instead of a filter: Spark would push the predicate below the parsing and reparse each string many times.
    votes_df = candidates_df.groupBy(
        *map(quote, source_columns), F.col("_separator").alias("separator")
    ).agg(
        F.count_if(valid_day_first & ~valid_month_first).alias("day_first_votes"),
        F.count_if(valid_month_first & ~valid_day_first).alias("month_first_votes"),
    )
    return votes_df.filter("day_first_votes + month_first_votes > 0")


def parse_dates(
    df: DataFrame,
    text_column: str,
    source_columns: Sequence[str],
    date: str = "date",
    status_column: str = "status",
) -> DataFrame:
    """Parse ``text_column``, ignoring surrounding spaces, into the ``date`` column and add ``status_column``.

    The status is 'parsed' if the string has exactly one valid interpretation. If it has two, the source's majority
    from ``count_date_order_votes`` decides and the status is 'inferred'. The date is null for 'ambiguous' (no
    majority), 'impossible' (invalid date), 'unreadable' (matches none of ``DATE_PATTERNS``) and 'missing' (null or
    empty). Rows with equal ``source_columns``, including nulls, form one source. Only the votes are aggregated and
    materialized.
    """
    votes_df = count_date_order_votes(df, text_column, source_columns)
    vote_margin = (F.col("day_first_votes") - F.col("month_first_votes")).alias("_lead")
    margins_df = materialize(
        votes_df.select(
            *map(quote, source_columns),
            F.col("separator").alias("_separator"),
            vote_margin
        )
    )
    candidates_df = join_null_safe(
        _add_date_candidates(df, text_column),
        margins_df,
        [*source_columns, "_separator"],
        "left",
    )

    day_first = F.col("_day_first")
    month_first = F.col("_month_first")
    inferred_date = F.when(F.col("_lead") > 0, day_first).when(
        F.col("_lead") < 0, month_first
    )
    resolved_date = F.when(day_first != month_first, inferred_date).otherwise(
        F.coalesce(day_first, month_first)
    )
    status = (
        F.when(is_blank(quote(text_column)), "missing")
        .when(F.isnull("_separator"), "unreadable")
        .when(
            day_first != month_first,
            F.when(inferred_date.isNull(), "ambiguous").otherwise("inferred"),
        )
        .when(resolved_date.isNull(), "impossible")
        .otherwise("parsed")
    )
    return candidates_df.withColumns({date: resolved_date, status_column: status}).drop(
        "_separator", "_day_first", "_month_first", "_lead"
    )


def _add_date_candidates(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``_separator`` and the ``_day_first`` and ``_month_first`` dates, which are equal for year-first strings."""
    text_column = F.col(quote(text_column))
    separator = F.coalesce(
        *(
            F.when(matches(text_column, pattern), sep)
            for sep, pattern in DATE_PATTERNS.items()
        )
    )
    date_parts = F.when(
        F.isnotnull("_separator"),
        F.split(F.trim(text_column), r"[-/.]").cast("array<int>"),
    )
    split_df = df.withColumn("_separator", separator).withColumn("_numbers", date_parts)
    (a, b, c), is_year_first = (F.col("_numbers")[i] for i in range(3)), F.col(
        "_separator"
    ) == "-"
    dates_by_order = {
        "_day_first": try_make_date(c, b, a),
        "_month_first": try_make_date(c, a, b),
    }
    candidates = {
        name: F.when(is_year_first, try_make_date(a, b, c)).otherwise(parsed)
        for name, parsed in dates_by_order.items()
    }
    return split_df.withColumns(candidates).drop("_numbers")
