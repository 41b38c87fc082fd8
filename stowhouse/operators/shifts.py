"""Repair person rows whose columns were misaligned by a positional insert.

A table partitioned by country has that column last. Inserting its ``SELECT *`` into a flat table therefore
shifts the values after country one column to the left, and puts the country in comments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.text import is_blank, matches
from stowhouse.sources.storage import materialize

SHIFTED_COLUMNS = ("country", "birthdate", "salary", "title", "comments")

# Maps each column to the column that holds its value in a shifted row.
_SHIFT_SOURCE_COLUMNS = dict(
    zip(SHIFTED_COLUMNS, SHIFTED_COLUMNS[-1:] + SHIFTED_COLUMNS[:-1])
)

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
_AMOUNT_PATTERN = r"[\h\p{Sc}+-]*+\p{Nd}[\p{Nd},.]*+(?:[eE][+-]?\d+)?\h*+"
_TEXT_PATTERN = r"(?!NaN\z|Infinity\z)\p{L}{2}\D*+"


def _compute_shift_score() -> Column:
    """Score a row by its value formats: positive suggests shifted columns, negative suggests aligned ones."""

    def match_flag(column: str, pattern: str) -> Column:
        return F.coalesce(matches(column, pattern).cast("int"), F.lit(0))

    def amount_flag(column: str) -> Column:
        return match_flag(column, rf"(?!(?:{_DATE_PATTERN})\z){_AMOUNT_PATTERN}")

    shift_signals = (
        match_flag("country", _DATE_PATTERN)
        + amount_flag("birthdate")
        + match_flag("salary", _TEXT_PATTERN)
    )
    return (
        shift_signals - match_flag("birthdate", _DATE_PATTERN) - amount_flag("salary")
    )


def repair_shifted_people(raw_df: DataFrame) -> DataFrame:
    """Realign the shifted rows of an all-string DataFrame and flag them in ``was_shifted``.

    Most rows are classified by value format: a date in country, an amount in birthdate or text in salary.
    If these signals are absent or cancel out, a row is treated as shifted when comments holds a known country
    and country does not. Known countries are taken from the rows classified as aligned.
    """
    scored_df = raw_df.withColumn("evidence", _compute_shift_score())
    aligned_df = scored_df.filter((F.col("evidence") < 0) & ~is_blank("country"))
    countries_df = materialize(
        aligned_df.select(F.col("country").alias("known")).distinct()
    )

    ambiguous_df = scored_df.filter("evidence = 0")
    for column in ("comments", "country"):
        lookup_df = countries_df.withColumnRenamed("known", f"known_{column}")
        ambiguous_df = ambiguous_df.join(
            lookup_df, F.col(column) == F.col(f"known_{column}"), "left"
        )
    classified_df = (
        scored_df.filter("evidence != 0")
        .withColumn("was_shifted", F.expr("evidence > 0"))
        .unionByName(
            ambiguous_df.withColumn(
                "was_shifted",
                F.expr("known_comments IS NOT NULL AND known_country IS NULL"),
            ),
            allowMissingColumns=True,
        )
    )
    repaired_cols = {
        name: F.expr(f"IF(was_shifted, {source}, {name})")
        for name, source in _SHIFT_SOURCE_COLUMNS.items()
    }
    return classified_df.withColumns(repaired_cols).select(
        *raw_df.columns, "was_shifted"
    )
