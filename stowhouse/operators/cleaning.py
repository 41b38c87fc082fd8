"""Row-level cleaning of person records. All transformations are shuffle-free and work on streaming DataFrames."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.bands import SALARY_TIERS, Bands
from stowhouse.functions.money import is_finite, round_cents
from stowhouse.functions.text import (
    SIGNED_INTEGER_PATTERN,
    is_blank,
    parse_double,
    parse_integer,
)

REQUIRED_COLUMNS = ("country", "salary")
PRIVATE_COLUMNS = ("ip_address", "cc", "comments")


def is_complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return true where none of ``columns`` is null. Unlike ``dropna`` this accepts NaN; empty strings also pass."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def clean_people(people_df: DataFrame, tiers: Bands = SALARY_TIERS) -> DataFrame:
    """Keep the records with a country and a salary, and normalize them as the input to all salary reports.

    The salary is rounded to cents before it is banded into ``salary_tier``, gender is upper-cased, and
    the private columns are dropped. A salary that cannot be cast to a number counts as missing.
    """
    return (
        people_df.withColumn("salary", F.col("salary").try_cast("double"))
        .filter(is_complete())
        .withColumns({"salary": round_cents("salary"), "gender": F.upper("gender")})
        .withColumn("salary_tier", tiers.label("salary"))
        .drop(*PRIVATE_COLUMNS)
    )


def get_incomplete_people(people_df: DataFrame) -> DataFrame:
    """Return the records that ``clean_people`` rejects, unchanged except for an added ``reason`` column."""
    reason = F.when(F.isnull("country"), "no_country").when(
        F.col("salary").try_cast("double").isNull(), "no_salary"
    )
    return people_df.withColumn("reason", reason).filter(F.isnotnull("reason"))


def filter_finite_salaries(people_df: DataFrame) -> DataFrame:
    """Keep the records with a country and a salary that is neither NaN nor infinite."""
    return people_df.filter(F.isnotnull("country") & is_finite("salary"))


def _build_cast_expressions() -> dict[str, Column]:
    return {
        "id": parse_integer("id", "bigint", SIGNED_INTEGER_PATTERN),
        "salary": parse_double("salary"),
    }


def flag_text_people(raw_df: DataFrame) -> DataFrame:
    """Add ``bad_id`` and ``bad_salary`` to string-typed records, flagging non-blank values that fail to parse."""
    return raw_df.withColumns(
        {
            f"bad_{name}": ~is_blank(name) & F.isnull(parsed)
            for name, parsed in _build_cast_expressions().items()
        }
    )


def cast_text_people(raw_df: DataFrame) -> DataFrame:
    """Cast string-typed records to the warehouse schema. A blank or invalid id or salary becomes null."""
    return raw_df.withColumns(_build_cast_expressions())


def is_missing_contact() -> Column:
    """Return true where the first name, last name or email is null or empty. The result is never null."""
    return (
        F.least(
            *(
                F.coalesce(F.length(name), F.lit(0))
                for name in ("first_name", "last_name", "email")
            )
        )
        == 0
    )
