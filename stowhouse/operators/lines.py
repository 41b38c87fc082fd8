"""Parsing of raw staff lines, ``id,name,age,city,year,month``, on batches and streams alike."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.text import is_blank, parse_integer
from stowhouse.schemas import EMPLOYEES_SCHEMA

CSV_HEADER = ",".join(EMPLOYEES_SCHEMA.names)


def parse_employee_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the six typed employee columns and a rejection ``reason``, skipping blanks and headers.

    Lines are split on every comma; quoting is not supported. ``reason`` is null for a valid line, and otherwise
    the first failed check: ``field_count``, ``id``, ``age``, ``year`` or ``month``. ID and age may be empty.
    """
    raw_fields = {
        name: F.get("fields", index)
        for index, name in enumerate(EMPLOYEES_SCHEMA.names)
    }
    parsed_fields = {
        "id": parse_integer(raw_fields["id"], "bigint"),
        "name": F.nullif(raw_fields["name"], F.lit("")),
        "age": parse_integer(raw_fields["age"], "int"),
        "city": F.nullif(raw_fields["city"], F.lit("")),
        "year": parse_integer(raw_fields["year"], "int"),
        "month": parse_integer(raw_fields["month"], "int"),
    }
    reason = (
        F.when(F.size("fields") != len(EMPLOYEES_SCHEMA), "field_count")
        .when(F.isnull("id") & ~is_blank(raw_fields["id"]), "id")
        .when(F.isnull("age") & ~is_blank(raw_fields["age"]), "age")
        .when(F.expr("year IS NULL OR year NOT BETWEEN 1000 AND 9999"), "year")
        .when(F.expr("month IS NULL OR month NOT BETWEEN 1 AND 12"), "month")
    )
    # Wrapping the split in explode() blocks predicate pushdown. If pushed down, a filter on ``reason``
    # would re-evaluate the split for every field it references.
    return (
        lines_df.filter(~is_blank("line") & (F.col("line") != CSV_HEADER))
        .withColumn("fields", F.explode(F.array(F.split("line", ",", -1))))
        .withColumns(parsed_fields)
        .withColumn("reason", reason)
        .drop("fields")
    )


def get_valid_employees(lines_df: DataFrame) -> DataFrame:
    """Return the parsed employee record for each valid line."""
    return (
        parse_employee_lines(lines_df)
        .filter(F.isnull("reason"))
        .select(*EMPLOYEES_SCHEMA.names)
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their input columns and rejection ``reason``."""
    return (
        parse_employee_lines(lines_df)
        .filter(F.isnotnull("reason"))
        .select(*lines_df.columns, "reason")
    )
