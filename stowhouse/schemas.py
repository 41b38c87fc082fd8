"""Warehouse schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stowhouse.errors import SchemaMismatchError

PEOPLE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("gender", StringType()),
        StructField("ip_address", StringType()),
        StructField("cc", StringType()),
        StructField("country", StringType()),
        StructField("birthdate", StringType()),
        StructField("salary", DoubleType()),
        StructField("title", StringType()),
        StructField("comments", StringType()),
    ]
)

EMPLOYEES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("city", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

# Provenance of a landed row: its source file, its position in that file and when the source wrote the file.
PROVENANCE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("row_no", LongType()),
        StructField("file_time", TimestampNTZType()),
    ]
)

RAW_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

LANDED_PEOPLE_SCHEMA = StructType(PROVENANCE_SCHEMA.fields + PEOPLE_SCHEMA.fields)
PEOPLE_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in PEOPLE_SCHEMA.names]
)

COUNTRY_KEYS = ("country",)
MONTH_KEYS = ("year", "month")
# Partition column for tables that are partitioned by load.
LOAD_PARTITION_COLUMN = "load_lot"

# Sort key for landed rows with the same id; the row that sorts highest is the latest version.
VERSION_ORDER = ("file_time", "file_name", "row_no")


def get_payload_schema(schema: StructType, *excluded_columns: str) -> StructType:
    """Return the columns that source files must supply: all but provenance, load partition and ``excluded_columns``."""
    return StructType(
        [
            field
            for field in schema
            if field.name
            not in (*PROVENANCE_SCHEMA.names, LOAD_PARTITION_COLUMN, *excluded_columns)
        ]
    )


def with_file_name_field(schema: StructType) -> StructType:
    """Add ``file_name`` to the schema if it is missing, so that a loaded file can be rolled back."""
    return (
        schema
        if "file_name" in schema.names
        else StructType([*schema, PROVENANCE_SCHEMA["file_name"]])
    )


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type string."""
    return {field.name: field.dataType.simpleString() for field in schema}


def find_schema_mismatches(
    actual: Mapping[str, str], expected: Mapping[str, str], widen: bool = False
) -> list[tuple[str, str]]:
    """Return ``(column, reason)`` for each schema mismatch. With ``widen``, int is accepted where bigint is expected."""
    mismatches = [(name, "is missing") for name in expected if name not in actual]
    mismatches += [(name, "is not expected") for name in actual if name not in expected]
    return mismatches + [
        (name, f"is {actual[name]}, not {expected_type}")
        for name, expected_type in expected.items()
        if name in actual
        and actual[name] != expected_type
        and not (widen and (actual[name], expected_type) == ("int", "bigint"))
    ]


def validate_schema(
    actual: Mapping[str, str],
    expected: Mapping[str, str],
    context: str,
    widen: bool = False,
) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same column names and types, in any order."""
    if mismatches := find_schema_mismatches(actual, expected, widen):
        raise SchemaMismatchError(f"{context}: {'; '.join(map(' '.join, mismatches))}")
