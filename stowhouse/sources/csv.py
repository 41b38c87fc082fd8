r"""Lossless CSV reading and writing.

The files are standard CSV: UTF-8, one header line per file, quotes doubled inside quoted fields. Null is an
empty field and an empty string is ``""``, so no string value can be mistaken for a null marker.

Single-column tables are the exception, because an empty field would be a blank line, which readers skip.
Their nulls are written as ``\N``, and strings of backslashes followed by an N are escaped with an extra backslash.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stowhouse.functions.names import quote

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_SINGLE_COLUMN_NULL_MARKER = r"\N"


def _replace_in_single_column(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    if len(df.schema) != 1 or not isinstance(df.schema[0].dataType, StringType):
        return df
    return df.select(
        F.regexp_replace(quote(df.columns[0]), pattern, replacement).alias(
            df.columns[0]
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, one file per task."""
    null_marker = _SINGLE_COLUMN_NULL_MARKER if len(df.schema) == 1 else ""
    escaped_df = _replace_in_single_column(df, r"\A\\++N\z", r"\\$0")
    escaped_df.write.options(
        **_CSV_OPTIONS, nullValue=null_marker, emptyValue='""'
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. A malformed record fails the job instead of being parsed as nulls."""
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        # Spark replaces an unquoted empty field with the null marker, then converts every field equal to the
        # marker to null. Using a marker that appears in no file therefore preserves quoted empty strings.
        "nullValue": (
            _SINGLE_COLUMN_NULL_MARKER if len(schema) == 1 else uuid.uuid4().hex
        ),
        "emptyValue": "",
        # Defaults to the NUL character, which would then be stripped from quoted strings.
        "charToEscapeQuoteEscaping": '"',
    }
    escaped_df = spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
    return _replace_in_single_column(escaped_df, r"\A\\(\\++N)\z", "$1")
