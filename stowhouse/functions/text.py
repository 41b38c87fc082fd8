"""Strict parsing of numeric strings.

Spark's casts are too lenient for source data: they accept tabs, ``12f`` and ``NaN``. These functions
accept a single format, ignore leading and trailing spaces, and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"-?[0-9]+"
SIGNED_INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or contains only spaces."""
    return F.isnull(F.nullif(F.trim(text), F.lit("")))


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the trimmed string fully matches ``pattern``, or null for null input."""
    return F.rlike(F.trim(text), F.lit(rf"\A(?:{pattern})\z"))


def parse_integer(
    text: Column | str, data_type: str = "bigint", pattern: str = INTEGER_PATTERN
) -> Column:
    """Parse an integer written in ASCII digits; null if it is malformed or out of range for ``data_type``."""
    return F.when(matches(text, pattern), F.trim(text).try_cast(data_type))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal string to the nearest double; null if it is malformed or the result is not finite."""
    parsed = F.when(matches(text, DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(F.abs(parsed) < float("inf"), parsed)


def unescape_path(text: Column | str) -> Column:
    """Decode a percent-encoded folder or file name, treating plus signs as literals."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
