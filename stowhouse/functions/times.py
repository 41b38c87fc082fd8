"""Epoch conversions and date construction. All functions are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

MICROSECOND = timedelta(microseconds=1)
MICROS_PER_DAY = timedelta(days=1) // MICROSECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp without time zone. Inverse of ``to_epoch_micros``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * epoch_micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_sortable_long(value: Column, data_type: DataType) -> Column:
    """Encode a value as an order-preserving long: epoch microseconds, epoch days, an integer or a double's bits."""
    match data_type:
        case TimestampNTZType():
            return to_epoch_micros(value)
        case TimestampType():
            return F.unix_micros(value)
        case DateType():
            return F.unix_date(value).cast("long")
        case IntegralType():
            return value.cast("long")
        case FractionalType():
            return _double_to_sortable_bits(value.cast("double"))
    raise TypeError(f"{data_type.simpleString()} is neither a time nor a number")


def _double_to_sortable_bits(value: Column) -> Column:
    """Return the IEEE 754 bits of a double's magnitude, with its sign. Adjacent doubles differ by 1; NaN sorts last."""
    magnitude = F.abs(value)
    nearest_exponent = F.rint(F.log2(magnitude))
    exponent = F.greatest(
        nearest_exponent - (magnitude < F.pow(2.0, nearest_exponent)).cast("int"),
        F.lit(-1022.0),
    )
    mantissa = (magnitude / F.pow(2.0, exponent) * 2.0**52).try_cast("long")
    bits = F.shiftleft((exponent + 1022).try_cast("long"), 52) + mantissa
    bits = (
        F.when(F.isnan(magnitude), 2**63 - 1)
        .when(magnitude == float("inf"), 2047 << 52)
        .otherwise(bits)
    )
    return bits * F.when(value < 0, -1).otherwise(1)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a proleptic Gregorian date; null if the date is invalid or the year is outside 1 to 9999."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )
