"""Exact, overflow-safe sum aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowhouse.functions.names import quote

_LIMB_BITS = 21
_LIMB_BASE = 1 << _LIMB_BITS


def overflow_safe_sum(column: str) -> Column:
    """Return the exact sum of a ``bigint`` column as ``decimal(38,0)``, or 0 if there are no values.

    A plain sum can overflow and a decimal sum is several times slower. Instead, the high, middle and low
    limbs are summed separately as longs, which is safe for four trillion rows per group, and only the
    three totals are combined as decimals.
    """
    value = quote(column)
    high, middle, low = (
        f"CAST(sum({limb}) AS DECIMAL(38, 0))"
        for limb in (
            f"shiftright({value}, {2 * _LIMB_BITS})",
            f"shiftright({value}, {_LIMB_BITS}) & {_LIMB_BASE - 1}",
            f"{value} & {_LIMB_BASE - 1}",
        )
    )
    return F.expr(
        f"coalesce(({high} * {_LIMB_BASE} + {middle}) * {_LIMB_BASE} + {low}, 0)"
    )
