"""Rounding and averaging of monetary amounts stored as doubles.

Floating-point sums depend on row order, so a mean that falls on half a cent could change between runs.
To avoid this, each amount is split into two parts that are summed separately: ``cents_part``, an integer that
represents ordinary amounts exactly, and ``overflow_part``, a double that holds the rest (NaN, infinities and
magnitudes of 10**16 or more, where doubles can no longer represent every integer).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowhouse.functions.names import quote

# Below this limit, an amount in cents fits in a long.
EXACT_AMOUNT_LIMIT = 1e16

# Below this limit, every half cent has at most 15 digits and so maps to a distinct double.
_HALF_CENT_LIMIT = 1e12

# The overflow part is scaled down by this power of two so that summing it cannot overflow a double.
_OVERFLOW_SCALE = float(2**64)


def is_finite(column: str) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.expr(
        f"{quote(column)} > double('-Infinity') AND {quote(column)} < double('Infinity')"
    )


def round_cents(column: str) -> Column:
    """Round a double's decimal representation to two places, half away from zero: 1.005 becomes 1.01.

    Equivalent to ``round(column, 2)``, which formats and parses every value. Comparing the value with the
    double for the next half cent gives the same result using only arithmetic.
    """
    amount = quote(column)
    floor_cents = f"floor(abs({amount}) * 100)"
    cents = f"({floor_cents} + int(abs({amount}) >= (2 * {floor_cents} + 1) / 200D))"
    return F.expr(
        f"IF(abs({amount}) < {_HALF_CENT_LIMIT}D, IF({amount} < 0, -1, 1) * {cents} / 100D, round({amount}, 2))"
    )


def cents_part(column: str) -> Column:
    """Convert a rounded amount to integer cents; null for amounts handled by ``overflow_part``."""
    amount = quote(column)
    return F.expr(
        f"""CASE WHEN abs({amount}) < {_HALF_CENT_LIMIT}D THEN bigint(rint({amount} * 100))
                 WHEN abs({amount}) < {EXACT_AMOUNT_LIMIT}D THEN bigint(CAST({amount} AS DECIMAL(18, 2)) * 100) END"""
    )


def overflow_part(column: str) -> Column:
    """Return the scaled-down amount if ``cents_part`` cannot represent it; 0 for ordinary amounts."""
    amount = quote(column)
    return F.expr(
        f"IF(abs({amount}) < {EXACT_AMOUNT_LIMIT}D, 0D, {amount} / {_OVERFLOW_SCALE}D)"
    )


def mean(count_col: str, cents_col: str, overflow_col: str) -> Column:
    """Compute the unrounded mean from a row count and the cents and overflow sums; null if the count is 0."""
    n = f"nullif({quote(count_col)}, 0)"
    return F.expr(
        f"double({quote(cents_col)}) / {n} / 100 + {quote(overflow_col)} / {n} * {_OVERFLOW_SCALE}D"
    )


def rounded_mean(count_col: str, cents_col: str, overflow_col: str) -> Column:
    """Compute the mean rounded to cents, half away from zero, using integer arithmetic where possible."""
    n, total = quote(count_col), quote(cents_col)
    exact_mean = F.expr(
        f"IF({total} < 0, -1, 1) * ((2 * abs({total}) + {n}) DIV (2 * {n})) * 0.01BD"
    ).cast("double")
    return F.when(F.expr(f"{quote(overflow_col)} = 0"), exact_mean).otherwise(
        F.round(mean(count_col, cents_col, overflow_col), 2)
    )
