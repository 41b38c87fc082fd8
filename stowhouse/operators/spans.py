"""Column specifications for interval data."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from stowhouse.functions.names import quote


class Interval(NamedTuple):
    """The column names of a half-open interval: inclusive ``start`` and exclusive ``end``."""

    start: str
    end: str

    def bounds(self) -> tuple[Column, Column]:
        return F.col(quote(self.start)), F.col(quote(self.end))

    def has_extent(self) -> Column:
        start, end = self.bounds()
        return F.coalesce(start < end, F.lit(True))


# A pair of interval columns, or the name of a single point column.
type Span = Interval | str


def resolve_common_type(*sides: tuple[DataFrame, Span]) -> DataType:
    """Return the common type for comparing all bounds. Raises ``TypeError`` unless all are numeric or of one type."""
    bound_dfs = [
        df.select(quote(name))
        for df, span in sides
        for name in ([span] if isinstance(span, str) else span)
    ]
    dtypes = [bound_df.schema[0].dataType for bound_df in bound_dfs]
    if (
        len(
            {
                "number" if isinstance(dtype, NumericType) else dtype.simpleString()
                for dtype in dtypes
            }
        )
        > 1
    ):
        raise TypeError(
            f"bounds of different kinds: {', '.join(dtype.simpleString() for dtype in dtypes)}"
        )
    return reduce(lambda acc, df: acc.union(df), bound_dfs).schema[0].dataType
