"""Binning of numeric values into labelled ranges."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Bins defined by ascending ``bounds``, with one more label than bounds. Lower bounds are inclusive."""

    bounds: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("there must be one more label than bounds")
        if any(low > high for low, high in pairwise(self.bounds)):
            raise ValueError("bounds must ascend")

    def label(self, column: str) -> Column:
        """Return the bin label for each value. NaN falls in the highest bin; null stays null."""
        value = F.col(column)
        label_expr = F.when(F.isnull(value), None)
        for bound, label in zip(self.bounds, self.labels):
            label_expr = label_expr.when(value < bound, label)
        return label_expr.otherwise(self.labels[-1])


# The warehouse's salary tiers.
SALARY_TIERS = Bands(bounds=(50_000, 100_000), labels=("Low", "Mid", "High"))
