"""Helpers for joins."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. The key columns appear once, with the values from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def require_disjoint_columns(
    left_columns: Collection[str], right_columns: Collection[str]
) -> None:
    """Raise ``ValueError`` if the two sides of a join share a column name, ignoring case."""
    if duplicates := {name.lower() for name in left_columns} & {
        name.lower() for name in right_columns
    }:
        raise ValueError(
            f"both sides have the columns {sorted(duplicates)}; rename them on one side"
        )
