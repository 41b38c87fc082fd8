"""Hash expressions for row values and physical row positions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowhouse.functions.names import quote


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of a row's values.

    Spark's hash skips nulls, so ``(null, 'a')`` and ``('a', null)`` would collide. Including each column's
    null flag in the hash prevents this.
    """
    hash_args = ", ".join(f"{quote(name)} IS NULL, {quote(name)}" for name in columns)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def row_position_hash() -> Column:
    """Return a hash of a row's file path and row index in a Parquet scan.

    Used as a salt, it distributes even identical rows evenly and, unlike a random number, is deterministic
    across task retries.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
