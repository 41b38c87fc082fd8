"""Data skew detection: find hot keys with too many rows for a single task."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote

# Minimum row count for a key to be worth skew handling, and maximum number of hot keys to handle.
MIN_CROWD, MAX_CROWDED_KEYS = 1_000_000, 64
# Expected number of sampled rows for a key at the skew threshold.
_SAMPLES_PER_PARTITION = 200


def find_hot_keys(rows: DataFrame, key: str, num_partitions: int) -> list:
    """Return the ``key`` values, including null, with over twice the average partition's rows, most frequent first.

    Counts are estimated from a sample whose size scales with ``num_partitions``. Use the result for load balancing
    only: a plan must produce the same output whichever keys are returned.
    """
    row_count = rows.count()
    threshold = max(2 * row_count / num_partitions, MIN_CROWD)
    if row_count <= threshold:
        return []
    fraction = min(_SAMPLES_PER_PARTITION / threshold, 1.0)
    # Wrap the key in a struct so that Spark does not scan a bucketed table with only one task per bucket.
    sample_counts_df = (
        rows.select(F.struct(quote(key)).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys_df = sample_counts_df.filter(
        F.col("count") > threshold * fraction
    ).orderBy(F.desc("count"), "key")
    return [row.key[0] for row in hot_keys_df.take(MAX_CROWDED_KEYS)]


def is_in_values(key: Column, values: Collection) -> Column:
    """Match ``key`` against the non-null ``values``, allowing Parquet row group skipping even when negated."""
    return reduce(
        operator.or_,
        (key == value for value in values if value is not None),
        F.lit(False),
    )
