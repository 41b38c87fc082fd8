"""Partition key normalization and partition filters."""

import json
import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stowhouse.functions.names import quote

# Maximum number of partitions that a single write may touch.
MAX_PARTITIONS = 2000

# Partition folder name that Spark uses for both nulls and empty strings.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition's values as strings, in key order; None represents the default partition.
type Partition = tuple[str | None, ...]


def key_text(key: str) -> Column:
    """Return a partition value as its stored string, or null if it maps to the default partition."""
    string_expr = f"string({quote(key)})"
    return F.expr(
        f"IF({string_expr} IN ('', '{DEFAULT_PARTITION}'), NULL, {string_expr})"
    ).alias(key)


def normalize_partition_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` as it would be read back from a table partitioned by ``keys``: empty string keys become null."""
    return df.withColumns(
        {
            key: key_text(key)
            for key in keys
            if isinstance(df.schema[key].dataType, StringType)
        }
    )


def partition_of(keys: Sequence[str]) -> Column:
    """Return each row's ``Partition`` as an array column."""
    return F.array(*map(key_text, keys))


def partition_filter(keys: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate that matches rows in the given partitions. Enables partition pruning on a table scan."""
    target_partitions = F.from_json(
        F.lit(json.dumps(list(partitions))), "array<array<string>>"
    )
    return F.array_contains(target_partitions, partition_of(keys))


def null_safe_equality_filter(values: Mapping[str, object]) -> Column:
    """Build a predicate that matches rows whose columns equal ``values``; None matches null."""
    predicates = (
        F.isnull(key) if value is None else F.col(key) == value
        for key, value in values.items()
    )
    return reduce(operator.and_, predicates)
