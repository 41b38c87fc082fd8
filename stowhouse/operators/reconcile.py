"""Reconcile tables and files by comparing them as multisets of rows.

A fingerprint consists of the row count and the sums of two 64-bit row hashes. It is order-independent,
sensitive to duplicates, and computed without shuffling the input rows. Different datasets share a
fingerprint only if all 128 bits collide.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.errors import DataValidationError
from stowhouse.functions.hashes import row_hash
from stowhouse.functions.names import quote
from stowhouse.functions.sums import overflow_safe_sum
from stowhouse.operators.joins import join_null_safe
from stowhouse.sources.storage import materialize

_HASH_COLUMNS = ("hash_1", "hash_2")


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, the ``fingerprint`` of ``columns`` and any ``extra_aggs`` for each group."""
    hashed_df = df.withColumns(
        {
            name: row_hash(columns, seed)
            for seed, name in enumerate(_HASH_COLUMNS, start=1)
        }
    )
    fingerprint = F.struct(
        F.count("*").alias("rows"),
        *(overflow_safe_sum(name).alias(name) for name in _HASH_COLUMNS),
    )
    return hashed_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), fingerprint.alias("fingerprint"), *extra_aggs
    )


def _union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.withColumn("in_source", F.lit(True)).unionByName(
        target.withColumn("in_source", F.lit(False))
    )


def reconcile_groups(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source_rows``, ``target_rows`` and a ``status`` for each group in either table.

    The status is ``missing`` for a source-only group, ``extra`` for a target-only group, and otherwise
    ``count_differs``, ``content_differs`` or ``equal``. With no keys, each table is treated as one group.
    """
    fingerprints = compute_fingerprints(
        _union_with_source_flag(source, target), [*keys, "in_source"], source.columns
    )
    comparison_df = fingerprints.groupBy(*keys).agg(
        F.expr("coalesce(sum(row_count) FILTER (WHERE in_source), 0) AS source_rows"),
        F.expr(
            "coalesce(sum(row_count) FILTER (WHERE NOT in_source), 0) AS target_rows"
        ),
        F.expr("min(fingerprint) <=> max(fingerprint) AS alike"),
    )
    status = F.expr(
        """CASE WHEN source_rows = target_rows THEN IF(alike, 'equal', 'content_differs')
                WHEN target_rows = 0 THEN 'missing'
                WHEN source_rows = 0 THEN 'extra'
                ELSE 'count_differs' END"""
    )
    return comparison_df.select(
        *keys, "source_rows", "target_rows", status.alias("status")
    )


def reconcile_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row whose occurrence count differs between source and target, with both counts.

    If ``keys`` is given, groups are compared by fingerprint first and only mismatched groups are shuffled.
    """
    combined_df = _union_with_source_flag(source, target)
    if keys:
        mismatched_keys = (
            reconcile_groups(source, target, keys)
            .filter("status != 'equal'")
            .select(*keys)
        )
        combined_df = join_null_safe(
            combined_df, materialize(mismatched_keys), keys, "left_semi"
        )
    counts = combined_df.groupBy(*map(quote, source.columns)).agg(
        F.expr("count_if(in_source) AS source_copies"),
        F.expr("count_if(NOT in_source) AS target_copies"),
    )
    return counts.filter("source_copies != target_copies")


def count_differences(source: DataFrame, target: DataFrame) -> int:
    """Count the rows in the multiset symmetric difference of two tables. Skips the row shuffle if they are equal."""
    if reconcile_groups(source, target, ()).collect()[0].status == "equal":
        return 0
    diff_count = F.expr("coalesce(sum(abs(source_copies - target_copies)), 0)")
    return reconcile_rows(source, target).agg(diff_count).collect()[0][0]


def require_same_rows(source: DataFrame, target: DataFrame, label: str) -> None:
    """Raise ``DataValidationError`` unless ``target`` contains exactly the same rows as ``source``."""
    result = reconcile_groups(source, target, ()).collect()[0]
    if result.status != "equal":
        raise DataValidationError(
            f"{label}: {result.status}, {result.target_rows} rows for {result.source_rows} expected"
        )


def find_duplicate_files(landed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``file_name`` with its ``row_count`` and the earliest file with identical rows in ``columns``."""
    fingerprints = materialize(
        compute_fingerprints(
            landed_df, ["file_name"], columns, F.min("file_time").alias("file_time")
        )
    )
    earliest_file = F.min(F.struct("file_time", "file_name"))["file_name"].alias(
        "original_file"
    )
    original_files = fingerprints.groupBy("fingerprint").agg(earliest_file)
    return fingerprints.join(original_files, "fingerprint").select(
        "file_name",
        "row_count",
        "original_file",
        F.expr("original_file != file_name AS is_repeat"),
    )
