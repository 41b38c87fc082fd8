"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.functions.partition_keys import MAX_PARTITIONS, key_text

# 2**15 registers per HyperLogLog sketch: at most 32 KB, for a standard error of 0.6%.
_SKETCH_LG_K = 15


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``row_count`` and a percentile ``estimate`` per group and ``pct``, accurate to within ``rank_error``."""
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    aggregated_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("row_count"), estimates.alias("estimates")
    )
    pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), F.col("estimates").alias("estimate")
    )
    return aggregated_df.select(*keys, "row_count", F.inline(pairs))


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the non-null ``record_count`` and an HLL ``sketch`` of an integer ``column`` for each group."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg(column, _SKETCH_LG_K).alias("sketch"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sketches into a ``record_count`` and a distinct-count ``estimate`` for each prefix of ``keys``.

    ``group_level`` is the number of grouping keys. Multiple sketches per group, e.g. from separate loads, are merged.
    """
    rollup_df = sketches_df.rollup(*keys).agg(
        (len(keys) - F.bit_count(F.grouping_id())).alias("group_level"),
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
    return rollup_df.select("group_level", *keys, "record_count", "estimate")


def estimate_fanout(
    df: DataFrame, columns: Sequence[str], max_partitions: int = MAX_PARTITIONS
) -> DataFrame:
    """Estimate the partition count for each candidate partition column and flag those over ``max_partitions``."""
    # The sketch ignores nulls, so hash the values first to count null as a partition.
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(key_text(name)), _SKETCH_LG_K)
        ).alias(name)
        for name in columns
    ]
    report_df = df.agg(*estimates).unpivot(
        [], None, "column_name", "partition_estimate"
    )
    return report_df.withColumn(
        "likely_over_limit", F.col("partition_estimate") > max_partitions
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent values of each column, including null, with a ``row_estimate``.

    Every value in at least ``min_share`` of the rows is reported, and none below half that threshold. The
    frequent-items sketch is sized so that its count error is at most a fifth of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    sketches = [
        F.expr(f"approx_top_k(string({quote(name)}), {top_k}, {max_tracked})").alias(
            name
        )
        for name in columns
    ]
    frequent_df = (
        df.agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", None, "column_name", "frequent")
        .select(
            "_rows",
            "column_name",
            F.inline("frequent").alias("key_value", "row_estimate"),
        )
    )
    return frequent_df.filter(
        F.col("row_estimate") >= 0.75 * min_share * F.col("_rows")
    ).drop("_rows")
