"""Exact data profiling for a table's columns and candidate partition keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from stowhouse.functions.names import quote
from stowhouse.functions.partition_keys import MAX_PARTITIONS, partition_of
from stowhouse.sources.storage import materialize


def _count_occurrences(unpivoted_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count ``occurrences`` per ``place`` and ``value``, adding a zero-count row per label so every label appears."""
    counts = unpivoted_df.groupBy("place", "value").agg(
        F.count("*").alias("occurrences")
    )
    label_indexes = unpivoted_df.sparkSession.range(0, len(labels), numPartitions=1)
    zero_counts = label_indexes.selectExpr("int(id) AS place", "0L AS occurrences")
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, empty-string and exact distinct counts, and max string length in code points."""
    # Adding 0 normalizes -0.0 to 0.0; the two are equal but would cast to different strings.
    string_exprs = [
        f"string({quote(field.name)}{' + 0' if isinstance(field.dataType, DoubleType | FloatType) else ''})"
        for field in df.schema
    ]
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(string_exprs)})) AS (place, value)"
    )
    is_string = F.get(
        F.lit([isinstance(field.dataType, StringType) for field in df.schema]), "place"
    )
    profile = (
        _count_occurrences(unpivoted_df, df.columns)
        .groupBy("place")
        .agg(
            F.expr("sum(occurrences) AS row_count"),
            F.expr("sum(IF(value IS NULL, occurrences, 0)) AS null_count"),
            F.expr("sum(IF(value = '', occurrences, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
    )
    return profile.select(
        F.get(F.lit(df.columns), "place").alias("column_name"), *profile.columns[1:]
    )


def compute_partition_fanout(
    df: DataFrame,
    candidate_keys: Sequence[Sequence[str]],
    max_partitions: int = MAX_PARTITIONS,
) -> DataFrame:
    """Return each candidate key's partition count, largest partition size and whether it fits ``max_partitions``."""
    labels = [",".join(keys) for keys in candidate_keys]
    partition_values = F.array(*map(partition_of, candidate_keys))
    unpivoted_df = df.select(F.posexplode(partition_values).alias("place", "value"))
    fanout = (
        _count_occurrences(unpivoted_df, labels)
        .groupBy("place")
        .agg(
            F.count("value").alias("partition_count"),
            F.max("occurrences").alias("largest_partition_rows"),
        )
    )
    return fanout.select(
        F.get(F.lit(labels), "place").alias("partition_key"),
        "partition_count",
        "largest_partition_rows",
        (F.col("partition_count") <= max_partitions).alias("allowed"),
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values of a string column that differ from a more frequent value only in case or surrounding spaces.

    Each variant is returned with its ``row_count`` and the most frequent form as ``usual_spelling``. Ties go to
    the first spelling in code point order.
    """
    spellings = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(spellings.withColumn("_folded", F.upper(F.trim(column))))
    most_frequent = F.min(F.struct(-F.col("row_count"), F.col(column).alias("text")))[
        "text"
    ]
    canonical_df = spellings.groupBy("_folded").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        spellings.join(canonical_df, "_folded")
        .filter(F.col(column) != F.col("usual_spelling"))
        .drop("_folded")
    )


def compute_value_drift(
    baseline_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure per-column distribution drift between baseline and incoming data, treating null as a value.

    ``new_values`` counts values found only in the incoming data, and ``absent_values`` those only in the baseline.
    ``distance`` is the total variation distance, i.e. the fraction of incoming rows that would have to change to
    match the baseline: 0 for identical distributions, 1 for no values in common, null if either side is empty.
    """
    values = F.posexplode(
        F.array(*(F.col(quote(name)).cast("string") for name in columns))
    ).alias("place", "value")
    unpivoted_df = baseline_df.select(values, F.lit(False).alias("delivered")).union(
        incoming_df.select(values, F.lit(True))
    )
    counts = unpivoted_df.groupBy("place", "value").agg(
        F.expr("count_if(NOT delivered) AS stored_rows"),
        F.expr("count_if(delivered) AS delivered_rows"),
    )
    counts = materialize(counts)
    totals = (
        counts.filter("place = 0")
        .agg(F.sum("stored_rows"), F.sum("delivered_rows"))
        .collect()[0]
    )
    proportions = [
        F.try_divide(name, F.lit(total or 0))
        for name, total in zip(counts.columns[2:], totals)
    ]
    drift = counts.groupBy("place").agg(
        F.expr("count_if(stored_rows = 0) AS new_values"),
        F.expr("count_if(delivered_rows = 0) AS absent_values"),
        (F.sum(F.abs(proportions[0] - proportions[1])) / 2).alias("distance"),
    )
    return drift.select(
        F.get(F.lit(list(columns)), "place").alias("column_name"), *drift.columns[1:]
    )
