"""Top-N, exact percentile and outlier operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.functions.money import EXACT_AMOUNT_LIMIT, cents_part
from stowhouse.functions.names import quote
from stowhouse.operators.joins import join_null_safe
from stowhouse.sources.storage import materialize

# Resolutions of the log-scale percentile histograms, in buckets per power of two. There are about two
# million coarse buckets, each containing four million fine buckets, each of which covers about three
# million distinct doubles. This bounds every percentile window to a few million rows.
_COARSE_GRID = 2**9
_FINE_GRID = 2**31


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked in ``place``. Each task keeps only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_top_n_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` distinct ``(tiebreak_col, value_col)`` pairs, by highest value then lowest tiebreak.

    Deduplicating up front would shuffle every row. Instead, a first pass hashes each group's rows into buckets
    by ``tiebreak_col`` and takes each bucket's maximum. The ``n`` largest maxima come from distinct pairs, so the
    smallest of them is a lower bound for the result. Only rows at or above it are deduplicated and ranked.
    """
    projected_df = df.select(*keys, tiebreak_col, value_col)
    bucket_maxima = projected_df.groupBy(
        *keys, F.pmod(F.xxhash64(tiebreak_col), 8 * n)
    ).agg(F.max(value_col).alias("_floor"))
    lower_bounds = get_top_n_per_group(
        bucket_maxima, keys, [F.desc("_floor")], n
    ).filter(F.col("place") == n)
    candidates = join_null_safe(
        projected_df, materialize(lower_bounds.select(*keys, "_floor")), keys, "left"
    )
    candidates = candidates.filter(
        F.isnull("_floor") | (F.col(value_col) >= F.col("_floor"))
    ).drop("_floor")
    return get_top_n_per_group(
        candidates.distinct(), keys, [F.desc(value_col), F.asc(tiebreak_col)], n
    )


def _cell(value_col: str, resolution: int | None) -> Column:
    """Map a finite value to its order-preserving log-scale bucket, or to itself if ``resolution`` is None."""
    x = quote(value_col)
    if resolution is None:
        return F.col(x)
    return F.expr(
        f"IF({x} = 0, 0D, signum({x}) * (floor(log2(abs({x})) * {resolution}) + {1076 * resolution}))"
    )


def _select_rank_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the bucket containing each target ``rank`` and make the rank relative to the start of that bucket."""
    cumulative_count = F.sum("cell_rows").over(
        Window.partitionBy(*keys, "percent").orderBy("cell")
    )
    ranked_df = histogram.withColumn(
        "rank", F.col("rank") - cumulative_count + F.col("cell_rows")
    )
    return ranked_df.filter("rank BETWEEN 1 AND cell_rows")


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``row_count`` and nearest-rank ``p<percent>`` values, at rank ceil(percent * n / 100).

    ``value_col`` must be finite. Spark's ``percentile`` collects a group's values in a single task. This function
    instead uses a histogram to locate the bucket containing each target rank, then refines only that bucket, down
    to individual values. It scans the relevant columns three times and shuffles only counts.
    """
    if not all(0 < percent <= 100 for percent in percentiles):
        raise ValueError("percents must lie in 1..100")
    values_df = df.select(*keys, value_col)
    histogram = (
        values_df.groupBy(*keys, _cell(value_col, _COARSE_GRID).alias("cell"))
        .agg(F.count("*").alias("cell_rows"))
        .withColumn("row_count", F.sum("cell_rows").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles)))))
        .withColumn("rank", F.expr("(percent * row_count + 99) DIV 100"))
    )

    def refine_buckets(
        target_buckets: DataFrame, resolution: int, next_resolution: int | None
    ) -> DataFrame:
        matched_df = join_null_safe(
            values_df.withColumn("cell", _cell(value_col, resolution)),
            target_buckets,
            [*keys, "cell"],
        )
        buckets = matched_df.groupBy(
            *keys,
            "row_count",
            "percent",
            "rank",
            _cell(value_col, next_resolution).alias("cell"),
        )
        return _select_rank_buckets(buckets.agg(F.count("*").alias("cell_rows")), keys)

    target_buckets = materialize(
        refine_buckets(
            materialize(_select_rank_buckets(histogram, keys)), _COARSE_GRID, _FINE_GRID
        )
    )
    percentile_exprs = [
        F.expr(f"max(IF(percent = {percent:d}, cell, NULL)) AS p{percent:d}")
        for percent in percentiles
    ]
    return (
        refine_buckets(target_buckets, _FINE_GRID, None)
        .groupBy(*keys, "row_count")
        .agg(*percentile_exprs)
    )


def find_iqr_outliers(
    df: DataFrame, keys: Sequence[str], amount_col: str, iqr_multiplier: int = 3
) -> DataFrame:
    """Return rows whose amount is more than ``iqr_multiplier`` interquartile ranges outside their group's quartiles.

    ``amount_col`` must be finite and rounded to cents. Distances are compared in whole cents for amounts below
    ``EXACT_AMOUNT_LIMIT``. The quartiles are added as ``q1`` and ``q3``.
    """
    quartiles = compute_exact_percentiles(df, keys, amount_col, (25, 75))
    quartiles = materialize(
        quartiles.select(*keys, F.col("p25").alias("q1"), F.col("p75").alias("q3"))
    )

    def is_outlier(x: Column, q1: Column, q3: Column) -> Column:
        return F.greatest(q1 - x, x - q3) > F.try_multiply(
            q3 - q1, F.lit(iqr_multiplier)
        )

    columns = (amount_col, "q1", "q3")
    fits_in_cents = F.greatest(*map(F.abs, columns)) < EXACT_AMOUNT_LIMIT
    outlier_filter = F.when(
        fits_in_cents, is_outlier(*map(cents_part, columns))
    ).otherwise(is_outlier(*map(F.col, columns)))
    return join_null_safe(df, quartiles, keys).filter(outlier_filter)
