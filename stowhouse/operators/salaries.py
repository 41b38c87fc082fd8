"""Salary aggregations and summary reports.

Each summary is one aggregation with map-side combining, so only a few rows per task are shuffled regardless
of skew between countries. ``compute_salary_totals`` returns mergeable partial aggregates, which rollups,
refreshes and streams all build on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.functions.bands import SALARY_TIERS
from stowhouse.functions.hashes import row_hash
from stowhouse.functions.money import (
    cents_part,
    overflow_part,
    is_finite,
    mean,
    round_cents,
    rounded_mean,
)
from stowhouse.functions.sums import overflow_safe_sum
from stowhouse.operators.cleaning import (
    clean_people,
    is_complete,
    filter_finite_salaries,
)
from stowhouse.operators.ranking import get_top_n

GROUP_KEYS = ("country", "gender", "salary_tier")


def compute_salary_totals(
    cleaned_df: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute the count, sum, maximum and minimum of the rounded salaries per group."""
    amounts_df = cleaned_df.withColumns(
        {"cents": cents_part("salary"), "excess": overflow_part("salary")}
    )
    return amounts_df.groupBy(*keys).agg(
        F.count("*").alias("employee_count"),
        overflow_safe_sum("cents").alias("cents"),
        F.sum("excess").alias("excess"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


def _build_merge_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("employee_count", "cents", "excess")),
        F.max("max_salary").alias("max_salary"),
        F.min("min_salary").alias("min_salary"),
    ]


def merge_totals(totals_df: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge partial aggregates into one row per group."""
    return totals_df.groupBy(*keys).agg(*_build_merge_aggregates())


def compute_stats_from_totals(
    totals_df: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Derive ``employee_count``, ``avg_salary``, ``max_salary`` and ``min_salary`` from the totals."""
    avg_salary = rounded_mean("employee_count", "cents", "excess").alias("avg_salary")
    return totals_df.select(
        *keys, "employee_count", avg_salary, "max_salary", "min_salary"
    )


def compute_salary_stats(people_df: DataFrame) -> DataFrame:
    """Clean the records and compute the salary summary by country, gender and tier."""
    return compute_stats_from_totals(compute_salary_totals(clean_people(people_df)))


def get_top_salary_groups(stats_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` groups by average salary, ranked in ``place``. Ties are broken by group key."""
    top_df = get_top_n(stats_df, [F.desc("avg_salary"), *map(F.asc, GROUP_KEYS)], n)
    return top_df.select("place", "country", "gender", "employee_count", "avg_salary")


def compute_salary_rollup(people_df: DataFrame) -> DataFrame:
    """Compute the salary summary with subtotals. ``group_level`` is the number of grouping keys, from 3 down to 0.

    The rollup runs on pre-aggregated totals, so the input records are not replicated for each level.
    """
    group_level = (len(GROUP_KEYS) - F.bit_count(F.grouping_id())).alias("group_level")
    totals_df = (
        compute_salary_totals(clean_people(people_df))
        .rollup(*GROUP_KEYS)
        .agg(group_level, *_build_merge_aggregates())
    )
    return compute_stats_from_totals(totals_df, ("group_level", *GROUP_KEYS))


def compute_tier_distribution(people_df: DataFrame) -> DataFrame:
    """Return each country's record counts pivoted by salary tier, and the share in the highest tier."""
    tier = F.col("salary_tier")
    tier_counts = [
        F.count_if(tier == label).alias(f"{label.lower()}_count")
        for label in SALARY_TIERS.labels
    ]
    high_share = F.count_if(tier == SALARY_TIERS.labels[-1]) / F.count("*")
    return (
        clean_people(people_df)
        .groupBy("country")
        .agg(*tier_counts, high_share.alias("high_share"))
    )


def gender_pay_gap(people_df: DataFrame) -> DataFrame:
    """Return each country's female and male counts and mean salaries, and the female-to-male pay ratio."""
    cleaned_df = clean_people(filter_finite_salaries(people_df)).filter(
        "gender IN ('FEMALE', 'MALE')"
    )
    means_df = compute_salary_totals(cleaned_df, ("country", "gender")).withColumn(
        "mean", mean("employee_count", "cents", "excess")
    )
    pivoted_df = means_df.groupBy("country").agg(
        F.expr("sum(IF(gender = 'FEMALE', employee_count, 0)) AS female_count"),
        F.expr("sum(IF(gender = 'MALE', employee_count, 0)) AS male_count"),
        F.expr("max(IF(gender = 'FEMALE', mean, NULL)) AS female_avg"),
        F.expr("max(IF(gender = 'MALE', mean, NULL)) AS male_avg"),
    )
    return pivoted_df.withColumn("pay_ratio", F.try_divide("female_avg", "male_avg"))


def compute_salary_histogram(
    people_df: DataFrame, band_width: int = 10_000, last_band: int = 30
) -> DataFrame:
    """Return the record count and cumulative share per salary band. The first and last bands are open-ended."""
    band = F.expr(
        f"int(floor(least(greatest(salary / {band_width:d}, 0), {last_band:d})))"
    ).alias("band")
    all_bands = people_df.sparkSession.range(0, last_band + 1, numPartitions=1)
    counts = (
        clean_people(people_df)
        .select(band, F.lit(1).alias("records"))
        .union(all_bands.select(F.col("id").cast("int"), F.lit(0)))
        .groupBy("band")
        .agg(F.sum("records").alias("employee_count"))
    )
    # These unpartitioned windows are safe because there is only one row per band.
    cumulative_count = F.sum("employee_count").over(Window.orderBy("band"))
    total_count = F.sum("employee_count").over(Window.partitionBy())
    return counts.withColumn(
        "cumulative_share", F.try_divide(cumulative_count, total_count)
    ).orderBy("band")


def audit_salary_rows(people_df: DataFrame) -> DataFrame:
    """Return one row of audit counts for the salary summary: records read, kept and dropped by reason."""
    status = (
        F.when(is_complete(), "kept")
        .when(F.isnull("country"), "no_country")
        .otherwise("no_salary")
    )
    group_counts = (
        people_df.select(
            "country",
            F.upper("gender").alias("gender"),
            round_cents("salary").alias("salary"),
        )
        .withColumns({"salary_tier": SALARY_TIERS.label("salary"), "fate": status})
        .groupBy("fate", *GROUP_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_finite("salary")).alias("nonfinite"),
        )
    )
    metric_exprs = {
        "rows_read": "records",
        "no_country_rows": "IF(fate = 'no_country', records, 0)",
        "no_salary_rows": "IF(fate = 'no_salary', records, 0)",
        "kept_rows": "IF(fate = 'kept', records, 0)",
        "empty_country_rows": "IF(fate = 'kept' AND country = '', records, 0)",
        "nonfinite_rows": "IF(fate = 'kept', nonfinite, 0)",
        "group_count": "IF(fate = 'kept', 1, 0)",
    }
    return group_counts.agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in metric_exprs.items()
        )
    )


def measure_duplicate_impact(people_df: DataFrame) -> DataFrame:
    """Compare each group's count and mean salary before and after removing exact duplicates.

    Deduplication shuffles only the summarised columns and a 128-bit hash of the full row.
    """
    hashes = [
        row_hash(people_df.columns, seed).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    deduplicated_df = (
        people_df.filter(is_complete())
        .select("country", "gender", "salary", *hashes)
        .distinct()
    )

    def compute_prefixed_stats(prefix: str, df: DataFrame) -> DataFrame:
        measures = (f"employee_count AS {prefix}_count", f"avg_salary AS {prefix}_avg")
        return compute_salary_stats(df).selectExpr(*GROUP_KEYS, *measures)

    combined_df = compute_prefixed_stats("loaded", people_df).unionByName(
        compute_prefixed_stats("distinct", deduplicated_df), allowMissingColumns=True
    )
    columns = ("loaded_count", "distinct_count", "loaded_avg", "distinct_avg")
    return combined_df.groupBy(*GROUP_KEYS).agg(
        *(F.max(name).alias(name) for name in columns)
    )
