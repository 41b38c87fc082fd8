"""Refit salary tiers to observed salaries using k-means on log salary.

To avoid a full scan per iteration, Spark aggregates the records into a histogram and the iterations run on
the driver. The result is exact as long as no tier bound falls inside a bucket. Any such bucket is subdivided
in Spark and the iterations are rerun, until none remain. This takes only a few scans.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.bands import SALARY_TIERS, Bands
from stowhouse.operators.cleaning import filter_finite_salaries
from stowhouse.session import create_local_df

log = logging.getLogger(__name__)

# Initial buckets are 0.1% wide. There are at most 25,001, including an open-ended bucket at each end.
_INITIAL_BUCKET_EXPR = "floor(1000 * least(greatest(ln(salary), 0), 25))"

# Number of subdivisions for a bucket that straddles a tier bound.
_SUBDIVISIONS_PER_BUCKET = 256


class _Bucket(NamedTuple):
    lowest: float
    highest: float
    records: float
    log_total: float


def _collect_histogram(salaries_df: DataFrame, bucket_expr: str) -> list[_Bucket]:
    """Collect a histogram grouped by the SQL expression ``bucket_expr``, excluding rows where it is null."""
    stats_df = salaries_df.groupBy(F.expr(bucket_expr)).agg(
        F.min("salary"), F.max("salary"), F.count("*"), F.sum(F.ln("salary"))
    )
    return [_Bucket(*row[1:]) for row in stats_df.collect() if row[0] is not None]


def _subdivide_buckets(
    salaries_df: DataFrame, splits: dict[_Bucket, float]
) -> list[_Bucket]:
    """Split each bucket evenly and also at the bound it straddles, so that bound never needs another split."""
    branches = (
        f"WHEN salary BETWEEN {b.lowest!r}D AND {b.highest!r}D THEN {i}"
        for i, b in enumerate(splits)
    )
    in_range_df = salaries_df.filter(
        F.col("salary").between(min(splits).lowest, max(splits).highest)
    )
    indexed_df = in_range_df.withColumn(
        "number", F.expr(f"CASE {' '.join(branches)} END")
    )

    def build_lookup_expr(values: Iterable[float]) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values)})[number]"

    lowest = build_lookup_expr(b.lowest for b in splits)
    width = build_lookup_expr(b.highest - b.lowest for b in splits)
    sub_bucket = f"floor((salary - {lowest}) / {width} * {_SUBDIVISIONS_PER_BUCKET}) + int(salary >= {build_lookup_expr(splits.values())})"
    return _collect_histogram(
        indexed_df, f"number * {2 * _SUBDIVISIONS_PER_BUCKET} + {sub_bucket}"
    )


def _compute_tier_totals(
    buckets: list[_Bucket], bounds: list[float], splits: dict[_Bucket, float]
) -> list[tuple[float, float]]:
    """Return each tier's count and log salary sum. Buckets straddling a bound are prorated and added to ``splits``."""
    tier_totals = []
    for lower, upper in pairwise([0, *bounds, math.inf]):
        first, last = (
            bisect_left(buckets, edge, key=lambda bucket: bucket.highest)
            for edge in (lower, upper)
        )
        weighted_buckets = [(bucket, 1) for bucket in buckets[first:last]]
        for index, edge, sign in ((first, lower, -1), (last, upper, 1)):
            if index < len(buckets) and (bucket := buckets[index]).lowest < edge:
                splits.setdefault(bucket, edge)
                weighted_buckets.append(
                    (
                        bucket,
                        sign
                        * (edge - bucket.lowest)
                        / (bucket.highest - bucket.lowest),
                    )
                )
        count = sum(weight * bucket.records for bucket, weight in weighted_buckets)
        tier_totals.append(
            (
                count,
                math.fsum(
                    weight * bucket.log_total for bucket, weight in weighted_buckets
                ),
            )
        )
    return tier_totals


def fit_tiers(
    people_df: DataFrame, initial_tiers: Bands = SALARY_TIERS, iterations: int = 20
) -> DataFrame:
    """Return one row per tier with its refitted bounds, ``employee_count`` and ``centre``.

    A tier's centre is the geometric mean of its positive salaries. Each iteration moves every bound to the
    geometric mean of the adjacent centres. Fitting stops early if any tier is empty.
    """
    salaries_df = (
        filter_finite_salaries(people_df).filter("salary > 0").select("salary")
    )
    buckets = sorted(_collect_histogram(salaries_df, _INITIAL_BUCKET_EXPR))
    while True:
        splits, bounds = {}, [float(bound) for bound in initial_tiers.bounds]
        tier_totals = _compute_tier_totals(buckets, bounds, splits)
        for _ in range(iterations):
            if not all(count > 0 for count, _ in tier_totals):
                break
            centroids = [log_total / count for count, log_total in tier_totals]
            bounds = [math.exp((low + high) / 2) for low, high in pairwise(centroids)]
            tier_totals = _compute_tier_totals(buckets, bounds, splits)
        if not splits:
            break
        log.info("dividing %d of %d cells", len(splits), len(buckets))
        buckets = sorted(
            [bucket for bucket in buckets if bucket not in splits]
            + _subdivide_buckets(salaries_df, splits)
        )

    rows = [
        (label, lower, upper, count, math.exp(log_total / count) if count else None)
        for label, (lower, upper), (count, log_total) in zip(
            initial_tiers.labels, pairwise([None, *bounds, None]), tier_totals
        )
    ]
    schema = "salary_tier string, lower_bound double, upper_bound double, employee_count bigint, centre double"
    return create_local_df(people_df.sparkSession, rows, schema)
