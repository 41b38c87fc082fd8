"""Tests for outer, semi and anti interval joins, overlap aggregates and skewed bins, against nested-loop joins."""

import random
import struct
import sys
from datetime import date, timedelta
from decimal import Decimal
from math import copysign, nextafter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stowhouse.functions.times import to_sortable_long
from stowhouse.operators import intervals as binning
from stowhouse.operators.intervals import Interval, overlap_join, range_join
from stowhouse.operators.overlaps import filter_by_overlap, aggregate_overlaps
from stowhouse.session import create_local_df
from tests.support import INF, NAN, to_multiset, get_physical_plan

OURS = Interval("s", "e")
THEIRS = Interval("from", "to.")


def spans(seed, n_rows, convert_bound=lambda n: n):
    """Generate (id, key, start, end) rows skewed toward key 1. Many share a start; some are empty, reversed or unbounded."""
    rng = random.Random(seed)
    starts = [
        rng.choice([64, rng.randrange(-300, 300), 100 * rng.randrange(-300, 300)])
        for _ in range(n_rows)
    ]
    bounded_intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 7, 64, 100, 900])) for start in starts
    ]
    bounds = [
        [None if rng.random() < 0.02 else convert_bound(bound) for bound in interval]
        for interval in bounded_intervals
    ]
    return [
        (n, rng.choice([None, 1, 1, 1, 1, 2, seed + 3]), *interval)
        for n, interval in enumerate(bounds)
    ]


def rows_overlap(left, right, left_is_point=False, right_is_point=False):
    """Return whether two rows share a non-null join key and overlap. A point row uses its start as the point."""
    if left[1] is None or left[1] != right[1]:
        return False
    if left_is_point or right_is_point:
        (_, _, point, _), (_, _, start, end) = (
            (left, right) if left_is_point else (right, left)
        )
        return (
            point is not None
            and (start is None or start <= point)
            and (end is None or point < end)
        )
    return all(
        a[2] is None or b[3] is None or a[2] < b[3]
        for a in (left, right)
        for b in (left, right)
    )


def make_join_inputs(spark, left_rows, right_rows, left_type="int", right_type="long"):
    left = create_local_df(
        spark, left_rows, f"a int, k int, s {left_type}, e {left_type}"
    )
    return left.repartition(3), create_local_df(
        spark, right_rows, f"b int, k long, `from` {right_type}, `to.` {right_type}"
    )


@pytest.mark.parametrize("points", [False, True])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_outer_semi_and_anti_joins(spark, how, points):
    left_rows = spans(0, 200) + spans(0, 20)
    right_rows = spans(1, 40)
    left, right = make_join_inputs(spark, left_rows, right_rows)
    row_matches = [
        (
            left_row,
            [
                right_row
                for right_row in right_rows
                if rows_overlap(left_row, right_row, points)
            ],
        )
        for left_row in left_rows
    ]
    expected = {
        "left": [
            (*left_row, right_row[0], *right_row[2:])
            for left_row, matches in row_matches
            for right_row in matches or [(None,) * 4]
        ],
        "left_semi": [left_row for left_row, matches in row_matches if matches],
        "left_anti": [left_row for left_row, matches in row_matches if not matches],
    }
    joined_df = (range_join if points else overlap_join)(
        left, "s" if points else OURS, right, THEIRS, ["k"], how
    )
    assert joined_df.columns == left.columns + ["b", "from", "to."] * (how == "left")
    assert (
        to_multiset(joined_df) == to_multiset(expected[how]) and len(expected[how]) > 20
    )


@pytest.mark.parametrize(
    ("left_span", "right_span"), [(OURS, THEIRS), ("s", THEIRS), (OURS, "from")]
)
def test_overlap_counts_and_sums(spark, left_span, right_span):
    left_rows = spans(2, 300) + spans(2, 20)
    right_rows = spans(3, 200)
    left, right = make_join_inputs(spark, left_rows, right_rows)
    amount_columns = {
        "whole": F.nullif("b", F.lit(7)),
        "part": F.expr("CAST(b * 0.000000001 AS decimal(30, 9))"),
    }
    sums = {"whole": "whole", "part.": "part"}
    totals_df = aggregate_overlaps(
        left,
        left_span,
        right.withColumns(amount_columns),
        right_span,
        ["k"],
        sums=sums,
        slices=30,
    )

    def compute_expected_row(left_row):
        matched_ids = [
            right_row[0]
            for right_row in right_rows
            if rows_overlap(left_row, right_row, left_span == "s", right_span == "from")
        ]
        return (
            *left_row,
            len(matched_ids),
            sum(matched_ids) - 7 * (7 in matched_ids),
            Decimal(sum(matched_ids)).scaleb(-9),
        )

    assert totals_df.dtypes[4:] == [
        ("match_count", "bigint"),
        ("whole", "bigint"),
        ("part.", "decimal(38,9)"),
    ]
    assert to_multiset(totals_df) == to_multiset(map(compute_expected_row, left_rows))


def test_sums_stay_exact_when_running_total_exceeds_64_bits(spark):
    df = create_local_df(
        spark, [(n, n + 1, 2**62 + n) for n in range(6)], "s int, e int, amount long"
    )
    totals_df = aggregate_overlaps(df, OURS, df, OURS, sums={"total": "amount"})
    assert to_multiset(totals_df) == to_multiset(
        (*row, 1, row.amount) for row in df.collect()
    )


def test_counts_dense_overlaps_without_materializing_pairs(spark):
    df = spark.range(200_000).selectExpr(
        "id AS s", "IF(id % 2 = 0, NULL, id + 1000000) AS e"
    )
    totals_df = aggregate_overlaps(df, OURS, df, OURS)
    assert to_multiset(totals_df.groupBy("match_count").count()) == to_multiset(
        [(200_000, 200_000)]
    )


def test_empty_inputs_and_invalid_arguments(spark):
    left, right = make_join_inputs(spark, spans(0, 5), spans(1, 5))
    assert to_multiset(
        filter_by_overlap(left, OURS, right.limit(0), THEIRS, matched=False)
    ) == to_multiset(left)
    assert aggregate_overlaps(left.limit(0), OURS, right, THEIRS).collect() == []
    with pytest.raises(TypeError, match="add up exactly"):
        aggregate_overlaps(
            left, OURS, right.withColumn("b", F.lit(0.5)), THEIRS, sums={"total": "b"}
        )
    with pytest.raises(ValueError, match="both sides"):
        aggregate_overlaps(left, OURS, right, THEIRS, count="A")
    with pytest.raises(ValueError, match="kind of join"):
        overlap_join(left, OURS, right, THEIRS, ["k"], "cross")


@pytest.mark.parametrize(
    ("kinds", "spell"),
    [
        (("long", "long"), lambda n: max(min(n * 2**49, 2**63 - 1), -(2**63))),
        (("date", "date"), lambda n: date(1970, 1, 1) + timedelta(days=n)),
        (
            ("double", "double"),
            lambda n: n / 7e9 if abs(n) < 25_000 else copysign(INF, n),
        ),
        (("decimal(30, 20)", "decimal(38, 22)"), lambda n: 1 + Decimal(n).scaleb(-18)),
    ],
    ids=["long", "date", "double", "decimal"],
)
def test_join_with_skewed_bins_matches_nested_loop(spark, monkeypatch, kinds, spell):
    monkeypatch.setattr(binning, "CROWD", 3)
    left_rows = spans(4, 250, spell)
    right_rows = spans(5, 200, spell)
    left, right = make_join_inputs(spark, left_rows, right_rows, *kinds)
    joined_df = overlap_join(left, OURS, right, THEIRS, ["k"])
    assert "_cell" in get_physical_plan(joined_df)
    assert to_multiset(joined_df.select("a", "b")) == to_multiset(
        (x[0], y[0]) for x in left_rows for y in right_rows if rows_overlap(x, y)
    )


def test_skewed_bin_yields_no_false_positive_candidates(spark):
    points_df = (
        spark.range(20_000).selectExpr("1000000 + id % 50 AS at").union(spark.range(1))
    )
    intervals_df = spark.range(20_000).selectExpr(
        "999000 - id % 7 AS s", "IF(id = 0, 1000001, 1000000) AS e"
    )
    candidates_df = binning._join_on_bins(points_df, "at", intervals_df, OURS, [])
    assert (
        candidates_df.count()
        == candidates_df.filter("s <= at AND at < e").count()
        == 400
    )


def test_values_within_unit_interval_are_spread_across_bins(spark):
    points_df = spark.range(100_000).selectExpr("(id + 0.5D) / 100000 AS at")
    intervals_df = spark.range(100_000).selectExpr(
        "id / 100000 AS s", "(id + 1) / 100000 AS e"
    )
    candidates_df = binning._join_on_bins(points_df, "at", intervals_df, OURS, [])
    candidate_count, match_count = candidates_df.agg(
        F.count("*"), F.count_if(F.expr("s <= at AND at < e"))
    ).first()
    assert match_count == 100_000 and candidate_count < 10 * match_count


def test_sortable_long_of_double_matches_its_bit_pattern(spark):
    rng = random.Random(0)
    magnitudes = [
        0.0,
        INF,
        sys.float_info.max,
        *(rng.lognormvariate(0, 100) for _ in range(300)),
    ]
    magnitudes += [
        value
        for n in range(-1074, 1024)
        for value in (nextafter(2.0**n, 0), 2.0**n, nextafter(2.0**n, INF))
    ]
    expected = [
        (sign * magnitude, sign * struct.unpack("q", struct.pack("d", magnitude))[0])
        for magnitude in magnitudes
        for sign in (1, -1)
    ]
    expected += [(NAN, 2**63 - 1), (None, None)]
    df = create_local_df(spark, [row[:1] for row in expected], "x double").repartition(
        2
    )
    assert to_multiset(
        df.select("x", to_sortable_long(F.col("x"), DoubleType()))
    ) == to_multiset(expected)
