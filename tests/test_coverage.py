"""Tests for interval merge, subtraction, intersection and active counts against a brute-force reference."""

import random
from datetime import date
from itertools import groupby

import pytest

from stowhouse.operators.coverage import (
    intersect_intervals,
    merge_intervals,
    count_active_intervals,
    subtract_intervals,
)
from stowhouse.operators.intervals import Interval
from stowhouse.session import create_local_df
from tests.support import to_multiset

SPAN, LAST = Interval("moment", "next"), 300
# These column names deliberately collide with the operators' internal columns.
SCHEMA = "`group` int, moment int, next long, depth string"


def make_intervals():
    """Generate intervals skewed towards key 0, including many duplicates and some empty, reversed or unbounded ones."""
    rng = random.Random(0)
    starts = [rng.choice([150, rng.randrange(5, LAST - 10)]) for _ in range(400)]
    rows = [
        (rng.choice([0, 0, 0, 0, 1, 2, None]), start, start + rng.randint(-1, 5))
        for start in starts
    ]
    return [
        *rows,
        (1, None, 20),
        (1, None, 40),
        (2, 250, None),
        (3, None, None),
        (3, 7, 9),
        (4, 9, 9),
        (None, None, 5),
    ]


def reference_coverage_segments(rows, transform):
    """Yield ``(key, start, end, value)`` for each run where ``transform`` of the active count is constant and nonzero."""
    for key in {row[0] for row in rows}:
        intervals = [
            (-1 if start is None else start, LAST if end is None else end)
            for row_key, start, end in rows
            if row_key == key
        ]
        for value, times in groupby(
            range(-1, LAST),
            lambda time: transform(sum(a <= time < b for a, b in intervals)),
        ):
            times = list(times)
            if value:
                yield key, None if times[0] < 0 else times[0], (
                    None if times[-1] == LAST - 1 else times[-1] + 1
                ), value


def stored(spark, rows):
    return create_local_df(
        spark, [(*row, "other") for row in rows], SCHEMA
    ).repartition(5)


@pytest.mark.parametrize("slices", [1, 40])
def test_active_interval_counts_match_reference(spark, slices):
    counts_df = count_active_intervals(
        stored(spark, make_intervals()), SPAN, ["group"], "change", slices
    )
    assert counts_df.columns == ["group", "moment", "next", "change"]
    assert to_multiset(counts_df) == to_multiset(
        reference_coverage_segments(make_intervals(), int)
    )


@pytest.mark.parametrize("slices", [1, 40])
def test_merged_intervals_match_reference(spark, slices):
    merged_df = merge_intervals(
        stored(spark, make_intervals()), SPAN, ["group"], slices
    )
    assert to_multiset(merged_df) == to_multiset(
        segment[:3] for segment in reference_coverage_segments(make_intervals(), bool)
    )


@pytest.mark.parametrize(
    ("combine", "expect"),
    [(subtract_intervals, set.difference), (intersect_intervals, set.intersection)],
)
def test_subtract_and_intersect_match_set_operations(spark, combine, expect):
    left_rows = make_intervals()[::2] + [(5, 1, 9), (3, None, None)]
    right_rows = make_intervals()[1::2] + [(6, 1, 9)]

    def expand_to_points(rows):
        bounded = [
            (key, -1 if start is None else start, LAST if end is None else end)
            for key, start, end in rows
        ]
        return {
            (key, time) for key, start, end in bounded for time in range(start, end)
        }

    unit_intervals = [
        (key, time, time + 1)
        for key, time in expect(
            expand_to_points(left_rows), expand_to_points(right_rows)
        )
    ]
    right_df = create_local_df(spark, right_rows, "`group` long, `a.b` short, side int")
    result_df = combine(
        stored(spark, left_rows), SPAN, right_df, Interval("a.b", "side"), ["group"], 40
    )
    assert result_df.columns == ["group", "moment", "next"]
    assert (
        to_multiset(result_df)
        == to_multiset(
            segment[:3] for segment in reference_coverage_segments(unit_intervals, bool)
        )
        and result_df.count() > 20
    )


def test_merges_adjacent_date_intervals_without_keys(spark):
    days = [(1, 5), (5, 9), (2, 3), (10, 12)]
    df = create_local_df(
        spark,
        [(date(2025, 3, a), date(2025, 3, b)) for a, b in days],
        "`a.b` date, `c d` date",
    )
    expected = [
        (date(2025, 3, 1), date(2025, 3, 9)),
        (date(2025, 3, 10), date(2025, 3, 12)),
    ]
    assert to_multiset(merge_intervals(df, Interval("a.b", "c d"))) == to_multiset(
        expected
    )


def test_empty_input_returns_no_segments(spark):
    assert count_active_intervals(stored(spark, []), SPAN, ["group"]).collect() == []
