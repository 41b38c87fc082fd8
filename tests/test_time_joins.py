"""Test as-of, range and overlap joins and sessionization against brute-force reference implementations."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stowhouse.functions.times import from_epoch_micros, to_epoch_micros
from stowhouse.operators import timelines
from stowhouse.operators.as_of import as_of_join, build_validity_periods
from stowhouse.operators.intervals import Interval, overlap_join, range_join
from stowhouse.operators.payroll import payroll_by_period
from stowhouse.operators.sessions import compute_session_anchors, with_sessions
from stowhouse.schemas import LANDED_PEOPLE_SCHEMA
from stowhouse.session import create_local_df, session_settings
from tests.support import INF, NAN, to_multiset, make_df, get_physical_plan


def make_events(seed, n_rows):
    """Generate skewed (id, key, time) rows: most have key 0, and about half share one timestamp."""
    rng = random.Random(seed)
    keys = [0] * 12 + [None, 1, 2, 3, seed + 4]
    times = [50] * 100 + [None] * 5 + list(range(100))
    return [(n, rng.choice(keys), rng.choice(times)) for n in range(n_rows)]


@pytest.mark.parametrize(
    ("direction", "strict", "tolerance", "slices"),
    [
        ("backward", False, None, 40),
        ("backward", True, 3, 40),
        ("forward", False, 3, 7),
        ("forward", True, None, 40),
    ],
)
def test_as_of_join_matches_brute_force(spark, direction, strict, tolerance, slices):
    left_rows = make_events(0, 600)
    right_rows = make_events(1, 150)
    sign = 1 if direction == "backward" else -1

    def find_expected_match(key, time):
        key_matches = [
            (at, n)
            for n, right_key, at in right_rows
            if None not in (key, time, at) and right_key == key
        ]
        candidates = [
            (at, n)
            for at, n in key_matches
            if strict <= sign * (time - at) <= (tolerance or INF)
        ]
        return (max if sign > 0 else min)(candidates, default=(None, None))[::-1]

    dfs = create_local_df(
        spark, left_rows, "probe int, key int, time int"
    ), create_local_df(spark, right_rows, "n int, key long, at long")
    options = {
        "direction": direction,
        "strict": strict,
        "tolerance": tolerance,
        "then_by": ["n"],
        "slices": slices,
    }
    joined_df = as_of_join(
        dfs[0].repartition(5), dfs[1], ["key"], "time", "at", **options
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *find_expected_match(*row[1:])) for row in left_rows
    )


@pytest.mark.parametrize(("strict", "tolerance"), [(False, None), (True, 2)])
def test_nearest_as_of_join_matches_brute_force(spark, strict, tolerance):
    left_rows = make_events(2, 600)
    right_rows = make_events(3, 90)

    def find_expected_match(key, time):
        key_matches = [
            (n, at)
            for n, right_key, at in right_rows
            if None not in (key, time, at) and right_key == key
        ]
        candidates = [
            (n, at)
            for n, at in key_matches
            if strict <= abs(time - at) <= (tolerance or INF)
        ]
        ranked = [
            (abs(time - at), at > time, n if at > time else -n, n, at)
            for n, at in candidates
        ]
        return min(ranked, default=(None, None))[-2:]

    dfs = create_local_df(
        spark, left_rows, "`a.b` int, key int, time int"
    ), create_local_df(spark, right_rows, "n int, key long, at long")
    options = {
        "direction": "nearest",
        "strict": strict,
        "tolerance": tolerance,
        "then_by": ["n"],
        "slices": 30,
    }
    joined_df = as_of_join(
        dfs[0].repartition(5), dfs[1], ["key"], "time", "at", **options
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *find_expected_match(*row[1:])) for row in left_rows
    )


def test_slicing_balances_skewed_keys_skewed_timestamps_and_null_keys(spark):
    df = spark.range(120_000, numPartitions=40).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE -1 END AS k",
        "IF(id % 4 = 2, 777, id * id) AS t",
    )
    time_cols = (F.col("t"), F.col("t"))
    aggregations = {"n": (F.lit(1), F.sum)}
    sliced_df = timelines._union_and_slice(
        df, df, ["k"], time_cols, aggregations, True, False, 64, None
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 3 * 240_000 / 64
    )
    actual_df = timelines.accumulate(df, df, ["k"], time_cols, aggregations, slices=64)
    expected_df = df.selectExpr(
        "*", "IF(k IS NULL, NULL, count(*) OVER (PARTITION BY k ORDER BY t))"
    )
    assert actual_df.exceptAll(expected_df).isEmpty() and actual_df.count() == 120_000


def test_as_of_join_handles_no_keys_dotted_names_maps_and_empty_input(spark):
    noon = datetime(2025, 3, 1, 12)
    left_df = create_local_df(
        spark, [(noon,), (noon,), (noon + timedelta(days=2),)], "`a.b` timestamp_ntz"
    )
    right_df = create_local_df(
        spark,
        [(noon - timedelta(hours=1), {"x": 1})],
        "`a.b` timestamp_ntz, rates map<string, int>",
    )
    options = {"prefix": "last_", "tolerance": timedelta(hours=1)}
    joined_rows = as_of_join(left_df, right_df, [], "a.b", "a.b", **options).collect()
    assert [row.last_rates for row in sorted(joined_rows, key=lambda row: row[0])] == [
        {"x": 1},
        {"x": 1},
        None,
    ]
    assert (
        as_of_join(left_df, right_df.limit(0), [], "a.b", "a.b", **options)
        .filter("last_rates IS NULL")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(left_df, right_df, [], "a.b", "a.b")


def test_validity_periods_keep_last_row_per_key_and_timestamp(spark):
    df = create_local_df(
        spark,
        [(1, 5, 1), (1, 5, 2), (1, 9, 1), (2, 7, 1), (None, 1, 1), (1, None, 1)],
        "k int, t int, n int",
    )
    assert to_multiset(build_validity_periods(df, ["k"], "t", ["n"])) == to_multiset(
        [(1, 5, 2, 9), (1, 9, 1, None), (2, 7, 1, None)]
    )


def make_intervals(seed, n_rows, convert_bound=lambda n: n):
    """Generate (id, key, start, end) rows with short, long, empty, reversed and unbounded intervals."""
    rng = random.Random(seed)
    starts = [rng.randrange(-300, 300) * rng.choice([1, 100]) for _ in range(n_rows)]
    intervals = [
        (start, start + rng.choice([-1, 0, 1, 2, 10, 100, 5000, 90_000]))
        for start in starts
    ]
    bounds = [
        [None if rng.random() < 0.08 else convert_bound(bound) for bound in interval]
        for interval in intervals
    ]
    return [
        (n, rng.choice([None, 1, 1, 1, 2]), *interval)
        for n, interval in enumerate(bounds)
    ]


def is_nonempty_interval(start, end):
    return start is None or end is None or start < end


@pytest.mark.parametrize(
    ("kind", "spell", "keys"),
    [
        ("long", lambda n: n * 2**46, ["k"]),
        ("double", lambda n: INF if n > 100_000 else n / 7, ["k"]),
        ("date", lambda n: date(1970, 1, 1) + timedelta(days=n), ["k"]),
        (
            "timestamp_ntz",
            lambda n: datetime(1970, 1, 1) + timedelta(microseconds=n),
            [],
        ),
    ],
)
def test_overlap_join_matches_brute_force_without_nested_loop_plan(
    spark, kind, spell, keys
):
    left_rows = make_intervals(0, 200, spell)
    right_rows = make_intervals(1, 150, spell)
    left_df = create_local_df(spark, left_rows, f"a int, k int, s {kind}, e {kind}")
    right_df = create_local_df(
        spark,
        right_rows,
        f"b int, {'k' if keys else 'other'} int, `from` {kind}, `to.` {kind}",
    )
    joined_df = overlap_join(
        left_df, Interval("s", "e"), right_df, Interval("from", "to."), keys
    )
    expected = [
        (a, b)
        for a, left_key, *left_bounds in left_rows
        for b, right_key, *right_bounds in right_rows
        if (not keys or left_key and left_key == right_key)
        and all(
            is_nonempty_interval(x[0], y[1])
            for x in (left_bounds, right_bounds)
            for y in (left_bounds, right_bounds)
        )
    ]
    assert (
        to_multiset(joined_df.select("a", "b")) == to_multiset(expected)
        and len(expected) > 500
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(joined_df))


def test_range_join_matches_brute_force(spark):
    points = [row[:3] for row in make_intervals(2, 300)] + [
        (-1, 1, -(2**63)),
        (-2, 1, 2**63 - 1),
    ]
    intervals = make_intervals(3, 100)
    dfs = create_local_df(spark, points, "a int, k int, at long"), create_local_df(
        spark, intervals, "b int, k int, s int, e long"
    )
    expected = [
        (a, b)
        for a, left_key, at in points
        for b, right_key, start, end in intervals
        if None not in (left_key, at)
        and left_key == right_key
        and is_nonempty_interval(start, at + 1)
        and is_nonempty_interval(at, end)
    ]
    assert to_multiset(
        range_join(dfs[0], "at", dfs[1], Interval("s", "e"), ["k"]).select("a", "b")
    ) == to_multiset(expected)
    assert range_join(
        dfs[0].limit(0), "at", dfs[1], Interval("s", "e"), ["k"]
    ).isEmpty()
    with pytest.raises(TypeError, match="different kinds"):
        range_join(
            dfs[0].withColumn("at", F.current_date()),
            "at",
            dfs[1],
            Interval("s", "e"),
            ["k"],
        )


def test_overlap_join_scales_to_large_inputs_with_unbounded_intervals(spark):
    left_df = spark.range(300_000).selectExpr(
        "id * 1000 AS s", "IF(id = 0, NULL, id * 1000 + 1000) AS e"
    )
    right_df = spark.range(300_000).selectExpr(
        "id * 1000 + 500 AS a", "id * 1000 + 1500 AS b"
    )
    assert (
        overlap_join(left_df, Interval("s", "e"), right_df, Interval("a", "b")).count()
        == 300_000 + 2 * 299_999
    )


def test_payroll_is_time_weighted_and_invalid_rows_close_previous_validity_period(
    spark,
):
    def make_salary_row(person_id, day, salary, row_no=1):
        return {
            "id": person_id,
            "file_name": "f",
            "row_no": row_no,
            "file_time": datetime(2025, 3, day),
            "country": "A",
            "salary": salary,
        }

    rows = [
        make_salary_row(1, 3, 10.0),
        make_salary_row(1, 5, 99.0),
        make_salary_row(1, 5, 40.0, 2),
        make_salary_row(2, 4, 70.0),
        make_salary_row(2, 5, NAN),
    ]
    (weekly_row,) = payroll_by_period(
        make_df(spark, LANDED_PEOPLE_SCHEMA, rows), ["week"]
    ).collect()
    assert tuple(weekly_row) == (
        "week",
        date(2025, 3, 3),
        "A",
        2,
        8.0,
        (2 * 10 + 5 * 40 + 70) / 8,
    )


def test_epoch_micros_round_trip_ignores_session_time_zone(spark):
    times = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime.max,
    ]
    df = create_local_df(spark, ([time] for time in times), "t timestamp_ntz")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = df.select(
            to_epoch_micros("t"), from_epoch_micros(to_epoch_micros("t")) == F.col("t")
        ).collect()
    assert to_multiset(actual) == to_multiset(
        ((time - datetime(1970, 1, 1)) // timedelta(microseconds=1), True)
        for time in times
    )


def test_sessionization_matches_brute_force(spark):
    rng, gap = random.Random(0), timedelta(minutes=3)
    offsets = (
        timedelta(minutes=rng.randrange(-200, 200), microseconds=rng.randrange(2))
        for _ in range(500)
    )
    rows = [
        (rng.choice([None, "a", "a", "b"]), datetime(1970, 1, 1) + offset)
        for offset in offsets
    ]

    def find_expected_session(key, time):
        times = sorted(at for row_key, at in rows if row_key == key)
        boundaries = [
            (prev_time, next_time)
            for prev_time, next_time in pairwise(times)
            if next_time - prev_time > gap
        ]
        starts = [times[0], *(next_time for _, next_time in boundaries)]
        ends = [*(prev_time for prev_time, _ in boundaries), times[-1]]
        return next(interval for interval in zip(starts, ends) if time <= interval[1])

    actual_df = with_sessions(
        create_local_df(spark, [*rows, ("a", None)], "k string, t timestamp_ntz"),
        ["k"],
        "t",
        gap,
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            *((*row, *find_expected_session(*row)) for row in rows),
            ("a", None, None, None),
        ]
    )


def test_hot_key_produces_two_session_anchors_per_time_bucket(spark):
    df = spark.range(100_000).select(from_epoch_micros(F.col("id") * 1000).alias("t"))
    assert tuple(
        compute_session_anchors(df, [], "t", timedelta(seconds=10))
        .agg(F.count("*"), F.sum("row_count"))
        .first()
    ) == (20, 100_000)
