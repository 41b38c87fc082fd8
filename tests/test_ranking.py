"""Tests for exact percentiles and outliers, against a full sort in Python."""

import random

import pytest

from stowhouse.operators import ranking
from stowhouse.session import create_local_df
from tests.support import to_multiset

PERCENTILES = (1, 25, 50, 75, 90, 100)


def make_sample_groups():
    rng = random.Random(4)
    return {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "narrow": [50000 + rng.random() * 1e-6 for _ in range(900)],
        "ties": [rng.choice([0.0, -0.0, 1.0, 2.0, 4.0]) for _ in range(200)],
        "extremes": [5e-324, -5e-324, 1.7976931348623157e308, -1.7976931348623157e308],
        "": [3.0],
        None: [1.0, 2.0],
    }


def test_percentiles_match_full_sort(spark):
    groups = make_sample_groups()
    df = create_local_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "k string, x double",
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[-(-percentile * len(values) // 100) - 1]
                for percentile in PERCENTILES
            ),
        )
        for key, values in groups.items()
    ]
    assert to_multiset(
        ranking.compute_exact_percentiles(df, ["k"], "x", PERCENTILES)
    ) == to_multiset(expected)


def test_top_n_distinct_pairs_match_full_sort(spark):
    rng = random.Random(9)
    groups = {
        "spread": [(rng.randrange(500), rng.random()) for _ in range(2000)],
        "tied": [
            (rng.choice([None, *range(300)]), rng.choice([1.0, 2.0]))
            for _ in range(2000)
        ],
        "one id": [(7, float(n)) for n in range(30)],
        "copies": [(1, 9.0)] * 500 + [(n, 1.0) for n in range(200)],
        None: [(1, 1.0)],
    }
    df = create_local_df(
        spark,
        [(k, *pair) for k, pairs in groups.items() for pair in pairs],
        "k string, id int, x double",
    )
    expected = [
        (key, *pair, rank)
        for key, pairs in groups.items()
        for rank, pair in enumerate(
            sorted(set(pairs), key=lambda p: (-p[1], p[0] is not None, p[0]))[:10],
            start=1,
        )
    ]
    assert to_multiset(
        ranking.get_top_n_distinct_per_group(df, ["k"], "x", "id", 10)
    ) == to_multiset(expected)


def test_salary_exactly_on_iqr_fence_is_not_an_outlier(spark):
    # q1 = 0.1 and q3 = 0.2, so the IQR fences are -0.2 and 0.5. Neither is exact in floating-point arithmetic.
    amounts = [-0.21, -0.2, 0.5, 0.51, 1e300] + [0.1] * 10 + [0.2] * 10
    rows = [("a", amount) for amount in amounts] + [("huge", 1.7e308)]
    outliers_df = ranking.find_iqr_outliers(
        create_local_df(spark, rows, "k string, x double"), ["k"], "x"
    )
    assert to_multiset(outliers_df) == to_multiset(
        ("a", amount, 0.1, 0.2) for amount in (-0.21, 0.51, 1e300)
    )
