"""Tests that sketches and models stay within their documented error bounds."""

import bisect
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stowhouse.operators import salary_model
from stowhouse.operators.sketches import (
    build_distinct_sketches,
    estimate_fanout,
    find_heavy_hitters,
    roll_up_sketches,
)
from stowhouse.queries import quality, salary, staff
from stowhouse.queries.workspace import read_dataset
from tests.support import INF, NAN, to_multiset, people


def collect_dataset(spark, data_dir, name="people"):
    return read_dataset(spark, data_dir, name).collect()


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_salary_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    salaries_by_title = defaultdict(list)
    for row in collect_dataset(spark, data_dir):
        if row.salary is not None and math.isfinite(row.salary):
            bisect.insort(salaries_by_title[row.title], row.salary)
    estimates = salary.approx_salary_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (t, p) for t in salaries_by_title for p in (10, 25, 50, 75, 90, 99)
    )
    for title, pct, count, estimate in estimates:
        values = salaries_by_title[title]
        ranks = range(
            bisect.bisect_left(values, estimate) + 1,
            bisect.bisect_right(values, estimate) + 1,
        )
        assert count == len(values)
        assert min(abs(rank - pct * count / 100) for rank in ranks) <= count / 100 + 1


def test_distinct_employee_estimates_at_every_rollup_level(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in collect_dataset(spark, data_dir, "employees"):
        if row.id is not None:
            for key in ((2, row.year, row.month), (1, row.year, None), (0, None, None)):
                ids_by_group[key].append(row.id)
    estimates = staff.approx_distinct_employees(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in estimates) == to_multiset(
        (*key, len(ids)) for key, ids in ids_by_group.items()
    )
    assert all(
        is_count_within_tolerance(
            row.employee_estimate, len(set(ids_by_group[row[:3]]))
        )
        for row in estimates
    )


def test_key_cardinality_counts_null_and_empty_as_one_value(spark, data_dir):
    rows = collect_dataset(spark, data_dir)
    estimates = quality.approx_key_cardinality(spark, data_dir).collect()
    assert len(estimates) == 10
    for column, estimate, over_limit in estimates:
        assert is_count_within_tolerance(
            estimate, len({row[column] or None for row in rows})
        )
        assert over_limit == (estimate > 2000)


def assert_heavy_hitters(reported, exact_counts, total):
    estimates = {(column, value): estimate for column, value, estimate in reported}
    assert len(estimates) == len(reported)
    assert {key for key, count in exact_counts.items() if count >= total / 100} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total / 200
        assert abs(estimate - exact_counts[key]) <= total / 200


def test_heavy_key_estimates_are_within_error_bounds(spark, data_dir):
    rows = collect_dataset(spark, data_dir)
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in ("country", "title", "email", "cc")
    )
    assert_heavy_hitters(
        quality.approx_heavy_keys(spark, data_dir).collect(), exact_counts, len(rows)
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "id",
        "id % 3 AS k",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 66 = 1 THEN NULL ELSE string(id) END AS v",
    )
    exact_counts = Counter(("v", row.v) for row in df.select("v").collect())
    assert_heavy_hitters(find_heavy_hitters(df, ["v"]).collect(), exact_counts, 400_000)
    assert is_count_within_tolerance(
        estimate_fanout(df, ["v"]).first().partition_estimate, len(exact_counts)
    )

    sketches_df = build_distinct_sketches(df, ["k"], "id")
    grand_total = (
        roll_up_sketches(sketches_df.union(sketches_df), ["k"])
        .filter("group_level = 0")
        .first()
    )
    assert grand_total.record_count == 800_000
    assert is_count_within_tolerance(grand_total.estimate, 400_000)


def has_valid_salary(row):
    return row.salary is not None and 0 < row.salary < INF


def held_out(row):
    return has_valid_salary(row) and row.id is not None and row.id % 5 == 0


def test_imputed_salaries_beat_median_baseline_on_held_out_records(spark, sample_dir):
    median = statistics.median(
        row.salary
        for row in collect_dataset(spark, sample_dir)
        if has_valid_salary(row) and not held_out(row)
    )
    imputed = salary_model.impute_salaries(read_dataset(spark, sample_dir, "people"))
    holdout_rows = imputed.rows.filter("salary IS NOT NULL").collect()
    error = statistics.fmean(
        abs(math.log(row.salary / row.predicted_salary)) for row in holdout_rows
    )
    baseline_error = statistics.fmean(
        abs(math.log(row.salary / median)) for row in holdout_rows
    )
    assert error <= 0.6 * baseline_error
    assert (imputed.held_out, imputed.score) == (
        len(holdout_rows),
        pytest.approx(error),
    )
    assert imputed.baseline == pytest.approx(baseline_error, rel=0.01)


def test_predicted_tiers_beat_majority_class_baseline_on_held_out_records(
    spark, sample_dir
):
    predicted = salary_model.predict_tiers(read_dataset(spark, sample_dir, "people"))
    holdout_rows = predicted.rows.filter("actual_tier IS NOT NULL").collect()
    accuracy = statistics.fmean(
        row.actual_tier == row.predicted_tier for row in holdout_rows
    )
    baseline_accuracy = max(
        Counter(row.actual_tier for row in holdout_rows).values()
    ) / len(holdout_rows)
    assert accuracy >= baseline_accuracy + 0.2
    assert (predicted.score, predicted.baseline) == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_every_held_out_or_null_salary_record_gets_a_prediction(spark, data_dir):
    expected_rows = [
        row
        for row in collect_dataset(spark, data_dir)
        if row.salary is None or held_out(row)
    ]
    imputed = salary.impute_missing_salaries(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in imputed) == to_multiset(
        (row.id, row.country, row.title, row.salary) for row in expected_rows
    )
    assert all(0 < row.predicted_salary < INF for row in imputed)
    tiers = salary.predict_salary_tier(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in tiers) == to_multiset(
        (row.id, row.country) for row in expected_rows
    )
    assert {row.predicted_tier for row in tiers} <= {"Low", "Mid", "High"}


def test_held_out_records_do_not_leak_into_training(spark, awkward_dir):
    people_df = read_dataset(spark, awkward_dir, "people")
    modified_df = people_df.withColumn(
        "salary", F.expr(f"IF({salary_model.HOLDOUT_FILTER}, 7D, salary)")
    )
    before, after = (
        sorted(
            row.predicted_salary
            for row in salary_model.impute_salaries(df).rows.collect()
        )
        for df in (people_df, modified_df)
    )
    assert after == before


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([NAN, 0.0, -1.0], None),
        ([1234.0], 1234.0),
        ([1.7e308] * 3, 1.7e308),
        ([5e-324], 5e-324),
    ],
)
def test_prediction_with_little_or_no_training_data(spark, training, expected):
    df = people(
        spark,
        *({"id": 1, "salary": value} for value in training),
        {"id": 2, "country": "unseen"},
    )
    assert [
        row.predicted_salary for row in salary_model.impute_salaries(df).rows.collect()
    ] == [expected]
