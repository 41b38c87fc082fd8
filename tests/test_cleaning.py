"""Tests for cleaning, casting and repairing person records."""

import random

from pyspark.sql import functions as F

from stowhouse.operators.cleaning import clean_people, get_incomplete_people
from stowhouse.operators.salaries import compute_salary_stats
from stowhouse.operators.shifts import SHIFTED_COLUMNS, repair_shifted_people
from stowhouse.queries.quality import repair_shifted_rows
from stowhouse.queries.workspace import read_dataset
from stowhouse.schemas import PEOPLE_STRING_SCHEMA
from tests.support import NAN, to_multiset, make_df, people


def test_rounds_salary_before_assigning_tier_and_drops_only_nulls(spark):
    df = people(
        spark,
        {"id": 1, "country": "A", "gender": "Female", "salary": 49999.994},
        {"id": 2, "country": "A", "gender": " straße", "salary": 49999.995},
        {"id": 3, "country": "", "gender": "", "salary": NAN},
        {"id": 4, "country": "A", "salary": -5.0},
        {"id": 5, "salary": 10.0},
        {"id": 6, "country": "A"},
    )
    assert to_multiset(
        clean_people(df).select("id", "gender", "salary", "salary_tier")
    ) == to_multiset(
        [
            (1, "FEMALE", 49999.99, "Low"),
            (2, " STRASSE", 50000.0, "Mid"),
            (3, "", NAN, "High"),
            (4, None, -5.0, "Low"),
        ]
    )
    assert to_multiset(get_incomplete_people(df).select("id", "reason")) == to_multiset(
        [(5, "no_country"), (6, "no_salary")]
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_people(read_dataset(spark, awkward_dir, "people"))
    assert to_multiset(clean_people(cleaned_df)) == to_multiset(cleaned_df)


def test_non_numeric_salary_is_dropped_instead_of_assigned_a_tier(spark):
    df = make_df(
        spark,
        PEOPLE_STRING_SCHEMA,
        [{"country": "A", "salary": text} for text in ("12.345", "n/a")],
    )
    assert to_multiset(clean_people(df).select("salary", "salary_tier")) == to_multiset(
        [(12.35, "Low")]
    )
    assert to_multiset(
        get_incomplete_people(df).select("salary", "reason")
    ) == to_multiset([("n/a", "no_salary")])


def test_salary_stats_match_known_values(spark):
    expected = [
        ("Afghanistan", "MALE", "Low", 2, 22099.86, 22099.86, 22099.86),
        ("Aland Islands", "MALE", "High", 2, 259912.24, 259912.24, 259912.24),
        ("Albania", "FEMALE", "High", 4, 164197.18, 181413.87, 146980.49),
        ("Albania", "FEMALE", "Mid", 2, 79168.38, 79168.38, 79168.38),
        ("Argentina", "FEMALE", "Mid", 4, 65890.79, 70884.64, 60896.93),
        ("Argentina", "MALE", "Mid", 4, 79896.45, 81685.1, 78107.8),
    ]
    records = [
        {"country": country, "gender": gender.title(), "salary": salary}
        for country, gender, _, count, _, max_salary, min_salary in expected
        for salary in [max_salary, min_salary] * (count // 2)
    ]
    assert to_multiset(compute_salary_stats(people(spark, *records))) == to_multiset(
        expected
    )


def shift_columns(record):
    values = [record[name] for name in SHIFTED_COLUMNS]
    return record | dict(zip(SHIFTED_COLUMNS, values[1:] + values[:1]))


def test_repairs_shifted_rows_and_leaves_valid_rows_unchanged(spark):
    # Synthetic records, some with deliberately shifted columns.
    rng = random.Random(3)
    valid_records = [
        {
            "id": str(i),
            "country": rng.choice(["Alder", "007", "São Birch", "N/A"]),
            "birthdate": rng.choice(
                ["1984-03-09", "3/9/1984", "09.03.1984", "", None, "unknown"]
            ),
            "salary": rng.choice(
                ["52000.5", "$1,200.50", " 7e4 ", "５２０００", "n/a", "NaN", "", None]
            ),
            "title": rng.choice(["Ledger Clerk", "", None]),
            "comments": rng.choice(["call later", "", None]),
        }
        for i in range(600)
    ]
    valid_records += [
        dict.fromkeys(valid_records[0]),
        valid_records[0]
        | {"id": "x", "birthdate": "", "salary": "", "comments": "Alder"},
    ]
    shifted_ids = set(range(0, 600, 5))
    input_records = [
        shift_columns(record) if i in shifted_ids else record
        for i, record in enumerate(valid_records)
    ]

    repaired_df = repair_shifted_people(
        make_df(spark, PEOPLE_STRING_SCHEMA, input_records)
    )
    assert to_multiset(repaired_df.drop("was_shifted")) == to_multiset(
        make_df(spark, PEOPLE_STRING_SCHEMA, valid_records)
    )
    assert {
        int(row.id) for row in repaired_df.filter("was_shifted").collect()
    } == shifted_ids
    assert (
        repair_shifted_people(repaired_df.drop("was_shifted"))
        .filter("was_shifted")
        .count()
        == 0
    )


def test_repair_leaves_no_country_in_comments_on_sample_data(spark, sample_dir):
    raw_df = read_dataset(spark, sample_dir, "people_text")
    countries_df = (
        read_dataset(spark, sample_dir, "people")
        .filter("country != ''")
        .select("country")
        .distinct()
    )
    has_country_in_comments = F.col("comments").isin(
        [row.country for row in countries_df.collect()]
    )
    repaired_df = repair_shifted_rows(spark, sample_dir)
    assert repaired_df.count() == raw_df.count()
    assert repaired_df.filter(has_country_in_comments).count() == 0
    assert (
        repaired_df.filter("was_shifted").count()
        == raw_df.filter(has_country_in_comments).count()
        > 0
    )


def test_repair_only_moves_values_within_their_row(spark, data_dir):
    def collect_sorted_values(df):
        return to_multiset(
            sorted(row[: len(PEOPLE_STRING_SCHEMA)], key=repr) for row in df.collect()
        )

    assert collect_sorted_values(
        repair_shifted_rows(spark, data_dir)
    ) == collect_sorted_values(read_dataset(spark, data_dir, "people_text"))
