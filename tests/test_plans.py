"""Tests that physical plans have the properties the queries need at scale."""

import re

import pytest

from stowhouse.functions.partition_keys import partition_filter
from stowhouse.operators.ranking import find_iqr_outliers
from stowhouse.operators.salaries import compute_salary_stats, get_top_salary_groups
from stowhouse.queries import quality, salary, staff, tables
from stowhouse.queries.workspace import read_dataset
from stowhouse.schemas import MONTH_KEYS
from stowhouse.session import session_settings
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.writers import save_table
from tests.support import to_multiset, employees, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_salary_stats_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_dir
):
    plan = get_physical_plan(
        compute_salary_stats(read_dataset(spark, sample_dir, "people"))
    )
    assert "ReadSchema: struct<gender:string,country:string,salary:double>" in plan
    assert "PushedFilters: [IsNotNull(country), IsNotNull(salary)]" in plan
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2


def test_top_salary_groups_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(
        get_top_salary_groups(
            compute_salary_stats(read_dataset(spark, sample_dir, "people"))
        )
    )
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "rangepartitioning" not in plan


def test_top_earners_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(salary.top_earners_per_country(spark, sample_dir)),
    )


def test_lookup_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(tables.partition_lookup(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2024.*month#\d+ = 9", plan)


def test_partition_list_filter_prunes_partitions(spark, db):
    save_table(
        employees(spark, (1, 2024, 1), (2, 2024, None), (3, 2025, 1)),
        f"{db}.t",
        MONTH_KEYS,
    )
    df = read_table(spark, f"{db}.t").filter(
        partition_filter(MONTH_KEYS, [("2024", None)])
    )
    assert len(df.inputFiles()) == 1
    assert to_multiset(df.select("id")) == to_multiset([(2,)])


@pytest.mark.parametrize(
    "query",
    [salary.clean_people, quality.employee_line_rejects, quality.preview_people],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_each_line_is_split_only_once(spark, sample_dir):
    assert (
        get_physical_plan(quality.employee_line_rejects(spark, sample_dir)).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        salary.salary_stats_rollup,
        salary.salary_row_audit,
        salary.salary_histogram,
        salary.gender_pay_gap,
        staff.headcount_trend,
        staff.missing_months,
        staff.city_age_summary,
        quality.profile_people_columns,
        quality.approx_key_cardinality,
        quality.approx_heavy_keys,
    ],
)
def test_reports_scan_once_without_python_udfs_or_joins(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


@pytest.mark.parametrize(
    "query",
    [
        salary.salary_outliers,
        salary.top_earners_per_country,
        quality.conflicting_person_ids,
        quality.reconcile_rows,
        quality.repeated_file_audit,
    ],
)
def test_joins_work_with_broadcast_disabled(spark, awkward_dir, query):
    expected = to_multiset(query(spark, awkward_dir))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = query(spark, awkward_dir)
        assert not re.search("Broadcast|Cartesian", get_physical_plan(result))
        assert to_multiset(result) == expected


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, tmp_path
):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS k", "id / 100 AS x"
    )
    skewed_df.write.parquet(str(tmp_path / "rows"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, skew_join_conf):
        outliers_df = find_iqr_outliers(
            spark.read.parquet(str(tmp_path / "rows")), ["k"], "x"
        )
        outliers_df.collect()
        assert "skew=true" in get_physical_plan(outliers_df)
