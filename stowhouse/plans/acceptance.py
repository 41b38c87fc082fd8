"""Acceptance tests for the partitioned employee table."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.functions.partition_keys import null_safe_equality_filter
from stowhouse.operators.headcounts import VALID_YEAR_FILTER
from stowhouse.operators.layout import split_count
from stowhouse.schemas import MONTH_KEYS
from stowhouse.session import create_local_df, run_concurrently
from stowhouse.warehouse import checks
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.maintenance import drop_partitions
from stowhouse.warehouse.partitions import list_partitions, read_partition
from stowhouse.warehouse.writers import append_to_partition

log = logging.getLogger(__name__)

# Minimum acceptance criteria for the employee table.
EMPLOYEE_CHECKS = (
    checks.is_stored_table(),
    checks.has_partition_keys(MONTH_KEYS),
    checks.has_partitions(35),
    checks.has_rows(100),
    checks.has_groups("year_groups", ["year"], 3, VALID_YEAR_FILTER),
    checks.has_groups("month_groups", MONTH_KEYS, 35, VALID_YEAR_FILTER),
    checks.supports_concurrent_reads(2),
)

# The partition and row (id, name, age, city) used to verify that a table is writable.
TEST_PARTITION = {"year": 2099, "month": 12}
TEST_ROW = (9901, "TestUser", 30, "TestCity")


class TableStatus(NamedTuple):
    """An employee table's size, pass/fail counts for its three size checks, and number of input splits."""

    partition_count: int
    table_rows: int
    checks_passed: int
    checks_failed: int
    split_count: int


def get_table_status(spark: SparkSession, table: str) -> TableStatus:
    """Collect size metrics for a table and check that it has enough partitions, rows and years."""
    size_checks = [
        check
        for check in EMPLOYEE_CHECKS
        if check.name in ("partitions", "rows", "year_groups")
    ]
    report_df = checks.run_checks(spark, table, size_checks)
    observed = {row.check_name: row.observed for row in report_df.collect()}
    num_splits = split_count(read_table(spark, table))
    return TableStatus(
        observed["partitions"],
        observed["rows"],
        *checks.count_check_results(report_df),
        num_splits
    )


def run_partition_round_trip(
    spark: SparkSession,
    table: str,
    partition: Mapping[str, object] = TEST_PARTITION,
    row: Sequence = TEST_ROW,
) -> DataFrame:
    """Insert ``row`` into a test partition, read it back and drop the partition, collecting metrics at each stage.

    Returns one row per ``stage``: ``before``, ``inserted`` and ``dropped``. Any existing data in the test
    partition is also dropped.
    """
    partition_predicate = null_safe_equality_filter(partition)

    def collect_metrics(stage: str) -> tuple:
        partition_stats_df = list_partitions(spark, table).agg(
            F.count("*"), F.count_if(partition_predicate) > 0
        )
        actions = [
            partition_stats_df.first,
            read_table(spark, table).count,
            read_partition(spark, table, partition).count,
        ]
        (partition_count, test_listed), table_rows, test_rows = run_concurrently(
            spark, actions
        )
        return stage, partition_count, table_rows, test_rows, test_listed

    stage_metrics = [collect_metrics("before")]
    data_schema = StructType(
        [
            field
            for field in read_table(spark, table).schema
            if field.name not in partition
        ]
    )
    append_to_partition(create_local_df(spark, [row], data_schema), table, partition)
    try:
        stage_metrics.append(collect_metrics("inserted"))
        log.info(
            "read back from the test partition: %s",
            read_partition(spark, table, partition).first(),
        )
    finally:
        drop_partitions(spark, table, partition_predicate)
    stage_metrics.append(collect_metrics("dropped"))
    report_schema = "stage string, partition_count bigint, table_rows bigint, test_rows bigint, test_listed boolean"
    return create_local_df(spark, stage_metrics, report_schema)
