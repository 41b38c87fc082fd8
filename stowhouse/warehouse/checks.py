"""Acceptance checks for a stored table. Failures are recorded in a report rather than raised."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stowhouse.session import create_isolated_session, create_local_df, run_concurrently
from stowhouse.warehouse.catalog import describe_table, read_table
from stowhouse.warehouse.partitions import list_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableCheck:
    """A check that passes when ``observe(spark, table)`` is at least ``expected``."""

    name: str
    expected: int
    observe: Callable[[SparkSession, str], int]


def is_stored_table() -> TableCheck:
    """Check that the name refers to a physical table rather than a view."""
    return TableCheck(
        "is_table",
        1,
        lambda spark, table: int(describe_table(spark, table).kind != "VIEW"),
    )


def has_partition_keys(keys: Sequence[str]) -> TableCheck:
    """Check that each of ``keys`` is a partition column."""
    return TableCheck(
        "partition_keys",
        len(keys),
        lambda spark, table: len(
            set(keys) & set(describe_table(spark, table).partition_by)
        ),
    )


def has_partitions(minimum: int) -> TableCheck:
    """Check that the catalog lists at least ``minimum`` partitions."""
    return TableCheck(
        "partitions",
        minimum,
        lambda spark, table: list_partitions(spark, table).count(),
    )


def has_rows(minimum: int) -> TableCheck:
    """Check that the table has at least ``minimum`` rows."""
    return TableCheck(
        "rows", minimum, lambda spark, table: read_table(spark, table).count()
    )


def has_groups(
    name: str, keys: Sequence[str], minimum: int, condition: str = "true"
) -> TableCheck:
    """Check that rows matching a SQL ``condition`` have at least ``minimum`` distinct keys, counting null as a value."""
    return TableCheck(
        name,
        minimum,
        lambda spark, table: read_table(spark, table)
        .filter(condition)
        .select(*keys)
        .distinct()
        .count(),
    )


def supports_concurrent_reads(num_clients: int) -> TableCheck:
    """Check that isolated sessions reading the table concurrently all get a nonzero row count."""

    def count_successful_reads(spark: SparkSession, table: str) -> int:
        start_barrier = threading.Barrier(num_clients)

        def count_rows(session: SparkSession) -> int:
            start_barrier.wait()
            return _evaluate_check(has_rows(1), session, table)

        readers = [
            partial(count_rows, create_isolated_session(spark))
            for _ in range(num_clients)
        ]
        return sum(row_count > 0 for row_count in run_concurrently(spark, readers))

    return TableCheck("concurrent_clients", num_clients, count_successful_reads)


def _evaluate_check(check: TableCheck, spark: SparkSession, table: str) -> int:
    try:
        return check.observe(spark, table)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("check %s could not observe %s: %.300s", check.name, table, error)
        return 0


def run_checks(
    spark: SparkSession, table: str, checks: Sequence[TableCheck]
) -> DataFrame:
    """Run every check and return ``check_name``, ``observed``, ``expected`` and ``passed``.

    A check that cannot be evaluated, such as listing the partitions of an unpartitioned table, observes 0.
    """
    observations = run_concurrently(
        spark, [partial(_evaluate_check, check, spark, table) for check in checks]
    )
    rows = [
        (check.name, observed, check.expected, observed >= check.expected)
        for check, observed in zip(checks, observations)
    ]
    report_df = create_local_df(
        spark,
        rows,
        "check_name string, observed bigint, expected bigint, passed boolean",
    )
    log.info(
        "checks on %s: %d passed, %d failed", table, *count_check_results(report_df)
    )
    return report_df


def count_check_results(report_df: DataFrame) -> tuple[int, int]:
    """Return the number of passed and failed checks in a report."""
    outcomes = [row.passed for row in report_df.collect()]
    return outcomes.count(True), outcomes.count(False)
