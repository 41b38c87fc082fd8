"""Publish and incrementally refresh the salary summary table, partitioned by country."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import EmptySourceError
from stowhouse.functions.partition_keys import (
    Partition,
    normalize_partition_keys,
    partition_filter,
)
from stowhouse.operators.cleaning import clean_people
from stowhouse.operators.reconcile import require_same_rows
from stowhouse.operators.salaries import (
    GROUP_KEYS,
    merge_totals,
    compute_salary_stats,
    compute_salary_totals,
    compute_stats_from_totals,
    get_top_salary_groups,
)
from stowhouse.plans.stages import RetryPolicy
from stowhouse.schemas import COUNTRY_KEYS
from stowhouse.sources.parquet import read_parquet
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.warehouse.catalog import (
    create_database_for_table,
    create_table,
    read_table,
)
from stowhouse.warehouse.partitions import count_rows_by_partition
from stowhouse.warehouse.releases import release
from stowhouse.warehouse.rewrites import replace_table
from stowhouse.warehouse.writers import append_once, overwrite_partitions

log = logging.getLogger(__name__)

PREVIEW_GROUP_COUNT = 20


@dataclass(frozen=True)
class PublishReport:
    """Input and output details of a salary job run."""

    rows_read: int
    source_schema: StructType
    group_count: int
    first_groups: list[Row]

    def __str__(self) -> str:
        lines = [
            f"rows read: {self.rows_read}",
            self.source_schema.treeString().rstrip(),
        ]
        lines.append(
            f"groups: {self.group_count}; the first {len(self.first_groups)} by country and gender:"
        )
        return "\n".join(
            lines + [" | ".join(map(str, group)) for group in self.first_groups]
        )


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """Read a published summary with the grouping keys first. An empty country is read back as null."""
    stored_df = read_table(spark, table)
    return stored_df.select(
        *GROUP_KEYS, *(name for name in stored_df.columns if name not in GROUP_KEYS)
    )


def _write_summary(stats_df: DataFrame, table: str) -> None:
    create_database_for_table(stats_df.sparkSession, table)
    replace_table(stats_df, table, COUNTRY_KEYS, "snappy")


def publish_summary(people: DataFrame, table: str) -> PublishReport:
    """Overwrite ``table`` with the salary summary of ``people``.

    The small aggregate is materialized once and reused for the group count, the preview and the write.
    """
    with scratch_folder(people.sparkSession, "summary") as scratch:
        stats_df = materialize(compute_salary_stats(people), scratch)
        first_groups = stats_df.orderBy(*GROUP_KEYS).take(PREVIEW_GROUP_COUNT)
        report = PublishReport(
            people.count(), people.schema, stats_df.count(), first_groups
        )
        log.info("%s", report)
        _write_summary(stats_df, table)
    return report


def publish_from_path(spark: SparkSession, source: str, table: str) -> PublishReport:
    """Run the salary job (``publish_summary``) on the Parquet file or folder at ``source``."""
    return publish_summary(read_parquet(spark, source), table)


def read_non_empty_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet source, raising ``EmptySourceError`` if it is missing or has no rows."""
    try:
        df = read_parquet(spark, source)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise EmptySourceError(f"{source} is missing or has no files") from error
    if df.isEmpty():
        raise EmptySourceError(f"{source} has no rows")
    return df


def publish_checked(
    spark: SparkSession, source: str, table: str, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Validate the source, publish and verify its summary, and return the top ten groups by average salary.

    A failed stage is retried according to ``retry`` and fails the run once retries are exhausted. Every stage is
    idempotent, so the job is safe to rerun after an interruption.
    """
    people = retry.run("check the source", lambda: read_non_empty_source(spark, source))
    with scratch_folder(spark, "summary") as scratch:
        stats_df = retry.run(
            "summarise", lambda: materialize(compute_salary_stats(people), scratch)
        )
        retry.run("publish", lambda: _write_summary(stats_df, table))
        expected_df = normalize_partition_keys(stats_df, COUNTRY_KEYS)
        retry.run(
            "verify",
            lambda: require_same_rows(expected_df, read_summary(spark, table), table),
        )
    return get_top_salary_groups(read_summary(spark, table))


def release_summary(
    people: DataFrame, name: str, check: Callable[[DataFrame], object] | None = None
) -> int:
    """Publish the summary under a name with active readers and return its version; see ``releases.release``.

    The new version becomes visible only after the stored rows match the computed rows and pass ``check``.
    """
    create_database_for_table(people.sparkSession, name)
    with scratch_folder(people.sparkSession, "summary") as scratch:
        stats_df = materialize(compute_salary_stats(people), scratch)

        def verify(stored_df: DataFrame) -> None:
            require_same_rows(
                normalize_partition_keys(stats_df, COUNTRY_KEYS),
                stored_df.select(*stats_df.columns),
                name,
            )
            if check:
                check(stored_df)

        return release(stats_df, name, COUNTRY_KEYS, verify)


def refresh_summary(
    people: DataFrame, load_id: str, table: str, totals_table: str
) -> list[Partition]:
    """Incrementally refresh ``table`` with a new load and return the overwritten country partitions.

    Each load's partial aggregates are stored in ``totals_table``, so a refresh never rescans historical records
    and overwrites only the countries present in the load. Repeating a ``load_id`` does not double-count it.
    To bootstrap the summary, pass the existing records as the first load.
    """
    spark = people.sparkSession
    totals_df = compute_salary_totals(clean_people(people)).withColumn(
        "load_id", F.lit(load_id)
    )
    create_database_for_table(spark, table)
    create_table(spark, totals_table, totals_df.schema)
    create_table(
        spark, table, compute_stats_from_totals(totals_df).schema, COUNTRY_KEYS
    )
    append_once(totals_df, totals_table, load_id)

    all_totals_df = read_table(spark, totals_table)
    return republish_countries(
        all_totals_df, all_totals_df.filter(F.col("load_id") == load_id), table
    )


def publish_totals(totals_df: DataFrame, table: str) -> None:
    """Overwrite ``table`` with the summary computed from the per-load totals in ``totals_df``."""
    _write_summary(compute_stats_from_totals(merge_totals(totals_df)), table)


def republish_countries(
    totals_df: DataFrame, new_totals_df: DataFrame, table: str
) -> list[Partition]:
    """Recompute the country partitions present in ``new_totals_df`` from all loads' totals, and return them."""
    merged_df = merge_totals(totals_df).filter(
        partition_filter(
            COUNTRY_KEYS, count_rows_by_partition(new_totals_df, COUNTRY_KEYS)
        )
    )
    return overwrite_partitions(compute_stats_from_totals(merged_df), table)
