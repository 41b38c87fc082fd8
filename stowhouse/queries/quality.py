"""Data quality queries: previews, profiling, audits and reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stowhouse.errors import DataValidationError, TooManyPartitionsError
from stowhouse.operators import reconcile
from stowhouse.operators.cleaning import clean_people
from stowhouse.operators.layout import cluster_by_keys, report_key_distribution
from stowhouse.operators.lines import get_rejected_lines
from stowhouse.operators.linking import link_records
from stowhouse.operators.profiling import (
    compute_partition_fanout,
    profile_columns,
    find_spelling_variants,
    compute_value_drift,
)
from stowhouse.operators.shifts import repair_shifted_people
from stowhouse.operators.sketches import estimate_fanout, find_heavy_hitters
from stowhouse.operators.versions import find_conflicting_versions
from stowhouse.queries.workspace import Workspace, read_dataset
from stowhouse.schemas import COUNTRY_KEYS, MONTH_KEYS, PEOPLE_SCHEMA, get_column_types
from stowhouse.session import create_local_df
from stowhouse.warehouse.writers import save_table

log = logging.getLogger(__name__)

CANDIDATE_KEYS = (
    ("country",),
    ("country", "gender"),
    ("title",),
    ("birthdate",),
    ("comments",),
)


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "people")


def preview_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, email and country of ten arbitrary people without a full scan."""
    return _read_people(spark, data_dir).select("id", "email", "country").limit(10)


def profile_people_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty string and distinct counts and the maximum length of each people column."""
    return profile_columns(_read_people(spark, data_dir))


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the case and whitespace variants that split a country across partitions and summary groups."""
    return find_spelling_variants(_read_people(spark, data_dir), "country")


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in summary keys and titles between landing and stored rows before a load."""
    stored_df, landing_df = (
        clean_people(read_dataset(spark, data_dir, name))
        for name in ("people", "people_landing")
    )
    return compute_value_drift(
        stored_df, landing_df, ("country", "gender", "salary_tier", "title")
    )


def partition_fanout_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the people table's partition count for each candidate key, and whether it is within the limit.

    Also attempts a write partitioned by the first key over the limit, to verify that it is rejected.
    """
    people_df = _read_people(spark, data_dir)
    fanout_df = compute_partition_fanout(people_df, CANDIDATE_KEYS)
    fanout_rows = sorted(fanout_df.collect())
    disallowed_keys = [
        row.partition_key.split(",") for row in fanout_rows if not row.allowed
    ]
    if disallowed_keys:
        try:
            save_table(
                people_df,
                Workspace(spark, data_dir).table("people"),
                disallowed_keys[0],
            )
        except TooManyPartitionsError as exc:
            log.info("refused before any file was written: %s", exc)
        else:
            raise DataValidationError(
                f"a write partitioned by {disallowed_keys[0]} was not refused"
            )
    return create_local_df(spark, fanout_rows, fanout_df.schema)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many partitions each string column of the people table would produce as a partition key."""
    string_columns = [
        name
        for name, dtype in get_column_types(PEOPLE_SCHEMA).items()
        if dtype == "string"
    ]
    return estimate_fanout(_read_people(spark, data_dir), string_columns)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries, titles, emails and cards with about 1% of the rows or more, which would cause skew."""
    return find_heavy_hitters(
        _read_people(spark, data_dir), ("country", "title", "email", "cc")
    )


def cluster_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colocate each country's rows in one Spark partition, and report how balanced the partitions are."""
    return report_key_distribution(
        cluster_by_keys(_read_people(spark, data_dir), COUNTRY_KEYS).rows, COUNTRY_KEYS
    )


def conflicting_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids with conflicting versions, and the columns in which those versions differ."""
    return find_conflicting_versions(_read_people(spark, data_dir), "id")


def link_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id to a person by linking records that share an email or credit card."""
    return link_records(_read_people(spark, data_dir))


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted columns in string-typed person rows; ``was_shifted`` flags the repaired rows."""
    return repair_shifted_people(read_dataset(spark, data_dir, "people_text"))


def repeated_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landing file to the earliest file with the same content, to detect duplicates before loading."""
    return reconcile.find_duplicate_files(
        read_dataset(spark, data_dir, "people_landing"), PEOPLE_SCHEMA.names
    )


def employee_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw employee lines that a load would reject, each with the first validation rule it fails."""
    return get_rejected_lines(read_dataset(spark, data_dir, "employees_raw"))


def _read_employees_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "employees"), read_dataset(
        spark, data_dir, "employees_replica"
    )


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and content between the employee replica and its source for each month."""
    return reconcile.reconcile_groups(
        *_read_employees_and_replica(spark, data_dir), MONTH_KEYS
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that are missing, extra or duplicated in the employee replica."""
    return reconcile.reconcile_rows(
        *_read_employees_and_replica(spark, data_dir), MONTH_KEYS
    )
