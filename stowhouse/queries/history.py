"""Change history and point-in-time queries over the landing data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowhouse.operators import audits, payroll
from stowhouse.operators.dates import count_date_order_votes, parse_dates
from stowhouse.operators.versions import build_version_history
from stowhouse.plans.previews import classify_staged
from stowhouse.queries.workspace import Workspace, read_dataset
from stowhouse.session import run_concurrently
from stowhouse.sources.storage import materialize
from stowhouse.warehouse.colocation import choose_bucket_spec
from stowhouse.warehouse.writers import save_table


def lookup_person_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each landing row to the salary and title of the version valid immediately before it."""
    landing_df = read_dataset(spark, data_dir, "people_landing")
    history_df = materialize(
        build_version_history(landing_df, "id").select(
            "id", "version_no", "valid_from", "salary", "title"
        )
    )
    records_df = landing_df.select(
        "file_name", "row_no", "file_time", "id", "salary", "title"
    )
    return payroll.with_prior_version(records_df, history_df, ["salary", "title"]).drop(
        "file_time"
    )


def fill_landed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing row's salary, imputing nulls from the same person's nearest row within 30 days."""
    landing_df = read_dataset(spark, data_dir, "people_landing").select(
        "file_name", "row_no", "file_time", "id", "salary"
    )
    return payroll.fill_salaries(landing_df).drop("file_time")


def payroll_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and time-weighted average salary per country for each week and month."""
    return payroll.payroll_by_period(read_dataset(spark, data_dir, "people_landing"))


def closing_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and total salary per country at the end of each week and month."""
    return payroll.closing_payroll(read_dataset(spark, data_dir, "people_landing"))


def payroll_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals that each person spent on a country's payroll."""
    return payroll.compute_payroll_tenures(
        read_dataset(spark, data_dir, "people_landing")
    )


def payroll_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's payroll headcount over time, with one row per change."""
    return payroll.compute_payroll_headcounts(
        read_dataset(spark, data_dir, "people_landing")
    )


def payroll_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals when a known person was on no payroll because they had no country or valid salary."""
    return payroll.find_payroll_gaps(read_dataset(spark, data_dir, "people_landing"))


def shared_card_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval a person held a card, with the count of other people's overlapping intervals for that card."""
    return audits.find_shared_value_intervals(
        read_dataset(spark, data_dir, "people_landing"), "cc"
    )


def recent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landing row, count the same person's rows in the preceding week, in total and with a null salary."""
    return audits.count_recent_revisions(
        read_dataset(spark, data_dir, "people_landing")
    ).drop("file_time")


def classify_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing row as new, resent or revised, using a bucketed join to avoid a shuffle."""
    workspace = Workspace(spark, data_dir)
    dataset_names = ("people_landing", "people")
    bucketing = choose_bucket_spec(workspace.dataset("people"), "id")
    write_tasks = [
        partial(
            save_table,
            workspace.dataset(name),
            workspace.table(name),
            bucketing=bucketing,
        )
        for name in dataset_names
    ]
    run_concurrently(spark, write_tasks)
    return classify_staged(
        spark, *map(workspace.table, dataset_names), ["file_name", "row_no", "id"]
    )


def parse_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landing birthdate using the day/month order inferred for its file, and add a parse status."""
    landing_df = read_dataset(spark, data_dir, "people_landing").select(
        "file_name", "row_no", "birthdate"
    )
    return parse_dates(landing_df, "birthdate", ["file_name"], date="birth_date")


def birthdate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unambiguously day-first and month-first birthdates per landing file and separator."""
    return count_date_order_votes(
        read_dataset(spark, data_dir, "people_landing"), "birthdate", ["file_name"]
    )
