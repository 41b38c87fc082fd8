"""Reports on the employee records."""

from pyspark.sql import DataFrame, SparkSession

from stowhouse.operators import headcounts
from stowhouse.operators.sketches import build_distinct_sketches, roll_up_sketches
from stowhouse.queries.workspace import Workspace, read_dataset
from stowhouse.schemas import MONTH_KEYS
from stowhouse.warehouse.writers import save_table


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "employees")


def yearly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee records per year."""
    return headcounts.count_by(_read_employees(spark, data_dir), ["year"])


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee records per year and month, in chronological order. Months without records are omitted."""
    return headcounts.count_by(_read_employees(spark, data_dir), MONTH_KEYS).orderBy(
        *MONTH_KEYS
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar months that have no employee records."""
    return headcounts.find_missing_months(_read_employees(spark, data_dir))


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly record counts, with a running total and the count for the same month a year earlier."""
    return headcounts.compute_headcount_trend(_read_employees(spark, data_dir))


def staff_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct employees per month, and how many were retained, first seen or last seen."""
    return headcounts.compute_staff_turnover(_read_employees(spark, data_dir)).orderBy(
        *MONTH_KEYS
    )


def city_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts, distinct employee counts and age statistics per year and city."""
    return headcounts.summarize_age_by_city(_read_employees(spark, data_dir))


def approx_distinct_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employees per month, per year and overall from one stored sketch per month."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("employee_sketches")
    save_table(
        build_distinct_sketches(workspace.dataset("employees"), MONTH_KEYS, "id"), table
    )
    estimates_df = roll_up_sketches(workspace.read(table), MONTH_KEYS)
    return estimates_df.withColumnRenamed("estimate", "employee_estimate")
