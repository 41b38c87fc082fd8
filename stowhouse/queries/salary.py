"""Queries that compute and publish the salary summary, and related salary reports."""

from pyspark.sql import DataFrame, SparkSession

from stowhouse.functions.money import is_finite, round_cents
from stowhouse.functions.partition_keys import partition_filter
from stowhouse.operators import audits, cleaning, salaries, salary_model
from stowhouse.operators.ranking import (
    compute_exact_percentiles,
    find_iqr_outliers,
    get_top_n_distinct_per_group,
)
from stowhouse.operators.sketches import estimate_percentiles
from stowhouse.operators.tier_fitting import fit_tiers
from stowhouse.plans.publishing import (
    publish_checked,
    publish_from_path,
    read_summary,
    refresh_summary,
)
from stowhouse.plans.warehouse_run import WarehouseTables, run_warehouse
from stowhouse.queries.workspace import Workspace, dataset_path, read_dataset
from stowhouse.schemas import COUNTRY_KEYS


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "people")


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person records with a country and a salary, with salary rounded and tiered and gender uppercased."""
    return cleaning.clean_people(_read_people(spark, data_dir))


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary summary grouped and sorted by country, gender and tier, without writing it."""
    return salaries.compute_salary_stats(_read_people(spark, data_dir)).orderBy(
        *salaries.GROUP_KEYS
    )


def publish_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the salary summary as a table partitioned by country, and return that table."""
    table = Workspace(spark, data_dir).table("salary_stats_by_country")
    publish_from_path(spark, dataset_path(data_dir, "people"), table)
    return read_summary(spark, table)


def checked_publish_top_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input, publish and verify the summary, and return its ten highest average salaries as stored."""
    table = Workspace(spark, data_dir).table("salary_stats_by_country")
    return publish_checked(spark, dataset_path(data_dir, "people"), table)


def landing_to_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into the people table, rebuild its partitioned copy and publish the summary."""
    workspace = Workspace(spark, data_dir)
    workspace.store("people")
    tables = WarehouseTables.of(workspace.database)
    run_warehouse(spark, workspace.land_people(), tables, workspace.path("checkpoint"))
    return read_summary(spark, tables.summary)


def refresh_changed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, then refresh it incrementally from landing rows; ``refreshed`` flags rewritten countries."""
    workspace = Workspace(spark, data_dir)
    summary_table = workspace.table("salary_stats_by_country")
    totals_table = workspace.table("salary_totals")
    refresh_summary(workspace.dataset("people"), "people", summary_table, totals_table)
    changed_partitions = refresh_summary(
        workspace.dataset("people_landing"),
        "people_landing",
        summary_table,
        totals_table,
    )
    return read_summary(spark, summary_table).withColumn(
        "refreshed", partition_filter(COUNTRY_KEYS, changed_partitions)
    )


def salary_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary summary with subtotals by country and gender, subtotals by country, and a grand total."""
    return salaries.compute_salary_rollup(_read_people(spark, data_dir))


def salary_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the salary job reads, drops and keeps, and the groups it produces."""
    return salaries.audit_salary_rows(_read_people(spark, data_dir))


def double_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate rows on each group's count and average salary."""
    return salaries.measure_duplicate_impact(_read_people(spark, data_dir))


def tier_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's records in the low, mid and high salary tiers."""
    return salaries.compute_tier_distribution(_read_people(spark, data_dir))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average salaries of women and men in each country."""
    return salaries.gender_pay_gap(_read_people(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salaries in bins of 10,000, to show where the tier boundaries fall in the distribution."""
    return salaries.compute_salary_histogram(_read_people(spark, data_dir))


def top_earners_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid records in each country, after deduplication."""
    finite_salaries_df = cleaning.filter_finite_salaries(_read_people(spark, data_dir))
    top_earners_df = get_top_n_distinct_per_group(
        finite_salaries_df, COUNTRY_KEYS, "salary", "id", 10
    )
    return top_earners_df.select("country", "place", "id", "salary")


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 90th percentile of each country's salaries."""
    finite_salaries_df = cleaning.filter_finite_salaries(_read_people(spark, data_dir))
    percentiles_df = compute_exact_percentiles(
        finite_salaries_df, COUNTRY_KEYS, "salary", (25, 50, 75, 90)
    )
    return percentiles_df.withColumnRenamed("row_count", "employee_count")


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries more than three IQRs outside their country's quartiles, which are likely data entry errors."""
    finite_salaries_df = cleaning.filter_finite_salaries(_read_people(spark, data_dir))
    return find_iqr_outliers(
        finite_salaries_df.select(
            "id", "country", round_cents("salary").alias("salary")
        ),
        COUNTRY_KEYS,
        "salary",
    )


def pay_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the same-title records within 5% of each salary for a job title. A low count suggests an outlier."""
    return audits.count_salary_peers(_read_people(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per job title in one scan, with a rank error of at most 0.1% per title."""
    finite_salaries_df = _read_people(spark, data_dir).filter(is_finite("salary"))
    estimates_df = estimate_percentiles(
        finite_salaries_df, ["title"], "salary", (10, 25, 50, 75, 90, 99)
    )
    return estimates_df.selectExpr(
        "title", "pct", "row_count AS employee_count", "estimate AS salary_estimate"
    )


def fit_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two tier boundaries to the observed salaries, starting from the fixed boundaries."""
    return fit_tiers(_read_people(spark, data_dir))


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for each record that lacks one, and for the holdout set used for evaluation."""
    return salary_model.impute_salaries(_read_people(spark, data_dir)).rows


def predict_salary_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier for each record without a salary, and for the holdout set used for evaluation."""
    return salary_model.predict_tiers(_read_people(spark, data_dir)).rows
