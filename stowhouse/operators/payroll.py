"""Temporal payroll analysis: prior-version lookups, validity intervals and aggregates by calendar period."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.times import MICROS_PER_DAY, to_epoch_micros
from stowhouse.operators.as_of import as_of_join, build_validity_periods
from stowhouse.operators.coverage import (
    merge_intervals,
    count_active_intervals,
    subtract_intervals,
)
from stowhouse.operators.intervals import Interval, overlap_join, range_join
from stowhouse.schemas import VERSION_ORDER
from stowhouse.sources.storage import materialize

# Supported calendar period types and their lengths. Weeks start on Monday.
PERIOD_LENGTHS = {
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}

VALIDITY_INTERVAL = Interval("valid_from", "valid_to")
VALID_SALARY_FILTER = "salary > 0 AND salary < double('Infinity')"


def with_prior_version(
    landed_df: DataFrame, history_df: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Join each landed row to the version of its ``key`` that was valid just before its ``file_time``.

    ``history_df`` is a materialized result of ``versions.build_version_history``. Adds ``prior_version_no``,
    ``prior_valid_from`` and ``prior_<column>`` for each of ``columns``, all null if there is no prior version.
    """
    versions = history_df.select(key, "version_no", "valid_from", *columns)
    return as_of_join(
        landed_df,
        versions,
        [key],
        "file_time",
        "valid_from",
        strict=True,
        then_by=["version_no"],
        prefix="prior_",
    )


def fill_salaries(
    landed_df: DataFrame, tolerance: timedelta = timedelta(days=30)
) -> DataFrame:
    """Impute each null ``salary`` from the row with the same ID that is nearest in ``file_time``.

    The source row must have a finite, positive salary and be within ``tolerance`` in either direction; ties go to
    the earlier row. ``salary_file`` and ``salary_row_no`` identify the source row and are null for unchanged rows.
    For rows that already have a salary, only the five lookup columns are shuffled.
    """
    lookup_df = landed_df.filter(VALID_SALARY_FILTER).select(
        "id", "salary", *VERSION_ORDER
    )
    join_options = {
        "direction": "nearest",
        "tolerance": tolerance,
        "then_by": VERSION_ORDER[1:],
        "prefix": "salary_",
    }
    filled_df = as_of_join(
        landed_df.filter("salary IS NULL"),
        lookup_df,
        ["id"],
        "file_time",
        "file_time",
        **join_options,
    )
    filled_df = filled_df.withColumns(
        {"salary": F.col("salary_salary"), "salary_file": F.col("salary_file_name")}
    )
    filled_df = filled_df.select(*landed_df.columns, "salary_file", "salary_row_no")
    return filled_df.unionByName(
        landed_df.filter("salary IS NOT NULL"), allowMissingColumns=True
    )


def build_calendar_periods(
    df: DataFrame, time_col: str, period_types: Sequence[str]
) -> DataFrame:
    """Return ``period_kind``, ``period_from`` and ``period_to`` for each period containing a ``time_col`` value."""

    def build_period(period_type: str) -> Column:
        start = F.trunc("day", period_type).cast("timestamp_ntz")
        end = start + F.expr(f"INTERVAL {PERIOD_LENGTHS[period_type]}")
        return F.struct(
            F.lit(period_type).alias("period_kind"),
            start.alias("period_from"),
            end.alias("period_to"),
        )

    dates = df.select(F.to_date(time_col).alias("day")).dropna().distinct()
    return dates.select(F.inline(F.array(*map(build_period, period_types)))).distinct()


def get_payroll_intervals(landed_df: DataFrame) -> DataFrame:
    """Materialize the ``id``, ``country``, ``salary``, ``valid_from`` and ``valid_to`` of each payroll interval.

    A landed row is valid from its ``file_time`` until the next row with the same ID; the last row is open-ended.
    Only rows with a country and a finite, positive salary are returned, but any row closes the previous interval.
    """
    records = landed_df.select(
        "id",
        "country",
        "salary",
        F.col("file_time").alias("valid_from"),
        *VERSION_ORDER[1:],
    )
    intervals = build_validity_periods(
        records, ["id"], "valid_from", VERSION_ORDER[1:]
    ).drop(*VERSION_ORDER[1:])
    return materialize(
        intervals.filter(f"country IS NOT NULL AND {VALID_SALARY_FILTER}")
    )


def payroll_by_period(
    landed_df: DataFrame, period_types: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Compute ``person_count``, ``person_days`` and time-weighted ``avg_salary`` per calendar period and country."""
    periods = materialize(build_calendar_periods(landed_df, "file_time", period_types))
    joined_df = overlap_join(
        get_payroll_intervals(landed_df),
        VALIDITY_INTERVAL,
        periods,
        Interval("period_from", "period_to"),
    )

    overlap_micros = to_epoch_micros(
        F.least("valid_to", "period_to")
    ) - to_epoch_micros(F.greatest("valid_from", "period_from"))
    joined_df = joined_df.withColumns(
        {
            "period_start": F.to_date("period_from"),
            "days": overlap_micros / MICROS_PER_DAY,
        }
    )
    return joined_df.groupBy("period_kind", "period_start", "country").agg(
        F.countDistinct("id").alias("person_count"),
        F.sum("days").alias("person_days"),
        (F.sum(F.col("days") * F.col("salary")) / F.sum("days")).alias("avg_salary"),
    )


def closing_payroll(
    landed_df: DataFrame, period_types: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Compute ``person_count`` and ``total_salary`` per country as of the last microsecond of each calendar period."""
    snapshot_time = F.expr("period_to - INTERVAL '0.000001' SECOND")
    periods = materialize(
        build_calendar_periods(landed_df, "file_time", period_types).withColumn(
            "closing", snapshot_time
        )
    )
    joined_df = range_join(
        periods, "closing", get_payroll_intervals(landed_df), VALIDITY_INTERVAL
    )
    grouped = joined_df.groupBy(
        "period_kind", F.to_date("period_from").alias("period_start"), "country"
    )
    return grouped.agg(
        F.count("*").alias("person_count"), F.sum("salary").alias("total_salary")
    )


def compute_payroll_tenures(landed_df: DataFrame) -> DataFrame:
    """Return continuous payroll intervals per ``id`` and ``country``, merged across salary changes and resent rows."""
    return merge_intervals(
        get_payroll_intervals(landed_df), VALIDITY_INTERVAL, ["id", "country"]
    )


def compute_payroll_headcounts(landed_df: DataFrame) -> DataFrame:
    """Return each country's ``person_count`` over time, with one row per interval between headcount changes."""
    return count_active_intervals(
        get_payroll_intervals(landed_df), VALIDITY_INTERVAL, ["country"], "person_count"
    )


def find_payroll_gaps(landed_df: DataFrame) -> DataFrame:
    """Return the intervals, from each ``id``'s first record onward, when it was not on any country's payroll."""
    first_seen_df = (
        landed_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("file_time").alias("valid_from"))
    )
    first_seen_df = first_seen_df.filter("valid_from IS NOT NULL").withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz")
    )
    return subtract_intervals(
        first_seen_df,
        VALIDITY_INTERVAL,
        get_payroll_intervals(landed_df),
        VALIDITY_INTERVAL,
        ["id"],
    )
