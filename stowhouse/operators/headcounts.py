"""Employee record counts by month and by city."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.schemas import MONTH_KEYS

# Only 1,200 months are valid, which bounds the size of every calendar window below.
VALID_YEAR_FILTER = "year BETWEEN 2000 AND 2099"
VALID_MONTH_FILTER = f"{VALID_YEAR_FILTER} AND month BETWEEN 1 AND 12"

_MONTH_INDEX_EXPR = "year * 12 + month - 1 AS serial"
_YEAR_MONTH_EXPRS = ("int(serial DIV 12) AS year", "int(serial % 12 + 1) AS month")


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``cnt`` for each combination of ``keys`` in the data, treating null as a value."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt"))


def _gap_fill_monthly_counts(employees_df: DataFrame) -> DataFrame:
    """Return ``cnt`` per month index ``serial`` from the first valid month to the last, filling gaps with 0."""
    counts_df = count_by(
        employees_df.filter(VALID_MONTH_FILTER), MONTH_KEYS
    ).selectExpr(_MONTH_INDEX_EXPR, "cnt")
    range_end = F.coalesce(
        F.lead("serial").over(Window.orderBy("serial")) - 1, "serial"
    )
    ranges_df = counts_df.withColumn("last", range_end)
    return ranges_df.selectExpr(
        "posexplode(sequence(serial, last)) AS (step, serial)", "cnt"
    ).selectExpr("serial", "IF(step = 0, cnt, 0) AS cnt")


def find_missing_months(employees_df: DataFrame) -> DataFrame:
    """Return the months with no records between the first and last valid month."""
    return (
        _gap_fill_monthly_counts(employees_df)
        .filter("cnt = 0")
        .selectExpr(*_YEAR_MONTH_EXPRS)
    )


def compute_headcount_trend(employees_df: DataFrame) -> DataFrame:
    """Return gap-filled monthly record counts with the running total and the count from a year earlier."""
    month_window = Window.orderBy("serial")
    return _gap_fill_monthly_counts(employees_df).select(
        *map(F.expr, _YEAR_MONTH_EXPRS),
        "cnt",
        F.sum("cnt").over(month_window).alias("running_total"),
        F.lag("cnt", 12).over(month_window).alias("cnt_year_before"),
    )


def compute_staff_turnover(employees_df: DataFrame) -> DataFrame:
    """Per valid month, count distinct employees, those also present the month before, and those first or last seen."""
    employee_months_df = (
        employees_df.filter(f"id IS NOT NULL AND {VALID_MONTH_FILTER}")
        .selectExpr("id", _MONTH_INDEX_EXPR)
        .distinct()
    )
    id_window = Window.partitionBy("id").orderBy("serial")
    lag_lead_df = employee_months_df.withColumns(
        {
            "earlier": F.lag("serial").over(id_window),
            "later": F.lead("serial").over(id_window),
        }
    )
    turnover_df = lag_lead_df.groupBy("serial").agg(
        F.expr("count(*) AS employee_count"),
        F.expr("count_if(earlier = serial - 1) AS carried_over"),
        F.expr("count_if(earlier IS NULL) AS first_seen"),
        F.expr("count_if(later IS NULL) AS last_seen"),
    )
    return turnover_df.selectExpr(*_YEAR_MONTH_EXPRS, *turnover_df.columns[1:])


def summarize_age_by_city(employees_df: DataFrame) -> DataFrame:
    """Return the record count, distinct employee count, and mean, min and max age per year and city.

    For the distinct count Spark first groups by id as well, which spreads a large city across all tasks.
    """
    return employees_df.groupBy("year", "city").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("id").alias("employee_count"),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
