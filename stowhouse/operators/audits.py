"""Audits that compare each record with its neighbors in time or salary, without generating row pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.operators.as_of import build_validity_periods
from stowhouse.operators.overlaps import aggregate_overlaps
from stowhouse.operators.payroll import VALID_SALARY_FILTER, VALIDITY_INTERVAL
from stowhouse.operators.spans import Interval
from stowhouse.schemas import VERSION_ORDER
from stowhouse.sources.storage import materialize


def find_shared_value_intervals(landed_df: DataFrame, column: str = "cc") -> DataFrame:
    """Return each interval in which an ``id`` had a non-empty value in ``column``, with an ``other_spells`` count.

    A landed row is valid from its ``file_time`` until the next row for its id. ``other_spells`` counts the overlapping
    intervals of other ids with the same value, which distinguishes a card that pays several people at once from one
    that was reassigned. A placeholder value, even one in a third of all rows, is counted like any other.
    """
    versions_df = landed_df.select(
        "id", column, F.col("file_time").alias("valid_from"), *VERSION_ORDER[1:]
    )
    history_df = build_validity_periods(
        versions_df, ["id"], "valid_from", VERSION_ORDER[1:]
    ).drop(*VERSION_ORDER[1:])
    intervals_df = materialize(history_df.filter(F.col(column) != ""))
    counts_df = aggregate_overlaps(
        intervals_df,
        VALIDITY_INTERVAL,
        intervals_df,
        VALIDITY_INTERVAL,
        [column],
        count="other_spells",
    )
    # Subtract the self-match; an interval overlaps no other interval of the same id.
    return counts_df.withColumn("other_spells", F.col("other_spells") - 1)


def count_recent_revisions(
    landed_df: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """For each landed row, count the rows with its id in ``[file_time - lookback, file_time)`` as ``recent_rows``.

    ``recent_rows_without_salary`` counts those with a null salary. Both are 0 for a row with a null id.
    """
    windows_df = landed_df.select(
        "file_name",
        "row_no",
        "id",
        "file_time",
        (F.col("file_time") - F.lit(lookback)).alias("since"),
    )
    revisions_df = landed_df.select(
        "id", "file_time", F.isnull("salary").cast("int").alias("lacks_salary")
    )
    aggregates = {
        "count": "recent_rows",
        "sums": {"recent_rows_without_salary": "lacks_salary"},
    }
    return aggregate_overlaps(
        windows_df,
        Interval("since", "file_time"),
        revisions_df,
        "file_time",
        ["id"],
        **aggregates,
    ).drop("since")


def count_salary_peers(people_df: DataFrame, margin: float = 0.05) -> DataFrame:
    """Return ``record_count`` and ``peer_count`` for each ``title`` and finite, positive ``salary``.

    Peers are records with the same title, including the group's own, whose salary is in
    ``[salary * (1 - margin), salary * (1 + margin))``. A salary with few peers is either a data entry error or a
    re-identification risk in a published report.
    """
    grouped = people_df.filter(f"title IS NOT NULL AND {VALID_SALARY_FILTER}").groupBy(
        "title", "salary"
    )
    salary_counts_df = materialize(grouped.agg(F.count("*").alias("record_count")))
    bands_df = salary_counts_df.withColumns(
        {"low": F.col("salary") * (1 - margin), "high": F.col("salary") * (1 + margin)}
    )
    sums = {"peer_count": "record_count"}
    peers_df = aggregate_overlaps(
        bands_df,
        Interval("low", "high"),
        salary_counts_df,
        "salary",
        ["title"],
        sums=sums,
    )
    return peers_df.select(*salary_counts_df.columns, *sums)
