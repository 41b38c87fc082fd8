"""Preview a load by comparing staged rows with the target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowhouse.errors import SchemaMismatchError
from stowhouse.operators.arrivals import classify_rows
from stowhouse.schemas import PROVENANCE_SCHEMA
from stowhouse.sources.storage import materialize
from stowhouse.warehouse.colocation import side_by_side
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table


def write_bucketed_staging(
    landing_df: DataFrame, staging_table: str, table: str
) -> None:
    """Overwrite ``staging_table`` with ``landing_df``, using the same bucketing as ``table``."""
    bucketing = open_table_for_write(landing_df.sparkSession, table).bucketing
    if bucketing is None:
        raise SchemaMismatchError(f"{table} is not bucketed")
    replace_table(landing_df, staging_table, bucketing=bucketing)


def classify_staged(
    spark: SparkSession, staging_table: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, ``stored_rows`` and ``status`` for each staged row; see ``arrivals.classify_rows``.

    The tables are joined bucket by bucket, and only the result is materialized. Provenance columns are not compared.
    """
    with side_by_side(spark, staging_table, table) as colocated:
        staged_df, stored_df = colocated.tables
        classified_df = classify_rows(
            staged_df,
            stored_df.drop(*PROVENANCE_SCHEMA.names),
            colocated.key,
            colocated.crowded,
        )
        return materialize(classified_df.select(*columns, "stored_rows", "status"))
