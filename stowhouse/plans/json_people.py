"""Load person records from nested JSON Lines files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import DataValidationError
from stowhouse.plans.loading import load_with_quarantine
from stowhouse.sources.json_lines import parse_json_lines
from stowhouse.sources.storage import materialize, scratch_folder
from stowhouse.sources.text import read_lines
from stowhouse.warehouse.catalog import create_table, read_table

NESTED_PERSON_SCHEMA = """
    file_name string, row_no bigint, id bigint, gender string, country string, birthdate string,
    name struct<first: string, last: string>, job struct<title: string, salary: double>,
    contacts array<struct<kind: string, value: string>>"""

# Contact kinds that are flattened into dedicated columns.
CONTACT_KINDS = ("email", "ip_address", "cc")


class JsonLoadReport(NamedTuple):
    """Number of lines loaded and quarantined by a load."""

    loaded: int
    quarantined: int


def flatten_people(parsed_df: DataFrame) -> DataFrame:
    """Flatten ``parse_json_lines`` output with ``NESTED_PERSON_SCHEMA`` into person columns and ``extras``.

    The first contact of each known kind populates its column; all other contacts are added to ``extras``.
    Missing provenance fields default to the source file name and line number.
    """
    contacts = F.col("record.contacts")

    def get_first_contact(kind: str) -> Column:
        return F.get(F.filter(contacts, lambda entry: entry["kind"] == kind), 0)[
            "value"
        ].alias(kind)

    def to_extras_entry(entry: Column, index: Column) -> Column:
        has_column = entry["kind"].isin(*CONTACT_KINDS) & (
            F.array_position(contacts["kind"], entry["kind"]) == index + 1
        )
        return F.when(
            ~has_column.eqNullSafe(True),
            F.struct(F.format_string("contacts/%d", index), F.to_json(entry)),
        )

    extra_contacts = F.map_from_entries(
        F.array_compact(F.transform(contacts, to_extras_entry))
    )
    return parsed_df.select(
        F.coalesce("record.file_name", "file_name").alias("file_name"),
        F.coalesce("record.row_no", "line_no").alias("row_no"),
        "record.id",
        F.col("record.name.first").alias("first_name"),
        F.col("record.name.last").alias("last_name"),
        get_first_contact("email"),
        "record.gender",
        get_first_contact("ip_address"),
        get_first_contact("cc"),
        "record.country",
        "record.birthdate",
        "record.job.salary",
        "record.job.title",
        F.coalesce(F.map_concat("extras", extra_contacts), "extras").alias("extras"),
    )


def load_json_people(
    spark: SparkSession, folder: str, table: str, quarantine_table: str, load_id: str
) -> JsonLoadReport:
    """Load a folder of JSON Lines files into a flat table, quarantining invalid lines with a rejection reason.

    Both tables are created if missing and store the ``load_id``. Rerunning a load, whether interrupted or successful,
    adds no duplicates. Raises ``DataValidationError`` if the load's row count across both tables differs from the
    input line count.
    """
    with scratch_folder(spark, "json") as scratch:
        lines_df = read_lines(spark, folder, scratch)
        parsed_df = materialize(
            parse_json_lines(lines_df, StructType.fromDDL(NESTED_PERSON_SCHEMA)),
            scratch,
        )
        valid_df = flatten_people(parsed_df.filter("reason IS NULL")).withColumn(
            "load_id", F.lit(load_id)
        )
        invalid_df = (
            parsed_df.filter("reason IS NOT NULL")
            .drop("record", "extras")
            .withColumn("load_id", F.lit(load_id))
        )
        create_table(spark, table, valid_df.schema)
        load_with_quarantine(valid_df, table, invalid_df, quarantine_table, load_id)

        stored_counts = (
            read_table(spark, name).filter(F.col("load_id") == load_id).count()
            for name in (table, quarantine_table)
        )
        report = JsonLoadReport(*stored_counts)
        line_count = lines_df.count()
    if sum(report) != line_count:
        raise DataValidationError(
            f"{folder} has {line_count} lines, but load {load_id} has stored {report}"
        )
    return report
