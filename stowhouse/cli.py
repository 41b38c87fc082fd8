"""Command-line interface. Run ``python -m stowhouse COMMAND``, or pass the same arguments through spark-submit."""

import argparse
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import DataValidationError, WarehouseError
from stowhouse.operators import payroll
from stowhouse.operators.layout import split_count
from stowhouse.plans import (
    acceptance,
    deliveries,
    intake,
    loading,
    previews,
    publishing,
)
from stowhouse.plans.json_people import load_json_people
from stowhouse.plans.replicas import repair_replica
from stowhouse.plans.stages import RetryPolicy
from stowhouse.plans.warehouse_run import WarehouseTables, run_warehouse
from stowhouse.queries import all_queries
from stowhouse.schemas import (
    EMPLOYEES_SCHEMA,
    LANDED_PEOPLE_SCHEMA,
    MONTH_KEYS,
    PEOPLE_SCHEMA,
    PROVENANCE_SCHEMA,
    get_payload_schema,
    with_file_name_field,
)
from stowhouse.session import build_session, create_local_df
from stowhouse.sources.csv import write_csv
from stowhouse.sources.landing import (
    UNLIMITED_BATCH_BYTES,
    build_landing_manifest,
    read_landing,
    stream_landing,
)
from stowhouse.sources.parquet import read_parquet, validate_folder_schema
from stowhouse.sources.storage import owned_results, scratch_folder
from stowhouse.sources.text import read_lines
from stowhouse.streaming import closing
from stowhouse.streaming.bursts import update_bursts
from stowhouse.streaming.corrections import CorrectionJoin
from stowhouse.streaming.ingest import ingest, ingest_history
from stowhouse.streaming.silence import watch_feeds
from stowhouse.warehouse import catalog, maintenance, partitions
from stowhouse.warehouse.buckets import without_bucket_columns
from stowhouse.warehouse.checks import count_check_results, run_checks
from stowhouse.warehouse.colocation import choose_bucket_spec
from stowhouse.warehouse.evolution import evolve_table_schema
from stowhouse.warehouse.lots import create_load_partitioned_table
from stowhouse.warehouse.releases import expire_versions, register_releases
from stowhouse.warehouse.rewrites import open_table_for_write, replace_table
from stowhouse.warehouse.scripts import run_script
from stowhouse.warehouse.writers import save_table

Arguments = argparse.Namespace


def _resolve_schema(args: Arguments) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else PEOPLE_SCHEMA


def _get_warehouse_tables(spark: SparkSession, args: Arguments) -> WarehouseTables:
    tables = WarehouseTables.of(args.database)
    if args.lots:
        create_load_partitioned_table(spark, tables.flat, _resolve_schema(args))
    return tables


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Summarise the salaries in a Parquet source and publish them as a table."""
    print(publishing.publish_from_path(spark, args.source, args.table))


def _publish_checked(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a source, publish its salary summary, verify the table and show the ten highest means."""
    return publishing.publish_checked(
        spark, args.source, args.table, RetryPolicy(args.retries, args.retry_delay)
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Load newly landed files, then refresh the partitioned copy and the salary summary."""
    tables = _get_warehouse_tables(spark, args)
    retry_policy = RetryPolicy(args.retries, args.retry_delay)
    updated = run_warehouse(
        spark,
        args.landing,
        tables,
        args.checkpoint,
        retry_policy,
        with_file_name_field(_resolve_schema(args)),
    )
    print(f"updated {', '.join(updated) or 'nothing'}")


def _show_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the row count and size in bytes of each file in a landing folder."""
    return build_landing_manifest(spark, args.landing).orderBy("file_name")


def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the row count, input split count, schema and first rows of a Parquet file or folder."""
    df = read_parquet(spark, args.source)
    print(f"{df.count()} rows in {split_count(df)} splits")
    df.printSchema()
    return df


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load person files into a flat table and rebuild its copy partitioned by country."""
    catalog.create_database(spark, args.database)
    tables = _get_warehouse_tables(spark, args)
    schema = with_file_name_field(_resolve_schema(args))
    loading.load_and_partition(
        spark,
        args.source,
        tables.flat,
        tables.partitioned,
        schema,
        load_id=args.load_id,
    )


def _load_staff(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of raw employee text files; malformed lines go to TABLE_rejects."""
    catalog.create_database_for_table(spark, args.table)
    with scratch_folder(spark, "lines") as scratch_dir:
        lines_df = read_lines(spark, args.source, scratch_dir)
        loading.load_employee_lines(
            lines_df, args.table, f"{args.table}_rejects", args.load_id
        )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Incrementally append new person files from a landing folder, with provenance columns."""
    validate_folder_schema(
        spark, args.landing, _resolve_schema(args), PROVENANCE_SCHEMA.names
    )
    catalog.create_database_for_table(spark, args.table)
    ingest(
        stream_landing(spark, args.landing, _resolve_schema(args)),
        args.table,
        args.checkpoint,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the latest landed row for each id into a table; rows without an id go to TABLE_rejects."""
    schema = get_payload_schema(
        without_bucket_columns(open_table_for_write(spark, args.table).schema)
    )
    validate_folder_schema(spark, args.landing, schema, PROVENANCE_SCHEMA.names)
    landed_df = read_landing(spark, args.landing, schema)
    loading.merge_changes(landed_df, args.table, f"{args.table}_rejects", args.load_id)


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Save the country, email and gender of up to a million people as a new table."""
    print(loading.extract(spark, args.table, args.target))


def _smoke_test_writes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Smoke-test writes to an employee table: insert a row for December 2099, read it back, drop that partition."""
    return acceptance.run_partition_round_trip(spark, args.table)


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Run the acceptance checks on an employee table; exit with a non-zero status if any fail."""
    report_df = run_checks(spark, args.table, acceptance.EMPLOYEE_CHECKS)
    report_df.show(truncate=False)
    passed, failed = count_check_results(report_df)
    print(f"{passed} passed, {failed} failed")
    if failed:
        raise DataValidationError(f"{failed} of {passed + failed} checks failed")


def _show_status(spark: SparkSession, args: Arguments) -> None:
    """Show an employee table's partitions, row count, check totals and input splits."""
    print(acceptance.get_table_status(spark, args.table))


def _append_staff(spark: SparkSession, args: Arguments) -> None:
    """Append employee Parquet files to a table partitioned by year and month; idempotent per load id."""
    catalog.create_table(spark, args.table, EMPLOYEES_SCHEMA, MONTH_KEYS)
    loading.load_files(spark, args.source, args.table, args.load_id)


def _drop(spark: SparkSession, args: Arguments) -> None:
    """Drop a table along with its data files and load history."""
    catalog.drop_table(spark, args.table)


def _validate_and_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load new, valid person files that match the table schema; show the rejected ones, logged in TABLE_files."""
    catalog.create_table(spark, args.table, LANDED_PEOPLE_SCHEMA)
    print(
        intake.load_valid_files(spark, args.landing, args.table, f"{args.table}_files")
    )
    return intake.get_unresolved_rejections(spark, f"{args.table}_files")


def _load_json(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of nested person records in JSON Lines format; invalid lines go to TABLE_rejects."""
    print(
        load_json_people(
            spark, args.source, args.table, f"{args.table}_rejects", args.load_id
        )
    )


def _roll_back(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll back files ingested by the run or load command, and show the row count per file."""
    files_df = create_local_df(
        spark, ([name] for name in args.file_names), "file_name string"
    )
    audit_table = f"{args.database}.files_taken_back"
    return deliveries.roll_back(
        files_df, WarehouseTables.of(args.database), audit_table, args.request_id
    )


def _publish_version(spark: SparkSession, args: Arguments) -> None:
    """Atomically publish the salary summary of a Parquet source as a new version of TABLE."""
    print(
        f"released version {publishing.release_summary(publishing.read_non_empty_source(spark, args.source), args.table)}"
    )


def _expire_versions(spark: SparkSession, args: Arguments) -> None:
    """Drop versions of TABLE that were superseded over a day ago, and drafts left by aborted releases."""
    print(f"dropped {len(expire_versions(spark, args.table))} versions")


def _evolve_schema(spark: SparkSession, args: Arguments) -> None:
    """Add and widen columns of a table without rewriting its files."""
    print(
        "; ".join(
            evolve_table_schema(spark, args.table, StructType.fromDDL(args.columns))
        )
        or "nothing to change"
    )


def _bucket(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table bucketed and sorted by a key, so that joins on that key avoid a shuffle."""
    table_info = open_table_for_write(spark, args.table)
    df = catalog.read_table(spark, args.table)
    replace_table(
        df,
        args.table,
        table_info.partition_by,
        table_info.compression,
        bucketing=choose_bucket_spec(df, args.key),
    )


def _classify_changes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stage a landing folder as TABLE_staged and count its new, resent and revised rows against a bucketed table."""
    schema = get_payload_schema(open_table_for_write(spark, args.table).schema)
    staging_table = f"{args.table}_staged"
    validate_folder_schema(spark, args.landing, schema, PROVENANCE_SCHEMA.names)
    previews.write_bucketed_staging(
        read_landing(spark, args.landing, schema), staging_table, args.table
    )
    classified_df = previews.classify_staged(
        spark, staging_table, args.table, ["file_name"]
    )
    return (
        classified_df.groupBy("file_name", "status")
        .count()
        .orderBy("file_name", "status")
    )


def _update_history(spark: SparkSession, args: Arguments) -> None:
    """Add newly landed rows to a person history table; rows without an id go to TABLE_rejects."""
    ingest_history(
        stream_landing(spark, args.landing, PEOPLE_SCHEMA),
        args.table,
        f"{args.table}_rejects",
        args.checkpoint,
    )


def _join_as_of(spark: SparkSession, args: Arguments) -> None:
    """As-of join landed rows to a person history table and save them with their prior salary and title."""
    landed_df = read_landing(spark, args.landing, PEOPLE_SCHEMA)
    history_df = catalog.read_table(spark, args.table)
    save_table(
        payroll.with_prior_version(landed_df, history_df, ["salary", "title"]),
        args.target,
    )


def _summarise_payroll(spark: SparkSession, args: Arguments) -> None:
    """Save the headcount and time-weighted mean salary of a landing folder by week, month and country."""
    save_table(
        payroll.payroll_by_period(read_landing(spark, args.landing, PEOPLE_SCHEMA)),
        args.target,
    )


def _finalize_daily_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count newly landed rows per day and finalize each after a three-day grace period; late rows go to TABLE_late."""
    destinations = args.table, f"{args.table}_late", args.checkpoint
    closing.close_intake_days(
        stream_landing(spark, args.landing, PEOPLE_SCHEMA, UNLIMITED_BATCH_BYTES),
        *destinations,
    )
    return closing.reconcile_intake_counts(spark, *destinations).orderBy(
        F.desc("intake_date")
    )


def _sessionize_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally sessionize a landing folder's deliveries into bursts, and show the latest."""
    update_bursts(
        stream_landing(spark, args.landing, PEOPLE_SCHEMA), args.table, args.checkpoint
    )
    return catalog.read_table(spark, args.table).orderBy(F.desc("burst_start"))


def _monitor_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Record an alert for each country whose feed is inactive for over a day, and show the open alerts."""
    watch_feeds(
        stream_landing(spark, args.landing, PEOPLE_SCHEMA, UNLIMITED_BATCH_BYTES),
        args.table,
        args.checkpoint,
    )
    return (
        catalog.read_table(spark, args.table)
        .filter("resumed_at IS NULL")
        .orderBy("last_seen")
    )


def _match_corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join incomplete person records to complete ones that follow within a week, and show the unmatched records."""
    correction_join = CorrectionJoin(spark, args.table, args.checkpoint)
    correction_join.advance(
        *(
            stream_landing(spark, folder, PEOPLE_SCHEMA, UNLIMITED_BATCH_BYTES)
            for folder in (args.landing, args.corrections)
        )
    )
    if args.ended:
        correction_join.finish()
    return catalog.read_table(spark, args.table).filter("correction_count = 0")


def _show_partitions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the file count and size in bytes of each partition of a table."""
    partition_keys = catalog.describe_table(spark, args.table).partition_by
    return partitions.get_partition_file_stats(spark, args.table).orderBy(
        *partition_keys
    )


def _expire_partitions(spark: SparkSession, args: Arguments) -> None:
    """Drop the partitions whose keys match a SQL predicate, such as "year < 2023"."""
    print(
        f"dropped {len(maintenance.drop_partitions(spark, args.table, F.expr(args.condition)))} partitions"
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a table."""
    print(f"compacted {maintenance.compact(spark, args.table)} partitions")


def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table without duplicate rows."""
    maintenance.remove_copies(spark, args.table)


def _repair_replica(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resync a partitioned replica with its source table, rewriting only the partitions that differ."""
    return repair_replica(catalog.read_table(spark, args.table), args.replica).filter(
        "status != 'equal'"
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a table to a new folder of CSV files."""
    write_csv(catalog.read_table(spark, args.table), args.output)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL script in a database and write its last result to a new folder of CSV files."""
    return run_script(
        spark, Path(args.script).read_text(encoding="utf-8"), args.database, args.output
    )


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the predefined queries on a data folder."""
    return all_queries()[args.name](spark, args.data_dir)


_ARGUMENTS = {
    "source": {"help": "input file or folder"},
    "landing": {"help": "folder in which Parquet files land"},
    "table": {"help": "table or database.table"},
    "target": {"help": "table to create"},
    "replica": {"help": "the table that should be its copy"},
    "database": {"help": "database of the warehouse"},
    "checkpoint": {"help": "shared folder that remembers which files are loaded"},
    "output": {"help": "folder to create"},
    "condition": {"help": "SQL condition on the partition keys"},
    "script": {"help": "local file of SQL statements"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "name",
    },
    "data_dir": {"help": "folder with a snapshot of the warehouse's inputs"},
    "load_id": {
        "help": "name of this delivery; a load of the same name is not applied twice"
    },
    "request_id": {
        "help": "name of this request; repeating it completes it and removes nothing more"
    },
    "file_names": {
        "help": "names of the files below their landing folder",
        "nargs": "+",
    },
    "columns": {
        "help": "all columns that the table should have, such as 'id BIGINT, city STRING, ...'"
    },
    "key": {"help": "column by which the table is matched"},
    "corrections": {"help": "folder in which the complete records land"},
    "--ended": {
        "help": "both feeds have ended: report all rows that still wait",
        "action": "store_true",
    },
    "--schema": {
        "help": "columns of the person files, such as 'id INT, email STRING, ...', if not the usual"
    },
    "--lots": {
        "help": "a new flat table keeps its loads apart, for cheap roll-backs",
        "action": "store_true",
    },
    "--load-id": {
        "help": "name of this load; a load of the same name is not applied twice"
    },
    "--retries": {"help": "further tries of a failed stage", "type": int, "default": 1},
    "--retry-delay": {
        "help": "seconds before such a try",
        "type": float,
        "default": 120,
    },
}

_COMMANDS = {
    "publish": (_publish, "source table"),
    "publish-checked": (_publish_checked, "source table --retries --retry-delay"),
    "run": (
        _run_pipeline,
        "landing database checkpoint --schema --lots --retries --retry-delay",
    ),
    "manifest": (_show_manifest, "landing"),
    "inspect": (_inspect, "source"),
    "load": (_load, "source database --schema --lots --load-id"),
    "load-staff": (_load_staff, "source table load_id"),
    "ingest": (_ingest, "landing table checkpoint --schema"),
    "merge": (_merge, "landing table load_id"),
    "extract": (_extract, "table target"),
    "round-trip": (_smoke_test_writes, "table"),
    "append-staff": (_append_staff, "source table load_id"),
    "screen": (_validate_and_load, "landing table"),
    "load-json": (_load_json, "source table load_id"),
    "roll-back": (_roll_back, "database request_id file_names"),
    "release": (_publish_version, "source table"),
    "expire-versions": (_expire_versions, "table"),
    "evolve": (_evolve_schema, "table columns"),
    "bucket": (_bucket, "table key"),
    "classify": (_classify_changes, "landing table"),
    "history": (_update_history, "landing table checkpoint"),
    "as-of": (_join_as_of, "landing table target"),
    "payroll": (_summarise_payroll, "landing target"),
    "close-days": (_finalize_daily_counts, "landing table checkpoint"),
    "bursts": (_sessionize_deliveries, "landing table checkpoint"),
    "watch-feeds": (_monitor_feeds, "landing table checkpoint"),
    "match-corrections": (
        _match_corrections,
        "landing corrections table checkpoint --ended",
    ),
    "status": (_show_status, "table"),
    "drop": (_drop, "table"),
    "verify": (_verify, "table"),
    "partitions": (_show_partitions, "table"),
    "expire": (_expire_partitions, "table condition"),
    "compact": (_compact, "table"),
    "dedupe": (_dedupe, "table"),
    "repair": (_repair_replica, "table replica"),
    "export": (_export, "table output"),
    "sql": (_run_sql, "script database output"),
    "query": (_run_query, "name data_dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stowhouse", description="Warehouse jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has chosen one"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _get_referenced_databases(args: Arguments) -> set[str]:
    """Return the databases in which a command may look up tables created by earlier commands."""
    arg_values = vars(args)
    tables = (
        arg_values[name]
        for name in ("table", "target", "replica")
        if name in arg_values
    )
    return {table.rpartition(".")[0] or "default" for table in tables} | {
        arg_values.get("database", "default")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if the job rejected its input or failed a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stowhouse").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(args.master, hive=args.hive, settings=settings)
    try:
        for database in _get_referenced_databases(args):
            catalog.open_database(spark, database)
            register_releases(spark, database)
        with owned_results(spark):
            if (result_df := args.job(spark, args)) is not None:
                result_df.show(args.show, truncate=False)
    except WarehouseError as error:
        print(f"stowhouse: {error}", file=sys.stderr)
        return 1
    return 0
