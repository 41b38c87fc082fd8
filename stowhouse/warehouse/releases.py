"""Atomic publishing of versioned tables, so that readers always see one complete version.

Each version is an immutable table named ``<name>__v<number>``. An empty marker file in its directory marks it as
released, and the view ``<name>`` is then atomically switched to it. Superseded versions are retained until they
are expired, so that in-flight reads can finish. Only one publisher may run at a time.
"""

import re
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stowhouse.errors import WarehouseError
from stowhouse.functions.names import quote_table
from stowhouse.sources.storage import Storage
from stowhouse.warehouse.catalog import (
    create_table,
    get_default_table_location,
    describe_table,
    drop_table,
    discover_table,
    read_table,
    table_exists,
    get_table_uid,
)
from stowhouse.warehouse.writers import append

# How long a superseded version stays readable. This should exceed the duration of the longest read.
DEFAULT_RETENTION = timedelta(days=1)

# UID prefix that distinguishes a version table from an unrelated table with a matching name.
_RELEASE_TABLE_UID = "release"
_RELEASE_MARKER_PREFIX = "_RELEASED_AT_"
_VERSION_PATTERN = re.compile(rf"(.+)__v(\d+)(?:/{_RELEASE_MARKER_PREFIX}(\d+))?")


def release(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], object] | None = None,
) -> int:
    """Write ``df`` as Snappy Parquet, publish it as the current version of ``name``, and return the version number.

    ``validate`` receives the written rows before they are published, and raises to reject them. If validation or
    the write fails, the new table is dropped and the current version is unchanged.
    """
    spark = df.sparkSession
    if discover_table(spark, name) and describe_table(spark, name).kind != "VIEW":
        raise WarehouseError(f"{name} is a plain table")
    version = max(_list_stored_version_numbers(spark, name), default=0) + 1
    version_table = version_table_name(name, version)
    if not create_table(
        spark,
        version_table,
        df.schema,
        partition_by,
        identity=_RELEASE_TABLE_UID + uuid.uuid4().hex,
    ):
        raise WarehouseError(f"{version_table} already exists")
    try:
        append(df, version_table)
        if validate:
            validate(read_table(spark, version_table))
    except Exception:
        drop_table(spark, version_table)
        raise
    location = get_default_table_location(spark, version_table)
    Storage(spark, location).touch(
        f"{location}/{_RELEASE_MARKER_PREFIX}{int(time.time())}"
    )
    _point_view_to_version(spark, name, version)
    return version


def expire_versions(
    spark: SparkSession, name: str, retention: timedelta = DEFAULT_RETENTION
) -> list[int]:
    """Drop versions superseded more than ``retention`` ago, and unreleased versions left by killed publishers.

    Run this only between releases. Returns the dropped version numbers. The current version is never dropped.
    """
    release_times = list_released_versions(spark, name)
    cutoff = time.time() - retention.total_seconds()
    if release_times:
        _point_view_to_version(spark, name, max(release_times))
    expired_versions = [
        old for old, new in pairwise(release_times) if release_times[new] <= cutoff
    ]
    dropped_versions = []
    for version in sorted(
        {
            *expired_versions,
            *(_list_stored_version_numbers(spark, name) - set(release_times)),
        }
    ):
        table = version_table_name(name, version)
        if discover_table(spark, table) and get_table_uid(
            spark, describe_table(spark, table)
        ).startswith(_RELEASE_TABLE_UID):
            drop_table(spark, table)
            dropped_versions.append(version)
    return dropped_versions


def version_table_name(name: str, version: int) -> str:
    return f"{name}__v{version}"


def list_released_versions(spark: SparkSession, name: str) -> dict[int, int]:
    """Map each released version still in storage to its release time in epoch seconds, ordered by version."""
    return dict(
        sorted(
            (int(match[2]), int(match[3]))
            for match in _match_version_paths(
                spark, name, f"/{_RELEASE_MARKER_PREFIX}*"
            )
        )
    )


def read_release(spark: SparkSession, name: str) -> DataFrame:
    """Read the latest release found in storage, for applications that do not share the publisher's catalog."""
    if not (release_times := list_released_versions(spark, name)):
        raise WarehouseError(f"{name} has not been released")
    discover_table(spark, version_table_name(name, max(release_times)))
    return read_table(spark, version_table_name(name, max(release_times)))


def register_releases(spark: SparkSession, database: str) -> None:
    """Create any missing views for releases that earlier applications published in a database."""
    for name in {
        f"{database}.{match[1]}"
        for match in _match_version_paths(
            spark, f"{database}.*", f"/{_RELEASE_MARKER_PREFIX}*"
        )
    }:
        if not table_exists(spark, name):
            _point_view_to_version(
                spark, name, max(list_released_versions(spark, name))
            )


def _match_version_paths(
    spark: SparkSession, name: str, glob_suffix: str
) -> list[re.Match]:
    """Match the version directories of ``name`` (which may be ``*``), or the files in them matching ``glob_suffix``."""
    database_dir, _, base_name = get_default_table_location(spark, name).rpartition("/")
    matches = map(
        _VERSION_PATTERN.fullmatch,
        Storage(spark, database_dir).find(
            database_dir, f"{base_name}__v*{glob_suffix}"
        ),
    )
    return [match for match in matches if match and base_name in ("*", match[1])]


def _point_view_to_version(spark: SparkSession, name: str, version: int) -> None:
    # CREATE OR REPLACE is not atomic: it would drop the view first.
    command = "ALTER" if table_exists(spark, name) else "CREATE"
    discover_table(spark, version_table_name(name, version))
    spark.sql(
        f"{command} VIEW {quote_table(name)} AS SELECT * FROM {quote_table(version_table_name(name, version))}"
    )


def _list_stored_version_numbers(spark: SparkSession, name: str) -> set[int]:
    return {int(match[2]) for match in _match_version_paths(spark, name, "")}
