"""Tests for incremental version history (SCD Type 2) updates that read only the rows a batch can affect."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.operators.versions import update_version_history
from stowhouse.session import create_local_df
from stowhouse.sources.landing import stream_files
from stowhouse.streaming import ingest
from stowhouse.warehouse import buckets
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.rewrites import replace_table
from tests.support import to_multiset, stop_at, write_parquet_file

ROWS = "id long, file_time timestamp_ntz, file_name string, row_no long, title string"
VERSIONS_SCHEMA = "id long, title string, version_no long, valid_from timestamp_ntz, valid_to timestamp_ntz"


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def reference_version_history(rows):
    versions = []
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        change_rows = [
            next(group) for _, group in groupby(key_rows, key=lambda row: row[-1])
        ]
        end_times = [row[1] for row in change_rows[1:]] + [None]
        versions += [
            (key, row[-1], n, row[1], valid_to)
            for n, (row, valid_to) in enumerate(zip(change_rows, end_times), 1)
        ]
    return versions


@pytest.fixture
def deliver(spark, db, tmp_path):
    """Return a helper that ingests ``(id, day, title)`` tuples as a new file and checks the table against the reference history."""
    schema, all_rows = StructType.fromDDL(ROWS), []

    def ingest_and_verify(*changes):
        file_name = f"f{len(all_rows)}"
        if rows := [
            (key, day(offset), file_name, n, title)
            for n, (key, offset, title) in enumerate(changes)
        ]:
            write_parquet_file(
                tmp_path / "landing" / file_name,
                schema,
                [dict(zip(schema.names, row)) for row in rows],
            )
            all_rows.extend(rows)
        stream_df = stream_files(spark, str(tmp_path / "landing"), schema)
        ingest.ingest_history(
            stream_df, f"{db}.t", f"{db}.rejects", str(tmp_path / "checkpoint")
        )
        actual_df = read_table(spark, f"{db}.t").select(
            *StructType.fromDDL(VERSIONS_SCHEMA).names
        )
        assert to_multiset(actual_df) == to_multiset(
            reference_version_history(all_rows)
        )

    return ingest_and_verify


@pytest.mark.parametrize("repeated", [False, True], ids=["first time", "repeated"])
def test_incremental_history_update_matches_full_rebuild(spark, repeated):
    rng = random.Random(0)
    titles = ["a", "a", "", None]
    rows = [
        (
            rng.randrange(150),
            day(rng.randrange(6)),
            rng.choice(["", "x"]),
            n,
            rng.choice(titles),
        )
        for n in range(1200)
    ]
    existing_rows = rows if repeated else rows[:1000]
    new_rows = rows[1000:]
    start_times_df = (
        create_local_df(spark, new_rows, ROWS)
        .groupBy("id")
        .agg(F.min("file_time").alias("_since"))
    )
    history_df = create_local_df(
        spark, reference_version_history(existing_rows), VERSIONS_SCHEMA
    )
    landed_df = create_local_df(spark, rows, ROWS)
    changed_ids = {row[0] for row in new_rows}
    expected = reference_version_history(row for row in rows if row[0] in changed_ids)
    assert to_multiset(
        update_version_history(history_df, landed_df, start_times_df, "id")
    ) == to_multiset(expected)


def test_batch_prunes_partitions_before_its_earliest_week(deliver, tmp_path):
    deliver((1, 0, "a"), (1, 1, "b"), (2, 1, "a"))
    for file in (tmp_path / "db/t_rows").rglob("part-*"):
        # Deliberately corrupt these files so that reading any of them would fail the run.
        file.write_bytes(b"not Parquet")
    deliver((1, 30, "b"), (1, 50, "b"), (2, 30, "c"), (3, 30, "a"))
    deliver((1, 40, "c"), (3, 20, "a"))


def test_batch_replay_is_idempotent_after_failure_following_table_update(deliver):
    deliver((1, 0, "a"), (1, 20, "a"))
    with stop_at(buckets, "grow_buckets", error=OSError), pytest.raises(
        Exception, match="made-up stop"
    ):
        deliver((1, 10, "b"), (2, 10, "a"))
    deliver()


def test_history_is_correct_when_batch_weeks_exceed_partition_limit(
    deliver, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_PARTITIONS", 2)
    deliver((1, -30_000, "a"), (1, 10, "a"), (1, 900, "b"))
    deliver((1, 5, "c"))


def test_rows_partitioned_by_bucket_are_repartitioned(spark, db, deliver):
    deliver((1, 0, "a"), (1, 20, "a"))
    bucketed_df = buckets.with_bucket(
        read_table(spark, f"{db}.t_rows").drop("up_to_week"), "id"
    )
    replace_table(bucketed_df, f"{db}.t_rows", [buckets.bucket_column_name("id")])
    deliver((1, 10, "b"))
