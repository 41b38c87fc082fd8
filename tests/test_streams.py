"""Tests that streaming jobs produce the same tables regardless of arrival order or failure point."""

import os
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from stowhouse.schemas import LANDED_PEOPLE_SCHEMA, PEOPLE_SCHEMA
from stowhouse.sources import landing
from stowhouse.sources.storage import Storage
from stowhouse.streaming import ingest, summaries
from stowhouse.warehouse import rewrites
from stowhouse.warehouse.catalog import read_table
from stowhouse.warehouse.partitions import list_partitions
from stowhouse.warehouse.writers import append
from tests.support import (
    NAN,
    to_multiset,
    get_file_mtimes,
    people,
    stop_at,
    write_parquet_file,
)

BASE_RECORD = {"id": 1, "country": "A", "salary": 10.0}
REVISED_RECORD = {"id": 1, "country": "B", "salary": NAN}
NULL_SALARY_RECORD = {"id": 2, "country": "A"}

# Listed in arrival order. The second file has the oldest timestamp and duplicates a row from the first.
LANDING_FILES = [
    ("new", 20, [BASE_RECORD, REVISED_RECORD]),
    ("late", 1, [BASE_RECORD, BASE_RECORD, NULL_SALARY_RECORD]),
    ("last", 20, [{"country": "", "salary": 1.0}]),
]
EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 20)


def write_landing_file(landing_dir, name, day, records):
    file_metadata = {"file_name": name, "file_time": datetime(2025, 3, day)}
    write_parquet_file(
        landing_dir / name,
        LANDED_PEOPLE_SCHEMA,
        [file_metadata | {"row_no": n} | row for n, row in enumerate(records, 1)],
    )
    os.utime(landing_dir / name, (0, datetime(2025, 3, day).timestamp()))


JOBS = {
    "ingest": SimpleNamespace(
        run=ingest.ingest,
        stops=[(Storage, "touch"), (Storage, "move")],
        columns=("file_name", "row_no"),
        rows=[
            ("new", 1),
            ("new", 2),
            ("late", 1),
            ("late", 2),
            ("late", 3),
            ("last", 1),
        ],
    ),
    "cleaned": SimpleNamespace(
        run=lambda stream, table, checkpoint: ingest.ingest_cleaned(
            stream, table, f"{table}_bad", checkpoint
        ),
        stops=[(Storage, "move")],
        columns=("country", "salary_tier"),
        rows=[("A", "Low")] * 3 + [("B", "High"), (None, "Low")],
    ),
    "distinct": SimpleNamespace(
        run=lambda stream, *args: ingest.ingest_deduplicated(
            stream.select(PEOPLE_SCHEMA.names), *args
        ),
        stops=[(Storage, "touch"), (Storage, "move")],
        columns=("id", "country"),
        rows=[(1, "A"), (1, "B"), (2, "A"), (None, "")],
    ),
    "latest": SimpleNamespace(
        run=ingest.ingest_latest,
        stops=[(rewrites, "_rename"), (rewrites, "_retire")],
        columns=("id", "country", "file_name", "update_count"),
        rows=[(1, "B", "new", 4), (2, "A", "late", 1)],
    ),
    "history": SimpleNamespace(
        run=lambda stream, table, checkpoint: ingest.ingest_history(
            stream, table, f"{table}_bad", checkpoint
        ),
        stops=[(Storage, "move"), (rewrites, "_retire")],
        columns=("id", "country", "version_no", "valid_from", "valid_to"),
        rows=[
            (1, "A", 1, EARLY, LATE),
            (1, "B", 2, LATE, None),
            (2, "A", 1, EARLY, None),
        ],
    ),
    "salary stats": SimpleNamespace(
        run=summaries.update_salary_stats,
        stops=[(rewrites, "insert"), (rewrites, "_drop")],
        columns=("country", "employee_count", "avg_salary"),
        rows=[("A", 3, 10.0), ("B", 1, NAN), ("", 1, 1.0)],
    ),
    "daily intake": SimpleNamespace(
        run=summaries.update_daily_intake,
        stops=[(Storage, "move"), (summaries, "overwrite_partitions")],
        columns=("file_count", "row_count", "usable_rows"),
        rows=[(2, 3, 3), (1, 3, 2)],
    ),
}


@pytest.fixture
def run(spark, db, tmp_path):
    def run_job(job, **options):
        stream = landing.stream_landing(
            spark, str(tmp_path / "landing"), PEOPLE_SCHEMA, **options
        )
        job.run(stream, f"{db}.t", str(tmp_path / "checkpoint"))
        return to_multiset(read_table(spark, f"{db}.t").select(*job.columns))

    return run_job


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_failure_during_batch_write_neither_loses_nor_duplicates_rows(
    run, tmp_path, job
):
    write_landing_file(tmp_path / "landing", *LANDING_FILES[0])
    run(job)
    write_landing_file(tmp_path / "landing", *LANDING_FILES[1])
    for target, function_name in job.stops:
        with stop_at(target, function_name, error=OSError), pytest.raises(
            StreamingQueryException
        ):
            run(job)
    write_landing_file(tmp_path / "landing", *LANDING_FILES[2])
    assert run(job) == to_multiset(job.rows)

    mtimes_before = get_file_mtimes(tmp_path / "db")
    assert run(job) == to_multiset(job.rows)
    assert get_file_mtimes(tmp_path / "db") == mtimes_before


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_backlog_split_into_micro_batches_produces_same_table(run, tmp_path, job):
    for file in LANDING_FILES:
        write_landing_file(tmp_path / "landing", *file)
    assert run(job, bytes_per_batch=1) == to_multiset(job.rows)
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]"))) == 3


def test_invalid_rows_are_quarantined_and_partitions_registered(
    spark, db, run, tmp_path
):
    for file in LANDING_FILES:
        write_landing_file(tmp_path / "landing", *file)
    run(JOBS["cleaned"])
    quarantined_df = read_table(spark, f"{db}.t_bad").select(
        "file_name", "row_no", "reason"
    )
    assert to_multiset(quarantined_df) == to_multiset([("late", 3, "no_salary")])
    assert to_multiset(list_partitions(spark, f"{db}.t")) == to_multiset(
        [("A",), ("B",), (None,)]
    )


def test_batch_jobs_can_append_to_streaming_sink_table(spark, db, tmp_path):
    write_parquet_file(tmp_path / "landing/a.parquet", PEOPLE_SCHEMA, [BASE_RECORD])
    stream = landing.stream_files(spark, str(tmp_path / "landing"), PEOPLE_SCHEMA)
    ingest.ingest(stream, f"{db}.t", str(tmp_path / "checkpoint"))
    append(people(spark, NULL_SALARY_RECORD), f"{db}.t")
    assert to_multiset(read_table(spark, f"{db}.t")) == to_multiset(
        people(spark, BASE_RECORD, NULL_SALARY_RECORD)
    )


def test_two_streams_can_write_to_same_table_sequentially(spark, db, tmp_path):
    for source in ("north", "south"):
        write_parquet_file(
            tmp_path / source / "a.parquet", PEOPLE_SCHEMA, [BASE_RECORD]
        )
        stream = landing.stream_files(spark, str(tmp_path / source), PEOPLE_SCHEMA)
        ingest.ingest(stream, f"{db}.t", str(tmp_path / f"{source}-checkpoint"))
    assert read_table(spark, f"{db}.t").count() == 2


def test_monthly_headcount_updates_incrementally_from_text_files(spark, db, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, text in (
        ("a.csv", "1,a,2,b,2024,2\nbroken\n"),
        ("b.csv", "1,a,2,b,2024,2\n2,a,2,b,2022,1\n"),
    ):
        (tmp_path / "raw" / name).write_text(text)
        lines = landing.stream_files(
            spark, str(tmp_path / "raw"), "line string", "text"
        )
        summaries.update_monthly_headcount(
            lines, f"{db}.t", str(tmp_path / "checkpoint")
        )
    assert to_multiset(read_table(spark, f"{db}.t")) == to_multiset(
        [(2024, 2, 2), (2022, 1, 1)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", ["latest", "daily intake"])
def test_micro_batch_rewrites_only_affected_partitions(run, tmp_path, name):
    write_landing_file(tmp_path / "landing", "many", 1, [{"id": n} for n in range(100)])
    run(JOBS[name])
    mtimes_before = get_file_mtimes(tmp_path / "db/t")
    write_landing_file(tmp_path / "landing", "one", 2, [BASE_RECORD])
    run(JOBS[name])
    assert len(mtimes_before.items() - get_file_mtimes(tmp_path / "db/t").items()) == (
        name == "latest"
    )
