"""Tests for event-time streaming jobs, with incremental file arrivals and injected failures."""

import random
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stowhouse.errors import WarehouseError
from stowhouse.schemas import LANDED_PEOPLE_SCHEMA, PEOPLE_SCHEMA
from stowhouse.sources.landing import stream_landing
from stowhouse.sources.storage import Storage
from stowhouse.streaming import bursts, closing, corrections
from stowhouse.warehouse import rewrites
from stowhouse.warehouse.catalog import read_table
from tests.support import to_multiset, get_file_mtimes, stop_at, write_parquet_file

START = datetime(2025, 3, 1)
TICK = timedelta(microseconds=1)


def time_at_hour(hours):
    return START + timedelta(hours=hours)


class LandingFeed:
    """A streaming source backed by a landing folder that tests write to one file at a time."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.stream = stream_landing(spark, str(folder), PEOPLE_SCHEMA)
        self.sent = []
        self._folder, self._numbers = folder, count()

    def send(self, *records):
        file_name = f"{self._folder.name}-{next(self._numbers)}"
        records = [
            record if isinstance(record, dict) else {"file_time": record}
            for record in records
        ]
        rows = [
            record | {"file_name": file_name, "row_no": n}
            for n, record in enumerate(records, start=1)
        ]
        write_parquet_file(self._folder / file_name, LANDED_PEOPLE_SCHEMA, rows)
        self.sent += rows


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFeed(spark, tmp_path / "landing")


def run_with_injected_failure(run_job, target, attribute, call_number=1):
    with stop_at(target, attribute, call_number, OSError), pytest.raises(
        StreamingQueryException
    ):
        run_job()


def test_daily_windows_close_once_evict_state_and_retain_late_rows(
    spark, db, feed, tmp_path
):
    job_args = f"{db}.days", f"{db}.late", str(tmp_path / "checkpoint")

    def run_job():
        closing.close_intake_days(feed.stream, *job_args)
        return {
            row[0]: tuple(row[1:])
            for row in closing.reconcile_intake_counts(spark, *job_args).collect()
        }

    march_1, march_2, march_4, march_5 = (date(2025, 3, day) for day in (1, 2, 4, 5))
    historical_counts = {date(1931, 5, 6): (1, 0, True)}
    feed.send(time_at_hour(1), time_at_hour(96) - TICK, datetime(1931, 5, 6, 7))
    assert run_job() == historical_counts | {
        march_1: (1, 0, False),
        march_4: (1, 0, False),
    }
    feed.send(time_at_hour(2), time_at_hour(96))
    assert run_job() == historical_counts | {
        march_1: (2, 0, True),
        march_4: (1, 0, False),
        march_5: (1, 0, False),
    }
    closed_mtimes = get_file_mtimes(tmp_path / "db/days")

    feed.send(
        time_at_hour(24) - TICK, time_at_hour(24), time_at_hour(-30), time_at_hour(120)
    )
    run_with_injected_failure(run_job, closing, "append_once", 2)
    counts = run_job()
    assert (counts[march_1], counts[march_2], counts[date(2025, 2, 27)]) == (
        (2, 1, True),
        (1, 0, True),
        (0, 1, True),
    )
    assert sum(accepted + late for accepted, late, _ in counts.values()) == len(
        feed.sent
    )
    assert to_multiset(
        read_table(spark, job_args[1]).select("file_name", "row_no")
    ) == to_multiset([("landing-2", 1), ("landing-2", 3)])
    assert sorted(
        row.intake_date.day
        for row in closing.read_open_day_totals(spark, job_args[2]).collect()
    ) == [4, 5, 6]
    assert closed_mtimes.items() <= get_file_mtimes(tmp_path / "db/days").items()


def test_counts_reconcile_when_backlog_spans_multiple_micro_batches(
    spark, db, feed, tmp_path
):
    for hours in (200, 1, 400, 250):
        feed.send(time_at_hour(hours))
    job_args = f"{db}.days", f"{db}.late", str(tmp_path / "checkpoint")
    closing.close_intake_days(
        stream_landing(
            spark, str(tmp_path / "landing"), PEOPLE_SCHEMA, bytes_per_batch=1
        ),
        *job_args,
    )
    assert [
        row.accepted_rows + row.late_rows
        for row in closing.reconcile_intake_counts(spark, *job_args).collect()
    ] == [1] * 4


def test_late_file_merges_two_bursts_without_reading_other_periods(
    spark, db, feed, tmp_path
):
    def run_job():
        bursts.update_bursts(feed.stream, f"{db}.bursts", str(tmp_path / "checkpoint"))
        return to_multiset(read_table(spark, f"{db}.bursts"))

    feed.send(time_at_hour(-2000))
    feed.send(time_at_hour(0), time_at_hour(12), time_at_hour(12), time_at_hour(36))
    feed.send(time_at_hour(48) + TICK)
    oldest_burst = (time_at_hour(-2000), time_at_hour(-2000), 1, 1)
    latest_burst = (time_at_hour(48) + TICK, time_at_hour(48) + TICK, 1, 1)
    assert run_job() == to_multiset(
        [
            oldest_burst,
            (time_at_hour(0), time_at_hour(12), 1, 3),
            (time_at_hour(36), time_at_hour(36), 1, 1),
            latest_burst,
        ]
    )

    # Deliberately corrupt the oldest period so that reading it would fail the run.
    min((tmp_path / "db/bursts_files").rglob("part-*")).write_bytes(b"made-up damage")
    feed.send(time_at_hour(24))
    run_with_injected_failure(run_job, rewrites, "_rename", 2)
    assert run_job() == to_multiset(
        [oldest_burst, (time_at_hour(0), time_at_hour(36), 2, 5), latest_burst]
    )


def reference_correction_join(incomplete_rows, complete_rows):
    for row in incomplete_rows:
        matches = [
            (candidate["file_time"], candidate["file_name"], candidate["row_no"])
            for candidate in complete_rows
            if row["id"]
            and candidate["id"] == row["id"]
            and timedelta(0)
            <= candidate["file_time"] - row["file_time"]
            <= timedelta(7)
        ]
        yield row["file_name"], row["row_no"], row["id"], len(matches), *min(
            matches, default=(None,) * 3
        )[1:]


def test_correction_join_matches_batch_join_when_either_stream_lags(
    spark, db, tmp_path
):
    rng = random.Random(0)
    feeds = [LandingFeed(spark, tmp_path / name) for name in ("incomplete", "complete")]
    join = corrections.CorrectionJoin(
        spark, f"{db}.matched", str(tmp_path / "checkpoint")
    )

    def send_random_rows(feed_index, first_day, last_day):
        days = [first_day, last_day, *rng.choices(range(first_day, last_day + 1), k=40)]
        feeds[feed_index].send(
            *(
                {
                    "id": rng.choice([None, 1, 1, 1, rng.randint(2, 20)]),
                    "file_time": time_at_hour(24 * day),
                }
                for day in days
            )
        )

    def run_job():
        join.advance(*(feed.stream for feed in feeds))

    send_random_rows(0, 0, 12)
    run_job()
    assert read_table(spark, join.table).isEmpty()
    send_random_rows(1, 0, 30)
    run_with_injected_failure(run_job, Storage, "write_text")
    with pytest.raises(WarehouseError, match="stopped"):
        join.finish()
    run_job()
    finalized_rows = [
        row for row in feeds[0].sent if row["file_time"] < time_at_hour(24 * 5)
    ]
    assert to_multiset(read_table(spark, join.table)) == to_multiset(
        reference_correction_join(finalized_rows, feeds[1].sent)
    )

    send_random_rows(0, 12, 40)
    send_random_rows(1, 30, 35)
    expected = to_multiset(reference_correction_join(feeds[0].sent, feeds[1].sent))
    feeds[1].send({"id": 1, "file_time": time_at_hour(24 * 29)})
    run_with_injected_failure(run_job, corrections, "accumulate")
    run_job()
    assert to_multiset(join.so_far()) == expected
    assert to_multiset(read_table(spark, join.late)) == to_multiset(
        [("complete-2", 1, 1, True)]
    )
    assert read_table(spark, join.held).isEmpty()
    assert read_table(spark, join.waiting).count() == sum(
        row["file_time"] >= time_at_hour(24 * 28) for row in feeds[0].sent
    )

    for _ in range(2):
        join.finish()
    assert (
        to_multiset(read_table(spark, join.table))
        == to_multiset(join.so_far())
        == expected
    )
    assert not get_file_mtimes(tmp_path / "db/matched_waiting") and not get_file_mtimes(
        tmp_path / "db/matched_matches"
    )
