"""Tests for CSV, text and landing file I/O, Parquet footer validation, and sorted output."""

import csv
import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowhouse.errors import SchemaMismatchError, WarehouseError
from stowhouse.operators.layout import read_sorted, take_rows, write_sorted
from stowhouse.queries import loads, quality
from stowhouse.queries.workspace import read_dataset
from stowhouse.schemas import EMPLOYEES_SCHEMA
from stowhouse.session import create_local_df, session_settings
from stowhouse.sources import landing
from stowhouse.sources.csv import read_csv, write_csv
from stowhouse.sources.parquet import validate_folder_schema
from stowhouse.sources.storage import scratch_folder, get_shared_folder
from stowhouse.sources.text import read_lines
from tests.support import INF, NAN, to_multiset, write_parquet_file


def test_csv_round_trip_preserves_arbitrary_strings_and_doubles(spark, tmp_path):
    # Fuzz the round trip with synthetic strings full of special characters.
    rng = random.Random(8)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
    ]
    tokens += ["\\N", "null", "é🗂", "a"]

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(5)))
        )

    numbers = [None, NAN, INF, -INF, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [
        (random_text(), rng.choice(numbers), random_text(), random_text())
        for _ in range(6000)
    ] + [("x" * 100_000, None, None, "")]
    df = create_local_df(spark, rows, "a string, x double, b string, c string")
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(rows)


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    rows = [
        ("a",),
        (None,),
        ("",),
        (" ",),
        (None,),
        ("\\N",),
        ("\\\\N",),
        ("N",),
        ("\\N\n",),
    ]
    df = create_local_df(spark, rows, "only string")
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(rows)


def test_each_part_file_is_standard_csv_with_header(spark, tmp_path):
    df = create_local_df(
        spark, [(1, 'say "hi",\nthen go\\'), (2, " padded ")], "id int, note string"
    )
    write_csv(df.repartition(2), str(tmp_path / "out"))
    records = []
    for file in (tmp_path / "out").glob("part-*"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["id", "note"]
        records += data_rows
    assert sorted(records) == [["1", 'say "hi",\nthen go\\'], ["2", " padded "]]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "big 100%.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "small.csv": ["a", "b"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = to_multiset(read_lines(spark, str(tmp_path)))
    assert actual == to_multiset(
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, start=1)
    )


def test_read_landing_derives_missing_provenance_from_file_metadata(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a b+1%.parquet", EMPLOYEES_SCHEMA, [{"id": 7}, {"id": 8}]
    )
    os.utime(tmp_path / "a b+1%.parquet", (0, 86400))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = landing.read_landing(spark, str(tmp_path), EMPLOYEES_SCHEMA).select(
            "file_name", "row_no", "file_time", "id"
        )
        assert to_multiset(df) == to_multiset(
            ("a b+1%.parquet", n, datetime(1970, 1, 2), 6 + n) for n in (1, 2)
        )


def test_manifest_includes_empty_files(spark, tmp_path):
    row_counts = {"a b+1%.parquet": 2, "é 0%41.parquet": 0}
    assert landing.build_landing_manifest(spark, str(tmp_path)).collect() == []
    for name, count in row_counts.items():
        write_parquet_file(tmp_path / name, EMPLOYEES_SCHEMA, [{"id": 7}] * count)
    expected = [
        (name, count, (tmp_path / name).stat().st_size)
        for name, count in row_counts.items()
    ]
    assert to_multiset(
        landing.build_landing_manifest(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_manifest_lists_every_archived_file(spark, data_dir):
    expected = Counter(
        row.file_name
        for row in read_dataset(spark, data_dir, "people_landing").collect()
    )
    manifest = loads.input_manifest(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in manifest) == to_multiset(expected.items())
    assert all(row.size_bytes > 0 for row in manifest)


def test_replay_writes_one_file_per_name_regardless_of_size(spark, tmp_path):
    archive_df = spark.range(600_010, numPartitions=4).selectExpr(
        "IF(id < 10, 'small', 'large') AS file_name", "id AS row_no"
    )
    landing.replay_archive_once(archive_df, str(tmp_path))
    assert pq.read_metadata(tmp_path / "large").num_rows == 600_000
    expected = [
        (name, count, (tmp_path / name).stat().st_size)
        for name, count in (("large", 600_000), ("small", 10))
    ]
    assert to_multiset(
        landing.build_landing_manifest(spark, str(tmp_path))
    ) == to_multiset(expected)


def test_files_with_same_name_in_different_subfolders_are_distinct(spark, tmp_path):
    for name, count in (
        ("north/a b.parquet", 1),
        ("south/a b.parquet", 1),
        ("south/none.parquet", 0),
    ):
        write_parquet_file(tmp_path / name, EMPLOYEES_SCHEMA, [{"id": 7}] * count)
    expected = [("north/a b.parquet", 1), ("south/a b.parquet", 1)]
    assert to_multiset(
        landing.read_landing(spark, str(tmp_path), EMPLOYEES_SCHEMA).select(
            "file_name", "row_no"
        )
    ) == to_multiset(expected)
    manifest_df = landing.build_landing_manifest(spark, str(tmp_path)).drop(
        "size_bytes"
    )
    assert to_multiset(manifest_df) == to_multiset(
        [*expected, ("south/none.parquet", 0)]
    )


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [
        ("id bigint, name string, age int, city string, year int", "month is missing"),
        (
            "id string, name string, age int, city string, year int, month int",
            "id is string, not bigint",
        ),
        (
            "id bigint, name string, age int, city string, year int, month int, x int",
            "x is not expected",
        ),
    ],
)
def test_schema_validation_detects_single_mismatched_file(
    spark, tmp_path, layout, complaint
):
    write_parquet_file(tmp_path / "a.parquet", EMPLOYEES_SCHEMA, [{"id": 1}])
    write_parquet_file(
        tmp_path / "z.parquet", StructType(EMPLOYEES_SCHEMA.fields[::-1]), [{"id": 2}]
    )
    validate_folder_schema(spark, str(tmp_path), EMPLOYEES_SCHEMA)
    write_parquet_file(tmp_path / "m 5%.parquet", StructType.fromDDL(layout), [{}])
    with pytest.raises(SchemaMismatchError, match=f"m 5%.parquet: {complaint}"):
        validate_folder_schema(spark, str(tmp_path), EMPLOYEES_SCHEMA)


def test_sort_people_numbers_rows_in_sort_order(spark, data_dir):
    def sort_key(row):
        return [(value is not None, value or "") for value in (row.country, row.gender)]

    rows = sorted(
        loads.sort_people(spark, data_dir).collect(), key=lambda row: row.row_position
    )
    assert [row.row_position for row in rows] == list(range(1, len(rows) + 1))
    assert [sort_key(row) for row in rows] == sorted(map(sort_key, rows))
    source_df = read_dataset(spark, data_dir, "people").select(
        "id", "country", "gender", "salary"
    )
    assert to_multiset(row[1:] for row in rows) == to_multiset(source_df)


def test_write_sorted_preserves_global_order_and_splits_skewed_key(spark, tmp_path):
    spark.range(8000).selectExpr("IF(id % 4 > 0, 500, id % 1000) AS k").write.parquet(
        str(tmp_path / "in")
    )
    source_df = spark.read.parquet(str(tmp_path / "in"))
    write_sorted(source_df, ["k"], str(tmp_path / "out"))
    keys_per_file = [
        pq.read_table(file)["k"].to_pylist()
        for file in sorted((tmp_path / "out").glob("part-*"))
    ]
    keys_in_file_order = [key for file_keys in keys_per_file for key in file_keys]
    assert keys_in_file_order == sorted(row.k for row in source_df.collect())
    assert max(map(len, keys_per_file)) < 4000
    assert to_multiset(
        read_sorted(spark, str(tmp_path / "out"), source_df.schema)
    ) == to_multiset(enumerate(keys_in_file_order, start=1))


@pytest.mark.parametrize("count", [1, 50, 51, 75, 85, 1000])
def test_take_rows_returns_requested_number_of_distinct_rows(spark, tmp_path, count):
    for start, size in ((0, 10), (100, 50), (200, 25)):
        records = [{"id": start + n} for n in range(size)]
        write_parquet_file(
            tmp_path / f"f {start}.parquet", EMPLOYEES_SCHEMA, records, row_group_size=7
        )
    ids = [
        row.id for row in take_rows(spark.read.parquet(str(tmp_path)), count).collect()
    ]
    assert len(ids) == len(set(ids)) == min(count, 85)


def test_preview_returns_subset_of_source_rows(spark, data_dir):
    source_rows = to_multiset(
        read_dataset(spark, data_dir, "people").select("id", "email", "country")
    )
    preview_rows = to_multiset(quality.preview_people(spark, data_dir))
    assert preview_rows.total() == min(10, source_rows.total())
    assert preview_rows <= source_rows


def test_clustering_puts_each_country_in_one_partition(spark, data_dir):
    report = quality.cluster_by_country(spark, data_dir).collect()
    expected_df = (
        read_dataset(spark, data_dir, "people")
        .groupBy("country")
        .agg(F.count("*"), F.lit(1))
    )
    assert to_multiset(row[:3] for row in report) == to_multiset(expected_df)
    for row in report:
        assert row.split_rows == sum(
            other.row_count for other in report if other.split_id == row.split_id
        )


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    with scratch_folder(spark, "test") as folder:
        assert Path(folder).parent == Path(get_shared_folder(spark))
        (Path(folder) / "file").touch()
    assert not Path(folder).exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session)
