"""Tests for ingesting malformed input. All files, lines and dates are synthetic, and many are deliberately corrupt."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from stowhouse import cli
from stowhouse.errors import DataValidationError, SchemaMismatchError
from stowhouse.operators.dates import parse_dates
from stowhouse.plans import intake, loading
from stowhouse.plans.json_people import NESTED_PERSON_SCHEMA, load_json_people
from stowhouse.schemas import LANDED_PEOPLE_SCHEMA, PEOPLE_SCHEMA
from stowhouse.session import create_local_df
from stowhouse.sources.json_lines import parse_json_lines
from stowhouse.sources.landing import build_landing_manifest
from stowhouse.sources.parquet import validate_folder_schema
from stowhouse.warehouse import writers
from stowhouse.warehouse.catalog import create_table, read_table
from tests.support import INF, SimulatedCrash, to_multiset, stop_at, write_parquet_file

ID_SCHEMA = StructType([PEOPLE_SCHEMA["id"]])


def upload(path, corrupt=lambda content: content):
    write_parquet_file(
        path, ID_SCHEMA, [{"id": n} for n in range(300)], row_group_size=100
    )
    path.write_bytes(corrupt(path.read_bytes()))


def without_last_row_group(content):
    offset = (
        pq.read_metadata(pa.BufferReader(content))
        .row_group(2)
        .column(0)
        .dictionary_page_offset
    )
    return content[:offset] + bytes(200) + content[offset + 200 :]


@pytest.fixture
def load(spark, db, tmp_path):
    create_table(
        spark,
        f"{db}.t",
        StructType.fromDDL("file_name string, id bigint, load_run int"),
    )
    return lambda: intake.load_valid_files(
        spark, str(tmp_path / "landing"), f"{db}.t", f"{db}.files"
    )


def test_invalid_files_are_logged_left_unmodified_and_loaded_after_reupload(
    spark, db, tmp_path, load
):
    landing_dir = tmp_path / "landing"
    upload(landing_dir / "good")
    upload(landing_dir / "cut", lambda content: content[: len(content) // 2])
    upload(landing_dir / "north/no bytes 100%", lambda content: b"")
    upload(landing_dir / "zeroed", without_last_row_group)
    pq.write_table(
        pa.table({"id": pa.array([1], pa.uint32())}), landing_dir / "unsigned"
    )
    pq.write_table(pa.table([[1], [2]], ["id", "id"]), landing_dir / "twice")
    original_contents = {
        file: file.read_bytes() for file in landing_dir.rglob("*") if file.is_file()
    }

    assert load() == (1, 5)
    reasons = {
        row.file_name: row.reason.partition(":")[0]
        for row in intake.get_unresolved_rejections(spark, f"{db}.files").collect()
    }
    expected_unresolved = {
        "zeroed": "is damaged",
        "unsigned": "is uint32, not bigint",
        "twice": "occurs twice",
    }
    assert reasons == expected_unresolved | {
        "cut": "is damaged",
        "north/no bytes 100%": "is empty",
    }
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert load() == (0, 0)

    for name in ("good", "cut", "north/no bytes 100%"):
        upload(landing_dir / name)
    assert load() == (2, 0)
    counts_df = read_table(spark, f"{db}.t").groupBy("file_name", "load_run").count()
    assert to_multiset(counts_df) == to_multiset(
        [("good", 1, 300), ("cut", 2, 300), ("north/no bytes 100%", 2, 300)]
    )
    assert {
        row.file_name
        for row in intake.get_unresolved_rejections(spark, f"{db}.files").collect()
    } == set(expected_unresolved)
    with pytest.raises(SchemaMismatchError):
        validate_folder_schema(spark, str(landing_dir), ID_SCHEMA)


@pytest.mark.parametrize(
    ("step", "call"),
    [("move_files", 1), ("_write_like", 2), ("move_files", 2), ("move_files", 3)],
)
def test_interrupted_multi_step_load_ingests_each_file_exactly_once(
    spark, db, tmp_path, load, monkeypatch, step, call
):
    monkeypatch.setattr(intake, "FILES_PER_STEP", 2)
    for name in "ab":
        upload(tmp_path / "landing" / name)
    with stop_at(writers, step, call), pytest.raises(SimulatedCrash):
        load()
    upload(tmp_path / "landing/c")
    load()
    assert to_multiset(
        read_table(spark, f"{db}.t").groupBy("file_name").count()
    ) == to_multiset((name, 300) for name in "abc")
    assert to_multiset(
        read_table(spark, f"{db}.files").filter("status = 'loaded'").select("file_name")
    ) == to_multiset("abc")


def test_manifest_uses_physical_file_name_instead_of_file_name_column(spark, tmp_path):
    for name in ("a.parquet", "resent.parquet"):
        write_parquet_file(
            tmp_path / name, LANDED_PEOPLE_SCHEMA, [{"file_name": "a.parquet"}]
        )
    assert to_multiset(
        build_landing_manifest(spark, str(tmp_path)).drop("size_bytes")
    ) == to_multiset([("a.parquet", 1), ("resent.parquet", 1)])


def test_json_lines_are_strictly_validated(spark):
    malformed_lines = [
        "",
        " ",
        "null",
        '{"id": 1',
        '{"id": 1} x',
        "{}, {}",
        "{}] [",
        "{'id': 1}",
        '{"id": 01}',
        '{"id": 1, "id": 2}',
    ]
    expected_reasons = dict.fromkeys(
        [*malformed_lines, '{"job": {"salary": NaN}}'], "the line is not valid JSON"
    ) | {
        "[{}]": "the line is not an object",
        '{"id": "7", "gender": 1}': "id is not bigint; gender is not string",
        '{"id": 1.5}': "id is not bigint",
        '{"id": 9223372036854775808}': "id is not bigint",
        '{"name": "Ann", "contacts": {}}': "name is not an object; contacts is not a list",
        '{"job": {"salary": "12"}}': "job/salary is not double",
        '{"contacts": [{}, {"value": true}, 3]}': "contacts/1/value is not string; contacts/2 is not an object",
        ' {"id": null, "name": {}, "contacts": [null], "job": {"salary": 12}} ': None,
    }
    parsed_df = parse_json_lines(
        create_local_df(spark, ([line] for line in expected_reasons), "line string"),
        StructType.fromDDL(NESTED_PERSON_SCHEMA),
    )
    assert {row.line: row.reason for row in parsed_df.collect()} == expected_reasons


def test_json_lines_are_loaded_with_unknown_keys_or_quarantined_exactly_once(
    spark, db, tmp_path
):
    contacts = [
        {"kind": "email", "value": "a@example.test", "main": True},
        {"kind": "fax", "value": "0"},
    ]
    contacts += [{"kind": "email", "value": "b@example.test"}]
    extras = {"job/level": [1, {"a": None}], "ID": "x\n é", "": None}
    person = {
        "id": 2**63 - 1,
        "name": {"first": ""},
        "job": {"salary": "-Infinity", "level": 3},
        "contacts": contacts,
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_bytes(
        json.dumps(person | extras).encode()
        + b'\n{"id": "x"}\n{"country": "\xff"}\n{}\n'
    )
    load_args = str(tmp_path / "in"), f"{db}.people", f"{db}.people_rejects", "first"
    with stop_at(loading, "append_once", 2), pytest.raises(SimulatedCrash):
        load_json_people(spark, *load_args)
    assert load_json_people(spark, *load_args) == (2, 2)
    assert cli.main(["load-json", load_args[0], load_args[1], load_args[3]]) == 0

    populated_row, empty_row = (
        read_table(spark, f"{db}.people").orderBy("row_no").collect()
    )
    assert populated_row[:6] + (populated_row.salary,) == (
        "a.json",
        1,
        2**63 - 1,
        "",
        None,
        "a@example.test",
        -INF,
    )
    expected_extras = {
        "job~1level": extras["job/level"],
        "ID": extras["ID"],
        "": None,
        "job/level": 3,
        "contacts/0/main": True,
    }
    assert {
        path: json.loads(text) for path, text in populated_row.extras.items()
    } == expected_extras | {f"contacts/{n}": contacts[n] for n in (1, 2)}
    assert (empty_row.row_no, empty_row.id, empty_row.extras) == (4, None, {})
    rejects_df = read_table(spark, f"{db}.people_rejects").selectExpr(
        "line_no", "octet_length(line)", "reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(2, 11, "id is not bigint"), (3, 16, "the line is not UTF-8")]
    )

    (tmp_path / "in/b.json").write_text("{}")
    with pytest.raises(DataValidationError, match="5 lines"):
        load_json_people(spark, *load_args)


def test_day_month_order_is_inferred_per_file_and_separator(spark):
    cases = [
        *(("a", "25/12/1990", date(1990, 12, 25), "parsed"),) * 2,
        ("a", "12/25/1990", date(1990, 12, 25), "parsed"),
        ("a", " 3/9/1984 ", date(1984, 9, 3), "inferred"),
        ("a", "3.9.1984", None, "ambiguous"),
        ("b", "13/1/2000", date(2000, 1, 13), "parsed"),
        ("b", "1/13/2000", date(2000, 1, 13), "parsed"),
        ("b", "3/9/1984", None, "ambiguous"),
        ("b", "07.7.0001", date(1, 7, 7), "parsed"),
        (None, "2.29.2000", date(2000, 2, 29), "parsed"),
        (None, "03.09.1984", date(1984, 3, 9), "inferred"),
        ("c", "1582-10-10", date(1582, 10, 10), "parsed"),
        *(
            ("c", text, None, "impossible")
            for text in (
                "29.2.1900",
                "13/13/2000",
                "0/1/2000",
                "0000-01-01",
                "1984-13-01",
            )
        ),
        *(
            ("c", text, None, "unreadable")
            for text in (
                "1984-3-9",
                "3/9/84",
                "3/9.1984",
                "1984-03-09\n",
                "\t",
                "３/9/1984",
            )
        ),
        *(("c", text, None, "missing") for text in (None, "", "  ")),
    ]
    df = create_local_df(
        spark, (case[:2] for case in cases), "file string, born string"
    )
    assert to_multiset(parse_dates(df, "born", ["file"])) == to_multiset(cases)


def test_cli_runs_landing_folder_commands(spark, db, tmp_path, capsys):
    write_parquet_file(tmp_path / "in/a", PEOPLE_SCHEMA, [{"id": 1, "country": "A"}])
    landing_dir = str(tmp_path / "in")
    commands = [["screen", landing_dir, f"{db}.screened"]]
    commands += [
        [name, landing_dir, f"{db}.t{n}", str(tmp_path / name)]
        for n, name in enumerate(("close-days", "bursts", "watch-feeds"))
    ]
    commands += [
        [
            "match-corrections",
            landing_dir,
            landing_dir,
            f"{db}.matched",
            str(tmp_path / "matching"),
            "--ended",
        ]
    ]
    commands += [["history", landing_dir, f"{db}.versions", str(tmp_path / "history")]]
    commands += [
        ["as-of", landing_dir, f"{db}.versions", f"{db}.audit"],
        ["payroll", landing_dir, f"{db}.payroll"],
    ]
    assert [cli.main(command) for command in commands] == [0] * 8
    assert to_multiset(
        read_table(spark, f"{db}.audit").select("id", "prior_version_no")
    ) == to_multiset([(1, None)])
    assert "loaded=1, refused=0" in capsys.readouterr().out
    assert to_multiset(read_table(spark, f"{db}.matched")) == to_multiset(
        [("a", 1, 1, 1, "a", 1)]
    )
