"""Tests for shuffle-free joins on bucketed tables, within and across Spark applications."""

import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stowhouse import cli
from stowhouse.errors import SchemaMismatchError
from stowhouse.operators import skew
from stowhouse.operators.arrivals import classify_rows
from stowhouse.plans.previews import classify_staged, write_bucketed_staging
from stowhouse.schemas import PEOPLE_SCHEMA
from stowhouse.session import create_local_df
from stowhouse.warehouse.catalog import BucketSpec, describe_table, read_table
from stowhouse.warehouse.colocation import side_by_side
from stowhouse.warehouse.writers import append, save_table
from tests.support import (
    NAN,
    to_multiset,
    get_file_mtimes,
    people,
    get_physical_plan,
    write_parquet_file,
)

ID_BUCKET_SPEC = BucketSpec("id", 8)

SECOND_APP_SCRIPT = """
import sys
from stowhouse.operators.arrivals import classify_rows
from stowhouse.session import build_session
from stowhouse.warehouse.catalog import open_database
from stowhouse.warehouse.colocation import side_by_side

spark = build_session("local[2]", settings={"spark.sql.warehouse.dir": sys.argv[1] + "-unused"})
open_database(spark, "hr", sys.argv[1])
with side_by_side(spark, "hr.landed", "hr.stored") as opened:
    classified = classify_rows(*opened.tables, opened.key)
    classified.explain()
    print("resent:", classified.where("status = 'resent'").count())
"""


def records(seed, n_rows):
    """Generate skewed ``(id, title, salary)`` tuples in which ID 7 accounts for over a third of the rows."""
    rng = random.Random(seed)
    ids = (rng.choice([7, 7, None, *rng.sample(range(150), 2)]) for _ in range(n_rows))
    return [
        (
            person_id,
            rng.choice([None, "", "a", "A", f"t{rng.randrange(99)}"]),
            rng.choice([None, NAN, 1.0]),
        )
        for person_id in ids
    ]


def rows(spark, data):
    return create_local_df(
        spark, data, "id long, title string, salary double"
    ).repartition(5)


def reference_classify_rows(incoming, existing):
    for row in incoming:
        id_matches = [
            other for other in existing if row[0] is not None and other[0] == row[0]
        ]
        status = "resent" if row in id_matches else "revised" if id_matches else "new"
        yield *row, len(id_matches), "no_id" if row[0] is None else status


def classified(spark, db):
    return to_multiset(
        classify_staged(
            spark, f"{db}.landed", f"{db}.stored", ["id", "title", "salary"]
        )
    )


def test_classification_is_shuffle_free_and_read_only_across_applications(
    spark, db, tmp_path
):
    existing = records(0, 300)
    incoming = records(1, 200)
    save_table(rows(spark, existing), f"{db}.stored", bucketing=ID_BUCKET_SPEC)
    write_bucketed_staging(rows(spark, incoming), f"{db}.landed", f"{db}.stored")
    mtimes = get_file_mtimes(tmp_path / "db")
    expected = list(reference_classify_rows(incoming, existing))
    assert classified(spark, db) == to_multiset(expected)
    assert get_file_mtimes(tmp_path / "db") == mtimes and len(mtimes) == 16

    with side_by_side(spark, f"{db}.landed", f"{db}.stored") as colocated:
        in_process_plan = get_physical_plan(
            classify_rows(*colocated.tables, colocated.key)
        )
    command = [sys.executable, "-c", SECOND_APP_SCRIPT, str(tmp_path / "db")]
    subprocess_output = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert all(
        plan.count("SortMergeJoin") == 2 and "Exchange" not in plan
        for plan in (in_process_plan, subprocess_output)
    )
    assert (
        f"resent: {sum(row[-1] == 'resent' for row in expected)}\n" in subprocess_output
    )


def test_hot_key_is_written_and_joined_by_multiple_tasks(spark, db, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CROWD", 50)
    existing = records(0, 600)
    incoming = records(1, 400)
    for name, data in (("stored", existing), ("landed", incoming)):
        save_table(rows(spark, data), f"{db}.{name}", bucketing=ID_BUCKET_SPEC)
    hot_key_df = read_table(spark, f"{db}.stored").filter("id = 7")
    assert hot_key_df.select("_metadata.file_path").distinct().count() == 5
    with side_by_side(spark, f"{db}.landed", f"{db}.stored") as colocated:
        assert colocated.crowded == [7]
        plan = get_physical_plan(
            classify_rows(*colocated.tables, colocated.key, colocated.crowded)
        )
    # The three hot-key scans and the null-key scan are split by file; the three scans of all other keys are bucketed.
    assert (plan.count("Bucketed: false"), plan.count("Bucketed: true")) == (4, 3)
    assert classified(spark, db) == to_multiset(
        reference_classify_rows(incoming, existing)
    )


def test_rejects_tables_with_mismatched_bucketing(spark, db):
    df = rows(spark, records(0, 5))
    save_table(df, f"{db}.stored", bucketing=ID_BUCKET_SPEC)
    cases = [
        (df, None),
        (df, BucketSpec("id", 4)),
        (df.withColumn("id", F.col("id").cast("int")), ID_BUCKET_SPEC),
    ]
    for n, (other_df, bucketing) in enumerate(cases):
        save_table(other_df, f"{db}.other{n}", bucketing=bucketing)
        with pytest.raises(SchemaMismatchError, match="not bucketed alike"):
            classify_staged(spark, f"{db}.other{n}", f"{db}.stored", ["id"])


def test_cli_buckets_table_and_classifies_landing_directory(
    spark, db, tmp_path, capsys
):
    save_table(people(spark, {"id": 1}, {"id": 2}), f"{db}.people")
    write_parquet_file(
        tmp_path / "landing/a",
        PEOPLE_SCHEMA,
        [{"id": 1}, {"id": 2, "title": "Clerk"}, {"id": 3}],
    )
    assert cli.main(["classify", str(tmp_path / "landing"), f"{db}.people"]) == 1
    assert (
        cli.main(["bucket", f"{db}.people", "id"])
        == cli.main(["classify", str(tmp_path / "landing"), f"{db}.people"])
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert all(f"|a|{status}|1|" in output for status in ("new", "resent", "revised"))
