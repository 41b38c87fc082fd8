"""The low-quality texts in this file are intentionally corrupted test data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stowhouse.llm.bpe import decode_documents
from stowhouse.llm.queries import load_default_vocabulary
from stowhouse.session import create_local_df
from stowhouse.sources.storage import materialize
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset


def write_data_folder(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (n, f"{text(n, 150)}\nShare this page" + "\n" * (n % 2), "ab"[n % 2])
        for n in range(100)
    ]
    rows += [(n, "$$$ ".join(random_words(n, 100)), "a") for n in range(100, 140)]
    rows += [
        (200, rows[7][1], "a"),
        (201, " ".join(replace_random_words(random_words(8, 150), 1, 1)), "b"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, rows, [(n, int(n < 100)) for n in range(140)]
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, filtered_df, line_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        results
    )

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert set(collect_by_doc_id(filtered_df)) == {*range(100), 200, 201}
    assert (
        line_deduped_df.filter("text LIKE '%Share%' OR n_chars != length(text)").count()
        == 1
    )
    assert set(collect_by_doc_id(near_deduped_df)) == set(range(100))
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 500 / 7, "b": 200 / 7}, abs=1.5
    )
    decoded_df = decode_documents(encoded_df, load_default_vocabulary())
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        mixed_df.select("doc_id", "text")
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_run_without_labels(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows, []))
    assert (
        result_df.filter("n_tokens > 0").count()
        == result_df.count()
        >= min(len(rows), 1)
    )


def test_large_near_duplicate_cluster_is_reduced_to_one_document(spark):
    shared_lines = [text(n, 30) for n in range(20)]
    docs_df = make_documents_df(
        spark, [(n, "\n".join([*shared_lines, text(f"own{n}", 8)])) for n in range(12)]
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, ""))
    assert [(row.doc_id, len(row.text.split())) for row in docs_df.collect()] == [
        (0, 608)
    ]


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    training_rows = [
        (n, text(n, 40 + n) if n < 60 else "$$$ " * (n % 4), "a") for n in range(120)
    ]
    data_dir = write_data_folder(
        spark, tmp_path, training_rows, [(n, int(n < 60)) for n in range(120)]
    )
    edge_case_df = make_documents_df(spark, edge_case_rows()).withColumn(
        "n_removed_lines", F.lit("the caller's")
    )
    stages = dict(corpus_pipeline.STAGES)

    def count_by_doc_id(df):
        assert df.dtypes == edge_case_df.dtypes
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    combined_df = edge_case_df.union(
        make_documents_df(spark, training_rows).withColumn("n_removed_lines", F.lit(""))
    )
    filtered_counts = count_by_doc_id(
        stages["quality_classifier"](spark, combined_df, data_dir)
    )
    assert [
        filtered_counts[doc_id] for doc_id in (9000, 9001, 9002, 9050, 9051, None)
    ] == [0, 0, 0, 2, 1, 1]
    assert to_multiset(
        stages["line_dedup"](spark, edge_case_df, data_dir)
    ) == to_multiset(edge_case_df)
    assert count_by_doc_id(
        stages["near_dedup"](spark, edge_case_df, data_dir)
    ) == count_by_doc_id(edge_case_df)
    mixed_counts = count_by_doc_id(
        stages["source_mixing"](spark, edge_case_df, data_dir)
    )
    assert [
        mixed_counts[doc_id] for doc_id in (9000, 9001, 9002, 9004, 9005, 9050, 9051)
    ] == [0, 0, 0, 3, 1, 6, 3]
    decoded_df = decode_documents(
        stages["bpe_encoding"](spark, edge_case_df, data_dir), load_default_vocabulary()
    )
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        (doc_id, content or "") for doc_id, content, _ in edge_case_rows()
    )
