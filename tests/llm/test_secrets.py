"""All credentials in this file are fake test data."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stowhouse.llm.queries import read_table, secret_spans
from stowhouse.llm.secrets import (
    ALPHABET,
    SECRET_KINDS,
    find_secrets,
    train_randomness_model,
    build_weakly_labelled_samples,
)
from stowhouse.session import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import to_multiset

SECRET_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark):
    corpus = make_documents_df(
        spark, [(n, text(n, 200).replace("é", "e")) for n in range(200)]
    )
    return train_randomness_model(build_weakly_labelled_samples(corpus))


def reference_secret_spans(content, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_RULES
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))))


def test_pattern_spans_match_reference(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "AB12CD34",
        "0123abcd" * 2,
    ]
    fragments += ["😀", " ", "\n", "short", "token=a"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows += [(500, f'token = "{"ab12" * 10}" ' * 3000), *edge_case_rows()]
    results = find_secrets(make_documents_df(spark, rows), model).collect()
    pattern_spans = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.secrets if span.kind != "random"),
        )
        for row in results
    ]
    assert to_multiset(pattern_spans) == to_multiset(
        (row[0], reference_secret_spans(row[1])) for row in rows
    )


def test_detects_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
        )
        for _ in range(200)
    ]
    identifiers = [
        "_".join(random_words(f"name{n}", 8)).replace("é", "e") for n in range(100)
    ]
    identifiers += [name.title().replace("_", "") for name in identifiers]
    results = collect_by_doc_id(
        find_secrets(
            make_documents_df(
                spark,
                [(n, f"é {value}.") for n, value in enumerate(keys + identifiers)],
            ),
            model,
        )
    )
    hits = [
        [tuple(span) for span in results[n].secrets] == [("random", 2, 2 + len(key))]
        for n, key in enumerate(keys)
    ]
    assert sum(hits) >= 196
    assert sum(bool(results[n].secrets) for n in range(200, 400)) <= 2


def test_training_phrases_are_sampled_across_whole_document(spark):
    phrases = [
        f"word {a}{b} here"
        for a in string.ascii_lowercase
        for b in string.ascii_lowercase
    ]
    docs = make_documents_df(spark, [(1, ". ".join(phrases))])

    def get_sampled_indices(**limits):
        values = {
            row.value for row in build_weakly_labelled_samples(docs, **limits).collect()
        }
        return [
            n for n, phrase in enumerate(phrases) if phrase.replace(" ", "_") in values
        ]

    indices = get_sampled_indices()
    assert len(indices) == 12 and indices[0] < len(phrases) / 2 < indices[-1]
    assert len(get_sampled_indices(phrases_per_document=100)) == 100


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, sample_dir):
    secrets_df = find_secrets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), model
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        secrets_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_table_trains_neutral_model(spark, caplog):
    empty_df = make_documents_df(spark, [])
    neutral_model = train_randomness_model(build_weakly_labelled_samples(empty_df))
    assert not any(neutral_model.log_ratios) and "no samples" in caplog.text
    assert find_secrets(empty_df, neutral_model).collect() == []


def test_scores_match_reference_markov_chains(spark):
    rng = random.Random(0)
    samples = {
        ("".join(rng.choices(ALPHABET[: 66 if n % 2 else 9], k=20)), bool(n % 2))
        for n in range(200)
    }
    transitions = Counter(
        (is_random, *pair) for value, is_random in samples for pair in pairwise(value)
    )

    def log_prob(is_random, first, second):
        return math.log(
            (transitions[is_random, first, second] + 0.5)
            / sum(transitions[is_random, first, c] + 0.5 for c in ALPHABET)
        )

    model = train_randomness_model(
        create_local_df(spark, samples, "value string, is_random boolean")
    )
    values_df = create_local_df(
        spark, [["ab"], ["abcabc_hig"], ["Zx9+/-Qa"]], "value string"
    )
    for value, score in values_df.select(
        "value", model.score(F.col("value"))
    ).collect():
        ratios = [
            log_prob(True, *pair) - log_prob(False, *pair) for pair in pairwise(value)
        ]
        assert score == pytest.approx(sum(ratios) / len(ratios), abs=1e-4)


def test_detects_keys_in_non_latin_corpus_with_configurable_min_length(spark):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=12 if n % 2 else 32)
        )
        for n in range(100)
    ]
    docs = make_documents_df(
        spark, [(n, f"это ключ {key} для примера") for n, key in enumerate(keys)]
    )
    model = train_randomness_model(build_weakly_labelled_samples(docs))
    assert 49 <= find_secrets(docs, model).filter("size(secrets) = 1").count() <= 50
    assert (
        find_secrets(docs, model, shortest=12).filter("size(secrets) = 1").count() >= 95
    )
    identifiers = [
        "calculate_monthly_interest",
        "AbstractConnectionPoolFactory",
        "docs/getting-started/installation",
    ]
    assert (
        find_secrets(make_documents_df(spark, list(enumerate(identifiers))), model)
        .filter("size(secrets) > 0")
        .isEmpty()
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    results = collect_by_doc_id(secret_spans(spark, sample_dir))
    for doc_id, content in (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = [
            ":".join(map(str, span))
            for span in reference_secret_spans(content, whole_matches=True)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in SECRET_KINDS[:3]
        ]
        assert results[doc_id][1:5] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:assign|access|hex)[^,]*", results[doc_id].spans) == spans


def test_report_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = [
        ("😀 PassWord = 'hunter22'", (1, 0, 0), "assign:2:22"),
        ("password=seven77 token=token: abcdefgh", (0, 0, 0), ""),
        (f"api_key={'0a' * 16}", (1, 0, 1), "assign:0:40,hex:8:40"),
        (
            f'AKIA{"Z" * 12} "secret": "AKIA{"Z" * 12}"',
            (1, 2, 0),
            "access:0:16,assign:18:44,access:28:44",
        ),
        (f"{'f' * 31}apikey:abcdefgh", (1, 0, 1), "hex:0:32,assign:31:46"),
        (None, (0, 0, 0), ""),
    ]
    make_documents_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_doc_id(secret_spans(spark, str(tmp_path)))
    for n, (_, counts, spans) in enumerate(cases):
        assert results[n][1:5] == (*counts, sha256(spans.encode()).hexdigest())
        assert (
            ",".join(re.findall(r"(?:assign|access|hex)[^,]*", results[n].spans))
            == spans
        )


def test_whole_matches_extends_assignment_spans_and_preserves_random_spans(
    spark, model
):
    rng = random.Random(3)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    fragments = [
        "token",
        "API_KEY",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD34",
        "0123abcd" * 2,
        "😀",
        " ",
        "token=a",
        key,
    ]
    rows = [
        (0, f"token={key} {key}"),
        *((n, "".join(rng.choices(fragments, k=60))) for n in range(1, 200)),
    ]
    value_only, whole_match = (
        collect_by_doc_id(
            find_secrets(make_documents_df(spark, rows), model, whole_matches=enabled)
        )
        for enabled in (False, True)
    )
    assert [tuple(span) for span in whole_match[0].secrets] == [
        ("assign", 0, 38),
        ("random", 39, 71),
    ]
    for n, content in rows:
        spans = [
            *reference_secret_spans(content, whole_matches=True),
            *(tuple(s) for s in value_only[n].secrets if s.kind == "random"),
        ]
        assert [tuple(span) for span in whole_match[n].secrets] == sorted(
            spans, key=lambda s: (s[1], SECRET_KINDS.index(s[0]))
        )
