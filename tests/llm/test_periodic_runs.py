"""The repetitive texts in this file are synthetic test data."""

import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowhouse.llm import grammar
from stowhouse.llm.periodic_runs import collapse_periodic_runs
from stowhouse.llm.queries import (
    documents_without_periodic_runs,
    build_periodic_run_report,
    read_table,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_rows,
    random_words,
    split_words,
)
from tests.support import to_multiset


def reference_periodic_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for every run, by brute-force comparison of the words at each candidate period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def reference_report(doc_id, words):
    runs = reference_periodic_runs(words)
    remaining_words = remove_repeated_words(words, runs)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        sha256(text.encode()).hexdigest()
        for text in (serialized_runs, " ".join(remaining_words))
    )
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *digests,
        len(words) - len(remaining_words),
    )


def make_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices("abcé", k=rng.randint(1, 3))
    parts = [
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
        for _ in range(rng.randint(1, 3))
    ]
    return [
        word for part in parts for word in part[: len(part) - rng.randint(0, 1)]
    ] or ["a"]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), max_size=4),
    st.integers(2, 4),
)
def test_maximal_runs_match_brute_force(sequences, min_repeats):
    sequence_lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    runs = grammar.find_maximal_runs(
        np.array(sum(sequences, []), np.int64), sequence_lengths, 3, min_repeats
    )
    expected = [
        (offset + start, offset + start + length, period)
        for offset, sequence in zip(
            np.cumsum(sequence_lengths) - sequence_lengths, sequences
        )
        for start, length, period in reference_periodic_runs(sequence, 3, min_repeats)
    ]
    assert list(zip(*runs)) == expected


def test_re_pair_replaces_most_frequent_pair_and_compresses_repeats():
    rules = grammar.build_re_pair_grammar(
        np.array([0, 1, 2, 3, 1, 2, 4, 1, 2, 0, 1]), np.array([11])
    )
    most_common_rule = Counter(rules.use_rules.tolist()).most_common(1)[0][0]
    assert sorted(rules.use_starts[rules.use_rules == most_common_rule]) == [1, 4, 7]
    assert (
        len(
            grammar.build_re_pair_grammar(
                np.tile(np.arange(10), 1000), np.array([10_000])
            ).lengths
        )
        < 50
    )


def test_result_is_unaffected_by_period_batch_size(monkeypatch):
    monkeypatch.setattr(grammar, "SLICE_PERIODS", 7)
    word_ids = np.array(([0] * 40 + [1, 2] * 30) * 4)
    runs = grammar.find_maximal_runs(word_ids, np.array([len(word_ids)]), 6, 4)
    assert list(
        zip(runs.starts, runs.ends - runs.starts, runs.periods)
    ) == reference_periodic_runs(word_ids.tolist())


@pytest.mark.parametrize("limits", [(6, 4), (3, 2), (10, 3)])
def test_nested_and_overlapping_runs_match_brute_force(spark, limits):
    texts = {n: make_nested_repeats(random.Random(n)) for n in range(300)}
    texts[300] = ["ab"[n.bit_count() % 2] for n in range(4096)]
    actual = collect_by_doc_id(
        collapse_periodic_runs(
            make_documents_df(
                spark, [(n, " ".join(words)) for n, words in texts.items()]
            ),
            *limits,
        )
    )
    for n, words in texts.items():
        runs = reference_periodic_runs(words, *limits)
        assert (list(map(tuple, actual[n].runs)), actual[n].text.split()) == (
            runs,
            remove_repeated_words(words, runs),
        )


def test_preserves_whitespace_around_runs(spark):
    rows = [
        (1, " Buy\tnow now now\nnow now now\n\nThe end "),
        (2, "no no no no no"),
        (3, "Ha ha ha ha ha ha"),
    ]
    actual = collect_by_doc_id(collapse_periodic_runs(make_documents_df(spark, rows)))
    assert [actual[n].text for n in (1, 2, 3)] == [
        " Buy\tnow\n\nThe end ",
        rows[1][1],
        rows[2][1],
    ]
    assert (actual[1].n_words, actual[1].n_dropped_words) == (9, 5)


def test_very_long_runs_and_very_long_periods(spark):
    repeat_unit = [f"{word}{n}" for n, word in enumerate(random_words("unit", 30_000))]
    actual = collect_by_doc_id(
        collapse_periodic_runs(
            make_documents_df(
                spark, [(1, "la " * 400_000), (2, " ".join(["go", *repeat_unit * 4]))]
            )
        )
    )
    assert [list(map(tuple, actual[n].runs)) for n in (1, 2)] == [
        [(0, 400_000, 1)],
        [(1, 120_000, 30_000)],
    ]


def test_report_handles_ties_and_edge_case_texts(spark):
    rows = [(n, "\n".join(make_nested_repeats(random.Random(n)))) for n in range(50)]
    rows += [
        (50, "a b " * 6 + "c " * 6),
        (51, None),
        (52, ""),
        (53, " \x0b\x0c"),
        (54, "\xa0x y\x1c\x85 "),
    ]
    assert to_multiset(
        build_periodic_run_report(make_documents_df(spark, rows))
    ) == to_multiset(reference_report(n, split_words(text)) for n, text in rows)


def test_sample_data_matches_brute_force(spark, sample_dir):
    actual = collect_by_doc_id(documents_without_periodic_runs(spark, sample_dir))
    for row in read_table(spark, sample_dir, "documents").collect():
        assert list(map(tuple, actual[row.doc_id].runs)) == reference_periodic_runs(
            split_words(row.text)
        )


def test_edge_case_rows_are_unchanged(spark):
    result_df = collapse_periodic_runs(make_documents_df(spark, edge_case_rows()))
    assert to_multiset(
        result_df.select("doc_id", "text", "n_dropped_words")
    ) == to_multiset((*row[:2], 0) for row in edge_case_rows())


def test_empty_table(spark):
    assert collapse_periodic_runs(make_documents_df(spark, [])).collect() == []
