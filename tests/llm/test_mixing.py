import numpy as np
import pytest

from stowhouse.llm.mixing import (
    LANDING_UNITS,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
)
from stowhouse.llm.queries import assign_source_weights
from stowhouse.session import create_local_df
from tests.llm.support import make_documents_df, edge_case_rows, split_words
from tests.support import to_multiset


def make_weights_df(spark, **weights_by_source):
    return create_local_df(
        spark, weights_by_source.items(), "source string, weight double"
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(60)
    sizes = rng.integers(1, 6, 60) ** 4
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )
    assert np.allclose(samples.sum(axis=1), probabilities.sum()) and np.allclose(
        samples @ sizes, probabilities @ sizes
    )
    assert ((samples % 1 > 0).sum(axis=1) <= LANDING_UNITS).all()
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.05
    assert set(run_landing_phase(samples[0], sizes)) == {0, 1}


def test_targets_are_capped_redistributed_and_met(spark, monkeypatch):
    monkeypatch.setattr("stowhouse.llm.mixing.FLIGHT_UNITS", 100)
    sizes = {
        "hot": [5 + n % 90 for n in range(3000)],
        "mid": [10 + n % 50 for n in range(1500)],
        "tiny": [7, 9],
        "out": [8],
    }
    rows = [
        (f"{'w ' * size}", source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    weights_df = make_weights_df(spark, hot=1, mid=2, tiny=5, absent=4)
    mixed_df = mix_sources(docs_df, weights_df)

    remaining_budget = sum(map(sum, sizes.values())) - 48
    targets = {
        "hot": remaining_budget / 3,
        "mid": remaining_budget * 2 / 3,
        "tiny": 48,
        "out": 0,
    }
    actual = mixed_df.join(docs_df.select("doc_id", "source"), "doc_id").collect()
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        rate = target / sum(sizes[source])
        assert all(
            row.target == pytest.approx(target) and abs(row.copies - rate) < 1
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 3
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) <= 3
        )
    assert to_multiset(mix_sources(docs_df.repartition(7), weights_df)) == to_multiset(
        mixed_df
    )
    assert to_multiset(apply_mix(docs_df, mixed_df).select("doc_id")) == to_multiset(
        (row.doc_id,) for row in actual for _ in range(row.copies)
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, "", source)
            for n, source in enumerate(["😀", None, "b", "B", "￮", "", "b"])
        ],
    )
    assert to_multiset(assign_source_weights(docs_df)) == to_multiset(
        [("", 5), ("B", 2), ("b", 1), ("￮", 5), ("😀", 2), (None, 1)]
    )


def test_edge_case_rows(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    mixed_df = mix_sources(docs_df, assign_source_weights(docs_df))
    assert to_multiset(mixed_df.select("doc_id", "size")) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in edge_case_rows()
    )
    assert mixed_df.filter(
        "taken > 3 * size OR (size = 0 AND copies > 0) OR target IS NULL"
    ).isEmpty()
    assert apply_mix(docs_df, mixed_df).columns == docs_df.columns


def test_duplicate_rows_exceeding_flight_batch_size(spark, monkeypatch):
    monkeypatch.setattr("stowhouse.llm.mixing.FLIGHT_UNITS", 50)
    mixed_df = mix_sources(
        make_documents_df(spark, [(1, "a b", "web")] * 400),
        make_weights_df(spark, web=1),
        share=0.5,
    )
    assert sum(row.taken for row in mixed_df.collect()) == 400


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, assign_source_weights(empty_df)).collect() == []


def test_targets_match_reference_and_long_documents_stay_within_error_bound(spark):
    rng = np.random.default_rng(3)
    sizes = {
        f"s{n}": rng.integers(1, 10 ** rng.integers(1, 4), rng.integers(1, 40)).tolist()
        for n in range(12)
    }
    sizes["one"] = [20_000]
    weights = {source: float(rng.integers(1, 6)) for source in sizes}
    targets, remaining_budget, uncapped_weights = (
        {},
        sum(map(sum, sizes.values())),
        dict(weights),
    )
    while True:
        targets |= {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in uncapped_weights
                if targets[source] > 3 * sum(sizes[source])
            ]
        ):
            break
        for source in capped_sources:
            targets[source] = 3 * sum(sizes[source])
            remaining_budget -= targets[source]
            del uncapped_weights[source]

    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    actual = mix_sources(
        make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)]),
        make_weights_df(spark, **weights),
    ).collect()
    for source, target in targets.items():
        source_rows = [row for row in actual if rows[row.doc_id][1] == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(sizes[source])
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source]) / 2 + LANDING_UNITS
        )
