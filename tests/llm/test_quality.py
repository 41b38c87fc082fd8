"""The low-quality texts in this file are deliberately corrupted test data."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowhouse.llm.boosting import fit_boosted_trees
from stowhouse.llm.quality_classifier import quality_score, train_quality_classifier
from stowhouse.llm.quality_rules import (
    apply_quality_rules,
    calibrate_threshold,
    fit_log_ratios,
)
from stowhouse.llm.queries import quality_scores, quality_rule_results, read_table
from stowhouse.session import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_words,
    text,
    split_words,
)
from tests.support import to_multiset


def counts(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_corpus():
    """Return ``(doc_id, text)`` rows: IDs below 300 are clean and the rest are corrupted."""
    corrupted = [
        " ".join(word + "#$%"[n % 3] * 3 for word in random_words(n, 80))
        for n in range(300, 330)
    ]
    corrupted += ["!! ".join(random_words(n, 80)).upper() for n in range(330, 360)]
    return list(enumerate([text(n, 40 + n) for n in range(300)] + corrupted))


def test_rule_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "<|> ", "\n", "\r\n", "a b a b a\n", "  "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + edge_case_rows()
    docs = make_documents_df(spark, rows)
    result_df = apply_quality_rules(docs, fit_log_ratios(docs.limit(0), docs))
    assert to_multiset(
        result_df.drop("kept", "log_ratio", "spelling_ratio")
    ) == to_multiset((row[0], *counts(row[1])) for row in rows)
    assert result_df.filter(
        "kept = base_failed OR log_ratio != 0 OR spelling_ratio != 0"
    ).isEmpty()


def test_log_ratio_rejects_corrupted_texts_and_keeps_clean_texts_outside_trusted_set(
    spark,
):
    docs = make_documents_df(spark, make_corpus())
    result_df = apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id < 100"), docs)
    )
    assert result_df.filter("base_failed OR kept != (doc_id < 300)").isEmpty()


def test_boosted_trees_learn_feature_interaction_and_generalise():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > -0.2)).astype(int)
    model = fit_boosted_trees(features[:3000], labels[:3000])
    assert ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_classifier_handles_invalid_labels_and_edge_case_texts(spark):
    rows = make_corpus() + edge_case_rows()
    docs = make_documents_df(spark, rows)
    label_rows = [(n, int(n < 300)) for n in range(0, 360, 2)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (3, 7),
        (7777, 0),
    ]
    model = train_quality_classifier(
        docs, create_local_df(spark, label_rows, "doc_id long, label int"), max_rows=150
    )
    scored_df = docs.select("doc_id", quality_score(F.col("text"), model).alias("p"))
    assert scored_df.filter("p BETWEEN 0 AND 1").count() == len(rows)
    assert scored_df.filter("doc_id < 360 AND (p >= 0.7) != (doc_id < 300)").isEmpty()
    assert (
        scored_df.filter("doc_id IN (9000, 9001)").select("p").distinct().count() == 1
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )
    model = train_quality_classifier(
        empty_df, create_local_df(spark, [], "doc_id long, label int")
    )
    assert make_documents_df(spark, [(1, "a")]).select(
        quality_score(F.col("text"), model)
    ).first()[0] == pytest.approx(0.5)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scores_df = (
        quality_scores(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    assert (
        scores_df.select(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.97
    )
    rule_results_df = (
        quality_rule_results(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert (
        rule_results_df.select(
            F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        >= 0.98
    )


def test_log_ratio_matches_reference_multinomials(spark):
    shapes = {
        "ab": "lll",
        "cde": "lll",
        "Fg.": "ul.",
        "HI!": "uu!",
        "42": "ddd",
        "#": "###",
    }

    def extract_ngrams(content):
        words = content.split()
        return [
            *words,
            *pairwise(words),
            *(("shape", shapes[word], None) for word in words),
        ]

    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(list(shapes)[: 3 if n < 20 else 6], k=5 + n))
        for n in range(50)
    ]
    trusted_counts, raw_counts = (
        Counter(gram for content in corpus for gram in extract_ngrams(content))
        for corpus in (texts[:20], texts)
    )
    docs = make_documents_df(spark, list(enumerate(texts)))
    for row in apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id < 20"), docs)
    ).collect():
        expected_counts = (
            raw_counts[gram] * trusted_counts.total() / raw_counts.total()
            for gram in extract_ngrams(texts[row.doc_id])
        )
        ratios = [
            math.log((trusted_counts[gram] + 5) / (n + 5))
            for gram, n in zip(extract_ngrams(texts[row.doc_id]), expected_counts)
        ]
        assert row.log_ratio == pytest.approx(sum(ratios) / len(ratios))


def test_calibrated_threshold_rejects_gibberish_and_keeps_unseen_clean_texts(spark):
    rng = random.Random(0)
    gibberish = [
        " ".join("".join(rng.choices("bcdfghjkqxz", k=6)) for _ in range(80))
        for _ in range(50)
    ]
    docs = make_documents_df(
        spark, list(enumerate([text(n, 200) for n in range(900)] + gibberish))
    )
    log_ratios = fit_log_ratios(docs.filter("doc_id < 600"), docs, smoothing=0.5)
    result_df = apply_quality_rules(
        docs,
        log_ratios,
        calibrate_threshold(docs.filter("doc_id BETWEEN 600 AND 799"), log_ratios),
    )
    assert result_df.filter("kept AND doc_id BETWEEN 800 AND 899").count() >= 95
    assert result_df.filter("kept AND doc_id >= 900").isEmpty()


def test_spelling_ratio_matches_reference_byte_bigram_counts(spark):
    texts = [text(n, 30).upper() if n > 25 else text(n, 30) for n in range(40)] + [
        "😀",
        None,
        " ",
    ]
    bigrams = [list(pairwise(f"\n{content or ''}\n".encode())) for content in texts]
    trusted_counts, raw_counts = (
        Counter(gram for doc_bigrams in corpus for gram in doc_bigrams)
        for corpus in (bigrams[:20], bigrams)
    )
    docs = make_documents_df(spark, list(enumerate(texts)))
    scale = trusted_counts.total() / raw_counts.total()
    for row in apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id < 20"), docs)
    ).collect():
        ratios = [
            math.log((trusted_counts[gram] + 5) / (scale * raw_counts[gram] + 5))
            for gram in bigrams[row.doc_id]
        ]
        assert row.spelling_ratio == pytest.approx(
            sum(ratios) / len(ratios) if row.n_words else 0
        )


@pytest.mark.parametrize("letters", ["bcdfghjkqxz", "bcdfghjklmnpqrstvwxz"])
def test_default_rules_reject_random_consonants_and_keep_unseen_clean_texts(
    spark, sample_dir, letters
):
    rng = random.Random(0)
    labels = read_table(spark, sample_dir, "labels")
    gibberish = [
        (-n, " ".join("".join(rng.choices(letters, k=6)) for _ in range(80)))
        for n in range(1, 51)
    ]
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs = docs.union(create_local_df(spark, gibberish, docs.schema))
    trusted_df = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    result_df = apply_quality_rules(docs, fit_log_ratios(trusted_df, docs)).filter(
        "NOT base_failed"
    )
    assert result_df.filter("doc_id < 0 AND NOT kept").count() == 50
    assert result_df.join(labels, "doc_id").filter("quality = 1 AND NOT kept").isEmpty()


def test_rule_accuracy_on_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    trusted_df = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    result_df = apply_quality_rules(docs, fit_log_ratios(trusted_df, docs)).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    assert (
        result_df.join(labels, "doc_id")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        >= 0.97
    )


def test_boosted_trees_match_recursive_traversal_and_exhaustive_split_search():
    rng = np.random.default_rng(1)
    features = rng.integers(8, size=(600, 4)).astype(float)
    labels = (features[:, 2] + rng.normal(0, 2, 600) > features[:, 0] / 2 + 2).astype(
        int
    )
    model = fit_boosted_trees(features, labels, n_trees=10, depth=3)

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    margins = [
        model.bias + sum(traverse(row, tree) for tree in range(10)) for row in features
    ]
    assert model.predict(features) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )

    def compute_gain(split):
        prior = 1 / (1 + math.exp(-model.bias))
        right_mask = features[:, split[0]] > split[1]
        return sum(
            (labels[mask] - prior).sum() ** 2 / (mask.sum() * prior * (1 - prior) + 1)
            for mask in (right_mask, ~right_mask)
        )

    best_split = max(
        ((feature, value + 0.5) for feature in range(4) for value in range(7)),
        key=compute_gain,
    )
    assert (model.features[0, 0], model.thresholds[0, 0]) == best_split
