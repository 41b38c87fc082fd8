import random
from collections import defaultdict

import numpy as np
import pytest

from stowhouse.llm import seed_join
from stowhouse.llm.chaining import GAP_COST, Match, chain_matches
from stowhouse.llm.passages import (
    find_shared_passages,
    remove_shared_passages,
    build_seed_chains,
)
from stowhouse.llm.queries import documents_without_repeated_passages, read_table
from stowhouse.llm.seeds import SeedingScheme
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_words,
    split_words,
)
from tests.support import to_multiset


def make_unique_filler(seed, n_words):
    """Return filler words suffixed with the seed, so they cannot match other filler by chance."""
    return [f"{word}{seed}" for word in random_words(seed, n_words)]


def join_word_lists(*word_lists):
    return " ".join(word for words in word_lists for word in words)


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_score_matches_quadratic_dp(seed):
    rng = random.Random(seed)
    random_spans = [
        (rng.randrange(900), rng.randrange(900), rng.randint(8, 40)) for _ in range(40)
    ]
    matches = sorted(
        Match(a, a + length, b, b + length) for a, b, length in random_spans
    )

    def gap_penalty(previous, match):
        return GAP_COST * (
            match.start - previous.end + match.other_start - previous.other_end
        )

    best_scores = {}
    for match in matches:
        candidate_scores = [
            best_scores[m] - gap_penalty(m, match)
            for m in best_scores
            if m.end <= match.start and m.other_end <= match.other_start
        ]
        best_scores[match] = match.length + max([0, *candidate_scores])
    chains = chain_matches(matches)
    score = sum(match.length for match in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == matches


def test_exact_passages_have_exact_bounds_and_are_kept_in_first_document(spark):
    passage = random_words("passage", 50)
    short_passage = random_words("short", 49)
    parts_by_doc = {
        n: (
            make_unique_filler(n, 37 * n),
            passage,
            make_unique_filler(-n - 1, 30),
            short_passage,
            [f"{n}\n"],
        )
        for n in range(40)
    }
    actual = collect_by_doc_id(
        remove_shared_passages(
            make_documents_df(
                spark,
                [(n, join_word_lists(*parts)) for n, parts in parts_by_doc.items()],
            )
        )
    )
    for n, parts in parts_by_doc.items():
        assert [
            (p.start, p.end, p.other_id, p.identity) for p in actual[n].passages
        ] == [(37 * n, 37 * n + 50, int(not n), 1)]
        assert actual[n].text == (
            join_word_lists(parts[0], *parts[2:]) if n else join_word_lists(*parts)
        )
        assert (actual[n].n_shared_words, actual[n].n_removed_words) == (
            50,
            50 if n else 0,
        )


def test_finds_fuzzy_and_reordered_passages(spark):
    first_passage = random_words("one", 300)
    second_passage = random_words("two", 120)
    fuzzy_copy = replace_random_words(first_passage, 1, 12)
    fuzzy_copy[100:104], fuzzy_copy[200:200] = [], ["three", "more", "words"]
    rows = [
        (1, join_word_lists(first_passage, make_unique_filler(1, 200), second_passage)),
        (
            2,
            join_word_lists(second_passage, make_unique_filler(2, 500), fuzzy_copy)
            .upper()
            .replace("É", "é"),
        ),
    ]
    actual = sorted(
        find_shared_passages(make_documents_df(spark, rows))
        .filter("doc_id = 2")
        .collect()
    )
    assert [(row.start, row.end, row.identity) for row in actual[:1]] == [(0, 120, 1.0)]
    assert (
        len(actual) == 2
        and actual[1].end - actual[1].start >= 290
        and 0.9 < actual[1].identity < 0.96
    )


def test_short_edited_copies_match_word_by_word_comparison(spark):
    rng, rows, expected = random.Random(0), [], {}
    for n in range(300):
        size = rng.randint(50, 100)
        passage, n_edits = make_unique_filler(f"passage{n}", size), rng.choice(
            [4, 6, size // 5, size // 5, size // 2]
        )
        # Synthetic substitutions, evenly spaced or random, that leave the first and last words unchanged.
        even_positions = [(k + 1) * size // (n_edits + 1) for k in range(n_edits)]
        edit_positions = (
            even_positions
            if n % 2 or n_edits > size // 5
            else rng.sample(range(1, size - 1), n_edits)
        )
        copy = [
            f"edit{n}x{position}" if position in edit_positions else word
            for position, word in enumerate(passage)
        ]
        rows += [
            (2 * n, join_word_lists(make_unique_filler(n, n % 40), passage)),
            (2 * n + 1, join_word_lists(copy, make_unique_filler(-n - 1, 30))),
        ]
        expected[2 * n + 1] = 5 * sum(a == b for a, b in zip(passage, copy)) >= 4 * size
    actual = collect_by_doc_id(remove_shared_passages(make_documents_df(spark, rows)))
    assert [
        n
        for n, is_duplicate in expected.items()
        if (actual[n].n_removed_words >= 50) != is_duplicate
    ] == []
    assert not any(actual[n - 1].n_removed_words for n in expected)
    assert all(p.identity > 0.7999 for row in actual.values() for p in row.passages)


def test_removes_repetitive_duplicates_and_passage_repeated_within_document(spark):
    passage = random_words("passage", 60)
    rows = [
        (1, "la " * 3000),
        (2, "la " * 3000),
        (3, join_word_lists(passage)),
        (4, join_word_lists(passage, make_unique_filler(4, 300), passage)),
    ]
    actual = collect_by_doc_id(remove_shared_passages(make_documents_df(spark, rows)))
    assert [actual[n].n_removed_words for n in (1, 2, 3, 4)] == [0, 3000, 0, 120]


def test_keeps_first_full_passage_when_earlier_documents_contain_fragments(spark):
    passage = random_words("passage", 70)
    rows = [
        (1, join_word_lists(passage[:40])),
        (2, join_word_lists(passage[30:])),
        (3, join_word_lists(passage)),
        (4, join_word_lists(passage)),
    ]
    actual = collect_by_doc_id(remove_shared_passages(make_documents_df(spark, rows)))
    assert [actual[n].n_removed_words for n in (1, 2, 3, 4)] == [0, 0, 0, 70]


def test_finds_passage_when_first_and_last_seed_occurrences_are_in_fragments(spark):
    passage = random_words("passage", 70)
    fragments = [
        join_word_lists(passage[:45]),
        join_word_lists(passage[20:65]),
        join_word_lists(passage[25:]),
    ]
    full_texts = [
        join_word_lists(
            make_unique_filler(n, 11 * n), passage, make_unique_filler(-n - 1, 20)
        )
        for n in range(4)
    ]
    actual = collect_by_doc_id(
        remove_shared_passages(
            make_documents_df(
                spark, list(enumerate(fragments + full_texts + fragments))
            )
        )
    )
    assert [actual[n].n_removed_words for n in range(10)] == [
        0,
        0,
        0,
        0,
        70,
        70,
        70,
        0,
        0,
        0,
    ]
    assert [
        (p.start, p.end, p.other_id) for n in (3, 5) for p in actual[n].passages
    ] == [(0, 70, 4), (22, 92, 3)]


def test_finds_edited_copies_when_first_and_last_seed_and_seed_pair_occurrences_are_in_fragments(
    spark,
):
    texts, copy_ids = [], []
    for n in range(12):
        passage = make_unique_filler(f"passage{n}", 70)
        # Synthetic edit: one word is substituted or deleted. A decoy contains both ends of the passage but not its middle.
        copy = [*passage[:35], *[f"changed{n}"] * (n % 2), *passage[36:]]
        decoy = join_word_lists(
            passage[:23], make_unique_filler(f"gap{n}", 24), passage[47:]
        )
        fragments = [
            decoy,
            *(join_word_lists(passage[start : start + 49]) for start in range(22)),
        ]
        copy_ids.append(len(texts) + len(fragments) + 1)
        texts += [
            *fragments,
            join_word_lists(make_unique_filler(n, 11), passage),
            join_word_lists(copy, make_unique_filler(-n - 1, 20)),
            *fragments[1:],
        ]
    actual = collect_by_doc_id(
        remove_shared_passages(make_documents_df(spark, list(enumerate(texts))))
    )
    removed_counts = {
        n: row.n_removed_words for n, row in actual.items() if row.n_removed_words
    }
    assert removed_counts == dict(zip(copy_ids, [69, 70] * 6))


def test_removes_all_duplicate_passages_from_texts_of_common_sentences(spark):
    rng = random.Random(0)
    sentences = [make_unique_filler(n, 18) for n in range(6)]
    texts = {
        n: join_word_lists(*rng.sample(sentences, 3), [f"end{n}"]).split()
        for n in range(150)
    }
    actual = collect_by_doc_id(
        remove_shared_passages(
            make_documents_df(
                spark, [(n, join_word_lists(words)) for n, words in texts.items()]
            )
        )
    )
    seen = set()
    for n, words in texts.items():
        windows = {tuple(words[start : start + 50]) for start in range(len(words) - 49)}
        assert actual[n].n_removed_words >= 50 or not windows & seen
        seen |= windows


def reference_copied_windows(texts, window_size=50, max_edits=10):
    """Return (text index, start) for each ``window_size``-word window within ``max_edits`` edits of a span of an earlier text.

    Aligns every window with every text using Myers' bit-parallel edit distance algorithm.
    """
    positions = [
        (n, start)
        for n, words in enumerate(texts)
        for start in range(len(words) - window_size + 1)
    ]
    windows = np.array(
        [texts[n][start : start + window_size] for n, start in positions]
    )
    text_ids = np.array(positions)[:, 0]
    masks = {
        word: (windows == word) @ (1 << np.arange(window_size))
        for word in {word for words in texts for word in words}
    }
    copied_mask = np.zeros(len(positions), bool)
    for n, words in enumerate(texts):
        vertical_pos = np.full(len(positions), -1)
        vertical_neg = np.zeros(len(positions), int)
        distances = np.full(len(positions), window_size)
        for word in words:
            diagonal_zero = (
                (((masks[word] & vertical_pos) + vertical_pos) ^ vertical_pos)
                | masks[word]
                | vertical_neg
            )
            horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
            horizontal_neg = vertical_pos & diagonal_zero
            distances += (horizontal_pos >> window_size - 1 & 1) - (
                horizontal_neg >> window_size - 1 & 1
            )
            vertical_pos = horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
            vertical_neg = horizontal_pos << 1 & diagonal_zero
            copied_mask |= (distances <= max_edits) & (text_ids > n)
    return [
        position for position, is_copied in zip(positions, copied_mask) if is_copied
    ]


@pytest.mark.parametrize("n_distinct", [7, 10, 500])
def test_recall_against_all_pairs_alignment(spark, n_distinct):
    # With a small vocabulary, nearly every short seed occurs in an earlier document by chance, as in a very large corpus.
    rng = random.Random(n_distinct)
    vocabulary = range(n_distinct)
    texts = [rng.choices(vocabulary, k=100) for _ in range(100)]
    for source in rng.sample(texts, 80):
        # Synthetic edits: word substitutions, deletions and insertions.
        copy = source[rng.randint(0, 20) : rng.randint(78, 100)]
        for _ in range(rng.randint(len(copy) // 10, len(copy) // 5)):
            position = rng.randrange(1, len(copy) - 1)
            copy[position : position + 1] = rng.choice(
                [
                    [],
                    rng.choices(vocabulary),
                    [*rng.choices(vocabulary), copy[position]],
                ]
            )
        texts.append(
            [*rng.choices(vocabulary, k=10), *copy, *rng.choices(vocabulary, k=10)]
        )
    actual = collect_by_doc_id(
        remove_shared_passages(
            make_documents_df(
                spark,
                [
                    (n, join_word_lists(map(str, words)))
                    for n, words in enumerate(texts)
                ],
            )
        )
    )
    expected = reference_copied_windows(texts)
    detected = [
        (n, start)
        for n, start in expected
        if any(p.start <= start + 25 < p.end for p in actual[n].passages)
    ]
    assert (
        len(detected) >= 0.95 * len(expected)
        and len(dict(detected)) >= 0.95 * len(dict(expected)) > 70
    )
    assert {n for n, row in actual.items() if row.n_removed_words} <= set(
        dict(expected)
    )


def test_chain_count_scales_linearly_on_texts_of_common_sentences(spark, tmp_path):
    rng = random.Random(0)
    sentences = [make_unique_filler(n, 12) for n in range(40)]
    rows = [
        (
            n,
            join_word_lists(
                make_unique_filler("opening", 9),
                *rng.sample(sentences, 3),
                make_unique_filler("closing", 9),
            ),
        )
        for n in range(1600)
    ]

    def chains_per_text(n_texts):
        chains_df = build_seed_chains(
            make_documents_df(spark, rows[:n_texts]).select("doc_id", "text"),
            SeedingScheme(50, 0.8),
            str(tmp_path),
        )
        return chains_df.selectExpr("sum(size(chains))").first()[0] / n_texts

    assert chains_per_text(1600) < 1.5 * chains_per_text(400) < 20


def test_alignment_extends_far_beyond_seed_matches(spark):
    passage = make_unique_filler("passage", 1000)
    # Synthetic substitutions that leave no seed intact in the first and last 300 words.
    copy = [
        f"edit{n}" if n % 4 == 3 and not 300 <= n < 700 else word
        for n, word in enumerate(passage[:-1])
    ]
    passages_df = find_shared_passages(
        make_documents_df(
            spark, [(1, join_word_lists(passage)), (2, join_word_lists(copy))]
        )
    )
    assert to_multiset(passages_df.select("doc_id", "start", "end")) == to_multiset(
        [(1, 0, 999), (2, 0, 999)]
    )


def test_result_is_unaffected_by_batch_sizes_and_extreme_ids(spark, monkeypatch):
    monkeypatch.setattr("stowhouse.llm.textblocks.BLOCK_BYTES", 2000)
    monkeypatch.setattr(seed_join, "BUNDLE_WORDS", 300)
    monkeypatch.setattr(seed_join, "RANGE_SEEDS", 100)
    doc_ids = [-(2**63), *range(-9, 9), 2**63 - 1]
    rows = [
        (
            doc_id,
            join_word_lists(
                make_unique_filler(doc_id, 70), random_words(f"passage{n % 2}", 60)
            ),
        )
        for n, doc_id in enumerate(doc_ids)
    ]
    actual = collect_by_doc_id(
        remove_shared_passages(make_documents_df(spark, rows[::-1]))
    )
    assert [actual[doc_id].n_removed_words for doc_id in doc_ids] == [0, 0] + [60] * 18


def test_sample_data_passages_cover_all_shared_50_word_windows(spark, sample_dir):
    window_index = defaultdict(set)
    for row in read_table(spark, sample_dir, "documents").collect():
        words = split_words(row.text)
        for start in range(len(words) - 49):
            window_index[hash(tuple(words[start : start + 50]))].add(
                (row.doc_id, start)
            )
    shared_positions = {
        position
        for positions in window_index.values()
        if len({doc_id for doc_id, _ in positions}) > 1
        for position in positions
    }
    actual = collect_by_doc_id(documents_without_repeated_passages(spark, sample_dir))
    assert all(
        any(p.start <= start < p.end for p in actual[doc_id].passages)
        for doc_id, start in shared_positions
    )
    assert sum(bool(row.passages) for row in actual.values()) <= 1.2 * len(
        {doc_id for doc_id, _ in shared_positions}
    )


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_shared_passages(make_documents_df(spark, edge_case_rows()))
    assert to_multiset(
        result_df.select("doc_id", "text", "n_shared_words")
    ) == to_multiset((*row[:2], 0) for row in edge_case_rows())


def test_empty_table(spark):
    assert remove_shared_passages(make_documents_df(spark, [])).collect() == []
