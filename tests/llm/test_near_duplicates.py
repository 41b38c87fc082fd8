import random
from itertools import combinations

import pytest

from stowhouse.llm.components import connected_components
from stowhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from stowhouse.session import create_local_df
from stowhouse.sources.storage import scratch_folder
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_words,
    text,
    split_words,
)
from tests.support import to_multiset


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def reference_near_duplicates(rows, shingle_size, threshold_percent):
    def get_shingles(content):
        words = [word.encode().lower() for word in split_words(content)]
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }

    shingles = {
        doc_id: get_shingles(content)
        for doc_id, content, *_ in rows
        if doc_id is not None
    }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(get_shingles(content)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, content, *_ in rows
    ]


def make_near_duplicate_rows():
    """Build copies above and below the similarity threshold, a chain of incremental edits, and texts shorter than a shingle."""
    texts = [
        replace_random_words(random_words(n % 4, 150), n, n % 7) for n in range(120)
    ]
    revision = random_words("chain", 200)
    for n in range(25):
        texts.append(revision := replace_random_words(revision, 1000 + n, 3))
    texts = [" ".join(words) for words in texts] + [
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "",
        "",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_rows() + edge_case_rows()
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows), width, percent / 100)
    ) == to_multiset(reference_near_duplicates(rows, width, percent))


def test_groups_exceeding_tile_size_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("stowhouse.llm.near_duplicates.TILE_DOCUMENTS", 4)
    rows = make_near_duplicate_rows()
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows), 3, 0.85)
    ) == to_multiset(reference_near_duplicates(rows, 3, 85))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(102)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:87])), (3, " ".join(words[16:]))]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows), 3, 0.85)
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (5, text(1, 80)),
            (3, text(1, 80).upper().replace("É", "é")),
            (4, text(2, 80)),
            (6, None),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id != 5")
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(500), edges).items()
        if node != root
    ]
    with scratch_folder(spark, "test") as scratch_dir:
        assert to_multiset(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), scratch_dir
            )
        ) == to_multiset(expected)
