"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
import re

from stowhouse.session import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "group",
    "size",
    "score",
    "kept",
    "copies",
    "text_key",
    "_word",
    "_key",
    "dropped",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu va wé".split()
_STOPWORDS = "the of and to in is that with".split()


def random_words(seed, n_words):
    """Generate random words. Different seeds are unlikely to share long n-grams."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return words


def edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, short, very long and whitespace-free text, a duplicate, a tie and a null ID."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Ünï 😀 世界 x\n\n",
        text("long", 120_000),
        "x" * 600_000,
    ]
    rows = [
        (first_id + n, content, None if n % 2 else "odd")
        for n, content in enumerate(texts)
    ]
    duplicate_row = (first_id + 50, text("twice", 70), "odd")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 51, text("tie", 70), ""),
        (None, text("no id", 70), None),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    schema = DOCUMENTS_SCHEMA + "".join(
        f", `{name}` string" for name in CONFLICTING_COLUMNS
    )
    padded_rows = [(*row, "web")[:3] + CONFLICTING_COLUMNS for row in rows]
    return create_local_df(spark, padded_rows, schema).repartition(3)


def split_words(content):
    return WORD_PATTERN.findall(content or "")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
