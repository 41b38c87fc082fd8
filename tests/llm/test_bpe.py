import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stowhouse.llm.bpe import ByteBpe, decode_documents, encode_documents
from stowhouse.llm.queries import load_default_vocabulary, read_table, token_digests
from stowhouse.session import create_local_df
from tests.llm.support import collect_by_doc_id, make_documents_df, edge_case_rows, text
from tests.support import to_multiset

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
VOCABULARY = load_default_vocabulary()
TEXT_FRAGMENTS = [
    "it",
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "12",
    "é",
    "😀",
    "世",
    ".",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", " the", " of"]


def reference_token_ids(content):
    return REFERENCE_TOKENIZER.encode(content or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join),
    st.lists(st.integers(0, 200), max_size=5),
)
def test_chunk_reuse_matches_reference_for_arbitrary_boundaries(content, split_points):
    boundaries = sorted(
        {0, len(content), *(offset for offset in split_points if offset < len(content))}
    )
    chunks = [
        (len(content[:start].encode()), VOCABULARY.encode(content[start:end].encode()))
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert VOCABULARY.encode_reusing(content.encode(), chunks)[
        0
    ].tolist() == reference_token_ids(content)


def test_encoding_matches_reference_for_all_assigned_unicode_planes():
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    content = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert VOCABULARY.encode(content.encode()).tolist() == reference_token_ids(content)


def test_mismatched_chunk_is_not_reused():
    ids, n_reused = VOCABULARY.encode_reusing(
        b"one two three four five", [(0, VOCABULARY.encode(b"one two tree four five"))]
    )
    assert (ids.tolist(), n_reused) == (
        reference_token_ids("one two three four five"),
        0,
    )


def test_document_encoding_matches_reference_and_round_trips(spark):
    rng = random.Random(0)
    shared_text = text("shared", 900) + "".join(rng.choices(TEXT_FRAGMENTS, k=900))
    rows = (
        [(n, text(n, n) + shared_text[n:] + text(-n, 20)) for n in range(30)]
        + [(40, " " * 1_200_000 + "x")]
        + edge_case_rows()
    )
    result = decode_documents(
        encode_documents(make_documents_df(spark, rows), VOCABULARY), VOCABULARY
    ).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in result
    ) == to_multiset(
        (row[0], tuple(reference_token_ids(row[1])), row[1] or "") for row in rows
    )
    assert all(
        row.n_reused > len(row.ids) / 2 for row in result if row.doc_id in range(30)
    )


def test_decode_handles_null_empty_and_invalid_ids(spark):
    truncated_ids = reference_token_ids("😀")[:1]
    rows = [(1, None), (2, []), (3, [None, -1, 10**6, 50256]), (4, truncated_ids)]
    result = collect_by_doc_id(
        decode_documents(
            create_local_df(spark, rows, "doc_id long, ids array<int>"), VOCABULARY
        )
    )
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        "",
        "",
        "<|endoftext|>",
        REFERENCE_TOKENIZER.decode(truncated_ids),
    ]


def test_token_digests_match_reference_on_sample_data(spark, sample_dir):
    result = collect_by_doc_id(token_digests(spark, sample_dir))
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = reference_token_ids(row.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        ]
        assert tuple(result[row.doc_id])[1:4] == (len(ids), *digests)


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads((TOKENIZER_DIR / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))


def test_empty_table(spark):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )
