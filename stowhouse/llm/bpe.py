"""Byte-level BPE encoding and decoding. Text shared between documents is encoded only once."""

import hashlib
import json
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stowhouse.llm.frames import join_with_bitmap_filter, aggregate_by_key
from stowhouse.llm.textblocks import (
    TextBlock,
    make_batch_builder,
    counts_to_offsets,
    hash_spans,
    select_id_and_text,
    iter_blocks,
    map_blocks,
    mix64,
)
from stowhouse.sources.storage import materialize, scratch_folder

# Pre-tokenization regex that a byte-level tokenizer applies before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN always splits between a visible ASCII character and a space or line feed, regardless of context.
_CHUNK_BOUNDARY_PATTERN = re.compile(rb"(?<=[!-~])[ \n]")

_ROLLING_WINDOW_BYTES = 32
_MIN_CHUNK_BYTES = 128
_MAX_PIECE_LENGTH = 1 << 17


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json``. Truncation and padding are not applied."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_token_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        has_whitespace = any(
            re.search(r"\s", token["content"]) for token in added_tokens
        )
        if (
            not is_byte_level
            or has_token_flags
            or has_whitespace
            or spec["normalizer"]
            or model["type"] != "BPE"
            or model["dropout"]
        ):
            raise ValueError(
                "only byte-level BPE without normaliser, prefix space or dropout is supported"
            )
        merge_ids = [
            model["vocab"]["".join(p if isinstance(p, list) else p.split(" "))]
            for p in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError("the token ids must follow the order of the merges")

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        alphabet = _build_byte_alphabet()
        ranks = {
            bytes(map(alphabet.__getitem__, token)): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        id_to_bytes = {token_id: token for token, token_id in ranks.items()} | {
            n: t.encode() for t, n in special_tokens.items()
        }
        self._definition = tokenizer_json
        self._ranks = ranks
        self._special = special_tokens
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._lengths = np.array([len(token) for token in self._spellings.to_pylist()])
        self.id_type = np.dtype("<u2" if len(self._spellings) <= 1 << 16 else "<u4")
        self._merger = self._patient = None

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self):
        return self.__dict__ | {"_merger": None, "_patient": None}

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 ``text`` to token ids. Special tokens in the text are recognised, but none are added."""
        pieces, start = [], 0
        while boundary := _CHUNK_BOUNDARY_PATTERN.search(
            text, start + _MAX_PIECE_LENGTH // 2
        ):
            pieces.append(self._encode_piece(text[start : boundary.start()]))
            start = boundary.start()
        return np.concatenate([*pieces, self._encode_piece(text[start:])])

    def _encode_piece(self, piece: bytes) -> np.ndarray:
        text = piece.decode(errors="replace")
        if len(piece) > _MAX_PIECE_LENGTH:
            # Fall back to the slower Hugging Face tokenizer: tiktoken's regex overflows the stack on very long runs.
            if self._patient is None:
                self._patient = Tokenizer.from_str(self._definition)
                self._patient.no_truncation()
                self._patient.no_padding()
            return np.array(
                self._patient.encode(text, add_special_tokens=False).ids, np.uint32
            )
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "byte-bpe",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=self._special,
            )
        return self._merger.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes, skipping out-of-vocabulary ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._lengths))]
        return (
            self._spellings.take(valid_ids)
            .buffers()[2][: self._lengths[valid_ids].sum()]
            .to_pybytes()
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.spell(ids).decode(errors="replace")

    def encode_reusing(
        self, text: bytes, chunks: Iterable[tuple[int, np.ndarray]]
    ) -> tuple[np.ndarray, int]:
        """Encode ``text`` using pre-encoded ``chunks``, and return the token ids and the number reused.

        ``chunks`` holds ``(start, ids)`` pairs sorted by start. Each was encoded without context, so its edge
        tokens may be wrong. The preceding gap is re-encoded, extending into the chunk until the tokens of a
        whole word match the chunk's. The chunk's ids are reused from there up to its last word boundary.
        """
        parts, encoded_end, n_reused = [], 0, 0
        for start, ids in chunks:
            offsets = start + counts_to_offsets(self._lengths[ids])
            if start < encoded_end or text[start : offsets[-1]] != self.spell(ids):
                continue
            boundaries = [
                match.start()
                for match in _CHUNK_BOUNDARY_PATTERN.finditer(
                    text, start + 1, offsets[-1]
                )
            ]
            token_indices = np.searchsorted(offsets, boundaries)
            for prev_idx, token_idx, boundary in zip(
                token_indices, token_indices[1:], boundaries[1:]
            ):
                gap_ids = self.encode(text[encoded_end:boundary])
                if np.array_equal(
                    gap_ids[prev_idx - token_idx :], ids[prev_idx:token_idx]
                ):
                    parts += [gap_ids, ids[token_idx : token_indices[-1]]]
                    encoded_end = boundaries[-1]
                    n_reused = n_reused + int(token_indices[-1] - token_idx)
                    break
        return np.concatenate([*parts, self.encode(text[encoded_end:])]), n_reused


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, chunk_bytes: int = 512
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``ids`` and ``n_reused`` (ids taken from shared chunks).

    A rolling hash splits texts into content-defined chunks averaging ``chunk_bytes``. Chunks that occur in
    multiple documents are encoded once and joined back, so each document only encodes the gaps between
    them. The result is identical to encoding each text independently.

    Null or empty text yields no ids. Duplicate rows and rows with a null id are encoded normally.
    """

    def encode(block):
        ids, reused_counts = _encode_block(block, tokenizer)
        id_lists = pa.ListArray.from_arrays(
            counts_to_offsets([len(row_ids) for row_ids in ids]),
            np.concatenate(ids).astype(np.int32),
        )
        return block["doc_id"], id_lists, reused_counts

    docs_with_chunks = _with_shared_chunks(docs, tokenizer, chunk_bytes)
    return map_blocks(
        docs_with_chunks, encode, "doc_id long, ids array<int>, n_reused long"
    )


def compute_round_trip_digests(
    docs: DataFrame, tokenizer: ByteBpe, chunk_bytes: int = 512
) -> DataFrame:
    """Audit a tokenizer on a corpus by encoding as in ``encode_documents`` and decoding in the same task.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers),
    ``decoded_sha256`` (of the decoded text in UTF-8) and ``n_reused``.
    """

    def compute_digests(block):
        ids, reused_counts = _encode_block(block, tokenizer)
        id_digests = [
            hashlib.sha256(row_ids.astype("<u4")).hexdigest() for row_ids in ids
        ]
        text_digests = [
            hashlib.sha256(tokenizer.decode(row_ids).encode()).hexdigest()
            for row_ids in ids
        ]
        return (
            block["doc_id"],
            [len(row_ids) for row_ids in ids],
            id_digests,
            text_digests,
            reused_counts,
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_reused long"
    return map_blocks(
        _with_shared_chunks(docs, tokenizer, chunk_bytes), compute_digests, schema
    )


def _with_shared_chunks(
    docs: DataFrame, tokenizer: ByteBpe, chunk_bytes: int
) -> DataFrame:
    """Add ``chunks``, the start offset and token ids of each chunk that a document shares with another."""
    texts = select_id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    with scratch_folder(docs.sparkSession, "bpe") as scratch_dir:
        chunks = materialize(
            _split_into_chunks(texts.filter("doc_id IS NOT NULL"), chunk_bytes),
            scratch_dir,
        )
        shared_digests = aggregate_by_key(
            chunks, "digest", first=F.min("doc_id"), last=F.max("doc_id")
        ).filter("first < last")
        occurrences = chunks.join(shared_digests, "digest").groupBy("text_key", "start")
        agg_exprs = {
            "end": "end",
            "digest": "digest",
            "doc_id": "IF(doc_id = first, first, NULL)",
        }
        occurrences = materialize(
            occurrences.agg(
                *(F.min(F.expr(expr)).alias(name) for name, expr in agg_exprs.items())
            ),
            scratch_dir,
        )

        chunks_to_encode = occurrences.filter("doc_id IS NOT NULL").dropDuplicates(
            ["digest"]
        )
        chunks_to_encode = chunks_to_encode.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end", "digest")).alias("chunks")
        )
        source_docs = join_with_bitmap_filter(
            select_id_and_text(docs),
            materialize(chunks_to_encode, scratch_dir),
            "doc_id",
        )
        encoded_chunks = occurrences.join(
            _encode_chunks(source_docs, tokenizer), "digest"
        )
        encoded_chunks = encoded_chunks.groupBy("text_key").agg(
            F.sort_array(F.collect_set(F.struct("start", "ids"))).alias("chunks")
        )
        return join_with_bitmap_filter(
            texts, materialize(encoded_chunks), "text_key", "left"
        )


def _encode_block(
    block: pa.RecordBatch, tokenizer: ByteBpe
) -> tuple[Sequence[np.ndarray], Sequence[int]]:
    """Return each row's token ids and reused-token count. Consecutive duplicate texts are encoded once."""
    encoded, prev_text = [], None
    for text, chunks in zip(_as_bytes(block["text"]), block["chunks"].to_pylist()):
        if text != prev_text:
            reusable_chunks = (
                (chunk["start"], np.frombuffer(chunk["ids"], tokenizer.id_type))
                for chunk in chunks or ()
            )
            prev_text = text
            result = tokenizer.encode_reusing(text, reusable_chunks)
        encoded.append(result)
    return tuple(zip(*encoded))


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, keeping special tokens.

    Null or empty ``ids`` decode to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        rows = (
            (
                np.zeros(0, np.int32)
                if row.values is None
                else row.values.drop_null().to_numpy()
            )
            for row in ids
        )
        return pa.array((tokenizer.decode(row) for row in rows), pa.string())

    return encoded_docs.withColumn("text", F.arrow_udf(decode, "string")("ids"))


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts into content-defined chunks (byte range and digest), dropping any too short to be worth reusing."""
    gear_table = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)

    def split_batch(batch):
        block = TextBlock(batch["text"])
        rolling_hash, width = gear_table[block.data], 1
        while width < _ROLLING_WINDOW_BYTES:
            rolling_hash[width:] += rolling_hash[:-width] << np.uint32(width)
            width *= 2
        cut_points = np.flatnonzero(rolling_hash < (1 << 32) // chunk_bytes)
        offset_in_text = (
            cut_points
            - block.offsets[np.searchsorted(block.offsets, cut_points, "right") - 1]
        )
        is_char_boundary = block.data[cut_points] & 0xC0 != 0x80
        boundaries = np.union1d(
            cut_points[(offset_in_text >= _ROLLING_WINDOW_BYTES) & is_char_boundary],
            [block.offsets, block.offsets - 1],
        )
        is_long_enough = np.diff(boundaries) >= _MIN_CHUNK_BYTES
        starts = boundaries[:-1][is_long_enough]
        ends = boundaries[1:][is_long_enough]
        row_idx = np.searchsorted(block.offsets, starts, "right") - 1
        digests = hash_spans(block.data, starts, ends).view(np.int64)
        text_starts = block.offsets[row_idx]
        return (
            batch["doc_id"].take(row_idx),
            batch["text_key"].take(row_idx),
            starts - text_starts,
            ends - text_starts,
            digests,
        )

    return map_blocks(
        texts,
        split_batch,
        "doc_id long, text_key long, start int, end int, digest long",
    )


def _encode_chunks(source_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode the ``chunks`` listed in each row, returning each chunk's digest and binary-packed token ids."""
    schema = "digest long, ids binary"
    build_batch = make_batch_builder(schema)

    def encode(batches):
        for block in iter_blocks(batches):
            ids_by_digest = {
                chunk["digest"]: tokenizer.encode(text[chunk["start"] : chunk["end"]])
                .astype(tokenizer.id_type)
                .tobytes()
                for text, chunks in zip(
                    _as_bytes(block["text"]), block["chunks"].to_pylist()
                )
                for chunk in chunks
            }
            yield build_batch([list(ids_by_digest), list(ids_by_digest.values())])

    return source_docs.select("text", "chunks").mapInArrow(encode, schema)
