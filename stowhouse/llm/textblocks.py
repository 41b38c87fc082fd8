"""Vectorised word splitting, line splitting and hashing of text batches, for use inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are processed in blocks of about this size to bound task memory. An oversized text gets its own block.
BLOCK_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_with_position(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Mix each hash with its position, so that the results sum to an order-sensitive hash of the sequence."""
    return mix64(hashes + (positions.astype(np.uint64) + np.uint64(1)) * _GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to 0, and hashes wrap on overflow."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
        )
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any interval. Intervals may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_positions = segment_positions(chunk_counts)
    offsets = np.repeat(starts, chunk_counts) + (chunk_positions << 3)
    chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, chunk_counts) - offsets, 8)]
    )
    return mix64(
        segment_sums(
            hash_with_position(chunks, chunk_positions), counts_to_offsets(chunk_counts)
        )
        + lengths.astype(np.uint64)
    )


def build_byte_lookup(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a byte lookup table that is true for the ASCII ``characters``. Non-ASCII bytes map to ``beyond_ascii``."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    table[128:] = beyond_ascii
    return table


@dataclass
class Spans:
    """The words or lines of a block in order, with their byte offsets, hashes and source texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-span sliding window starting at each span, and a mask of complete windows.

        Windows near the end of a text are truncated to the remaining spans.
        """
        remaining = self.bounds[1:][self.text] - np.arange(len(self.text))
        window_sums = self.hashes.copy()
        for offset, multiplier in enumerate(
            mix64(np.arange(1, width, dtype=np.uint64)) | np.uint64(1), 1
        ):
            window_sums[:-offset] += (
                self.hashes[offset:] * multiplier * (remaining[:-offset] > offset)
            )
        return mix64(window_sums), remaining >= width


class TextBlock:
    """The concatenated UTF-8 bytes of a batch of texts, each followed by a line feed. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        empty, line_feed = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(texts, empty, line_feed)
        self.offsets = np.frombuffer(
            terminated.buffers()[1], np.int64, len(terminated) + 1
        )
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])
        if lower:
            self.data = (
                self.data | (self.data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the non-whitespace bytes."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def words(self, word_mask: np.ndarray | None = None) -> Spans:
        """Return the runs of non-whitespace bytes, or of the bytes selected by ``word_mask`` if given."""
        boundaries = np.flatnonzero(
            np.diff(self.in_word() if word_mask is None else word_mask, prepend=False)
        )
        return self.spans(boundaries[::2], boundaries[1::2])

    def lines(self) -> Spans:
        """Return the line spans, excluding line feeds. Every text has at least one line."""
        ends = np.flatnonzero(self.data == 10)
        return self.spans(np.concatenate([[0], ends[:-1] + 1]), ends)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask, self.offsets)

    def without(
        self, starts: np.ndarray, ends: np.ndarray, is_valid: pa.Array
    ) -> pa.Array:
        """Return the texts with the given sorted, disjoint byte spans removed, or null where ``is_valid`` is false."""
        boundaries = np.column_stack([starts, ends]).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(self.data)),
        )
        keep_mask[self.offsets[1:] - 1] = False
        buffers = pa.py_buffer(counts_to_offsets(self.count(keep_mask))), pa.py_buffer(
            self.data[keep_mask]
        )
        return pc.if_else(
            is_valid, pa.LargeStringArray.from_buffers(len(self), *buffers), None
        )


def count_occurrences(
    spans: Spans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given one hash per span, return each hash's count within its text and a mask of first occurrences."""
    keys = hashes + mix64(spans.text.astype(np.uint64))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    group_sizes = np.diff(group_starts, append=len(keys))
    counts = np.empty(len(keys), np.int64)
    is_first = np.zeros(len(keys), bool)
    counts[order] = np.repeat(group_sizes, group_sizes)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return counts, is_first


def iter_block_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the (offset, length) of consecutive slices of ``texts``, each about ``BLOCK_BYTES`` in size."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    boundaries = [
        *np.flatnonzero(np.diff(byte_offsets // BLOCK_BYTES, prepend=-1)).tolist(),
        len(texts),
    ]
    return ((start, end - start) for start, end in zip(boundaries, boundaries[1:]))


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each contain about ``BLOCK_BYTES`` of ``text``."""
    for batch in batches:
        for start, length in iter_block_ranges(batch["text"]):
            yield batch.slice(start, length)
    # Python workers are reused across tasks and would otherwise retain the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that converts columns (lists, NumPy or Arrow arrays) to a batch with the Spark ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns):
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each block of a DataFrame with a ``text`` column."""
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(
        lambda batches: (build_batch(func(block)) for block in iter_blocks(batches)),
        schema,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def word_count(text: Column) -> Column:
    """Return the number of whitespace-separated words in ``text``."""

    def count_words(texts: pa.Array) -> pa.Array:
        blocks = (
            TextBlock(texts.slice(start, length))
            for start, length in iter_block_ranges(texts)
        )
        counts = [
            block.count(np.diff(block.in_word(), prepend=False)) // 2
            for block in blocks
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return F.arrow_udf(count_words, "long")(text)
