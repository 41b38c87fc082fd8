"""Join every seed in a corpus to the first document that contains it.

A seed starts at every word, so one row per seed would be many times the size of the corpus. Instead, texts are
grouped into bundles, and seeds are shuffled as packed records, with one row (a "cell") per bundle and hash range.
Seeds are deduplicated within each bundle, so even a seed that occurs in a third of all texts causes no skew.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.textblocks import (
    TextBlock,
    make_batch_builder,
    iter_blocks,
    segment_positions,
)
from stowhouse.sources.storage import materialize, scratch_folder

# Tasks process one bundle or hash range at a time to bound memory usage. An oversized text gets its own bundle.
BUNDLE_WORDS, RANGE_SEEDS = 1 << 19, 1 << 20
# Large shuffles are split into this many sequential passes to reduce peak disk usage.
N_PASSES = 2
# Bytes stored per word hash and per seed hash (excluding the seed's range ID).
WORD_BYTES, KEY_BYTES = 3, 5

_KEY_BITS = np.uint64(8 * KEY_BYTES)
_CELL_SCHEMA = "bundle long, range long, records binary"


def pack_records(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    """Pack 64-bit columns into one row of bytes per record, keeping the lowest ``widths`` bytes of each column."""
    byte_columns = (
        np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8) for column in columns
    )
    return np.hstack(
        [column[:, :width] for column, width in zip(byte_columns, widths, strict=True)]
    )


def unpack_records(records: bytes, widths: Sequence[int]) -> list[np.ndarray]:
    """Decode the output of ``pack_records`` into unsigned integer columns."""
    padded = records + bytes(8 + sum(widths))
    record_size = sum(widths)
    fields = (
        np.ndarray(len(records) // record_size, "<u8", padded, offset, (record_size,))
        for offset in accumulate(widths, initial=0)
    )
    return [
        field & np.uint64((1 << 8 * width) - 1) for field, width in zip(fields, widths)
    ]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of truncated word hashes for each text, ignoring ASCII case."""
    words = TextBlock(texts, lower=True).words()
    return np.split(
        words.hashes & np.uint64((1 << 8 * WORD_BYTES) - 1), words.bounds[1:-1]
    )


class Bundle:
    """A stored ``row`` of texts, sorted by document ID.

    For each word, ``text`` is its text's index, ``start`` its offset in that text, and ``left`` the words remaining.
    """

    def __init__(self, row: dict):
        self.row = row
        self.doc_ids = np.array(row["doc_ids"], np.int64)
        counts = np.array(row["counts"], np.int64)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = segment_positions(counts)
        self.left = np.repeat(counts, counts) - self.start

    def words(self) -> np.ndarray:
        return unpack_records(self.row["words"], [WORD_BYTES])[0]


class Seeds(NamedTuple):
    """Seed hashes, their start positions in a bundle, and the number of consecutive words each guarantees to match.

    Seeds with equal hashes are ordered by position.
    """

    keys: np.ndarray
    places: np.ndarray
    lengths: np.ndarray


class SeedHits(NamedTuple):
    """A bundle's seeds that occur in multiple documents, with the document ID and offset of each first occurrence."""

    places: np.ndarray
    lengths: np.ndarray
    first_ids: np.ndarray
    first_starts: np.ndarray


def build_bundles(texts: DataFrame, scratch: str) -> DataFrame:
    """Hash the words of ``texts`` and materialize them as numbered bundles, without a shuffle."""
    schema = "doc_ids array<long>, counts array<int>, words binary"
    build_batch = make_batch_builder(schema)

    def pack_bundle(buffered_docs: list) -> pa.RecordBatch:
        doc_ids, word_hashes = zip(*sorted(buffered_docs, key=lambda doc: doc[0]))
        return build_batch(
            [
                [doc_ids],
                [list(map(len, word_hashes))],
                [pack_records([np.concatenate(word_hashes)], [WORD_BYTES]).tobytes()],
            ]
        )

    def iter_bundles(batches):
        buffered_docs, n_words = [], 0
        for block in iter_blocks(batches):
            word_hashes = hash_words(block["text"])
            buffered_docs += zip(block["doc_id"].to_pylist(), word_hashes)
            n_words += sum(map(len, word_hashes)) + len(word_hashes)
            if n_words >= BUNDLE_WORDS:
                yield pack_bundle(buffered_docs)
                buffered_docs, n_words = [], 0
        if buffered_docs:
            yield pack_bundle(buffered_docs)

    return materialize(
        texts.mapInArrow(iter_bundles, schema).withColumn(
            "bundle", F.monotonically_increasing_id()
        ),
        scratch,
    )


class _UniqueValues:
    """An array's sorted unique ``values``, with the first and last index of each in ``firsts`` and ``lasts``."""

    def __init__(self, values: np.ndarray):
        # np.sort is several times faster than np.argsort, so pack each value's index into its low bits.
        # Afterwards, only values that differ solely in the dropped bits can still be out of order.
        index_bits = len(values).bit_length()
        dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
        packed = np.sort(
            values >> dropped_bits << index_bits
            | np.arange(len(values), dtype=np.uint64)
        )
        order = packed.view(np.int64) & (1 << index_bits) - 1
        sorted_values = values[order]
        if (sorted_values[1:] < sorted_values[:-1]).any():
            corrected_order = np.argsort(sorted_values, kind="stable")
            order = order[corrected_order]
            sorted_values = sorted_values[corrected_order]
        is_first = np.append(True, sorted_values[1:] != sorted_values[:-1])[
            : len(values)
        ]
        self.order = order
        self.heads = np.flatnonzero(is_first)
        self.values = sorted_values[is_first]
        self.firsts = order[is_first]
        self.lasts = order[np.roll(is_first, -1)]
        self._fresh = is_first

    def numbers(self) -> np.ndarray:
        """Return the inverse indices, which map each input value to its index among the unique values."""
        inverse = np.empty(len(self.order), np.int32)
        inverse[self.order] = np.cumsum(self._fresh, dtype=np.int32) - 1
        return inverse

    def repeated(self) -> np.ndarray:
        """Return the sorted indices of input values that occur more than once."""
        return np.sort(self.order[~(self._fresh & np.roll(self._fresh, -1))])

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self.order], self.heads)


class SeedJoin:
    """Seed join over the bundles of one corpus. The corpus size sets the number of hash ranges and the record width."""

    def __init__(self, bundles: DataFrame):
        texts = bundles.select(F.inline(F.arrays_zip("doc_ids", "counts")))
        stats = texts.agg(
            F.min("doc_ids"), F.max("doc_ids"), F.max("counts"), F.sum("counts")
        ).first()
        self._least_id, max_id, max_words, n_words = (stat or 0 for stat in stats)
        self._widths = KEY_BYTES, *(
            -(-max(n, 1).bit_length() // 8)
            for n in (max_id - self._least_id, max_words)
        )
        self._n_keys = (
            np.uint64(N_PASSES * min(n_words // (N_PASSES * RANGE_SEEDS) + 1, 1 << 22))
            << _KEY_BITS
        )
        self._build = make_batch_builder(_CELL_SCHEMA)

    def meet(
        self,
        bundles: DataFrame,
        extract_seeds: Callable[[Bundle], Seeds],
        process_hits: Callable[[Bundle, SeedHits], Sequence],
        schema: str,
        scratch: str,
    ) -> DataFrame:
        """Join the seeds of all bundles and materialize the columns that ``process_hits`` returns for each bundle."""
        build_batch = make_batch_builder(schema)

        def find_shared_seeds(pass_index: int) -> DataFrame:
            seeds_df = bundles.mapInArrow(
                lambda batches: self._offer(batches, extract_seeds, pass_index),
                _CELL_SCHEMA,
            )
            return seeds_df.groupBy("range").applyInArrow(
                lambda cells: self._answer(cells), _CELL_SCHEMA
            )

        def process_bundle(bundle_rows, cells):
            bundle = Bundle(bundle_rows.to_pylist()[0])
            return pa.Table.from_batches(
                [
                    build_batch(
                        process_hits(
                            bundle, self._hits(bundle, extract_seeds(bundle), cells)
                        )
                    )
                ]
            )

        def is_in_pass(pass_index: int) -> Column:
            return F.pmod(F.xxhash64("bundle"), F.lit(N_PASSES)) == pass_index

        def compute_results(pass_index: int) -> DataFrame:
            grouped_bundles, grouped_seeds = (
                df.filter(is_in_pass(pass_index)).groupBy("bundle")
                for df in (bundles, shared_seeds_df)
            )
            return grouped_bundles.cogroup(grouped_seeds).applyInArrow(
                process_bundle, schema
            )

        with scratch_folder(bundles.sparkSession, "seeds") as temp_dir:
            shared_seeds_df = _materialize_in_passes(find_shared_seeds, temp_dir)
            return _materialize_in_passes(compute_results, scratch)

    def _offer(
        self,
        batches: Iterator,
        extract_seeds: Callable[[Bundle], Seeds],
        pass_index: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each bundle's distinct seeds for this pass, with their first occurrence in the bundle."""
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            bundle = Bundle(row)
            seeds = extract_seeds(bundle)
            keys = seeds.keys % self._n_keys
            in_pass = (keys >> _KEY_BITS) % N_PASSES == pass_index
            unique_keys = _UniqueValues(keys[in_pass])
            first_positions = seeds.places[in_pass][unique_keys.firsts]
            first_occurrences = (
                bundle.doc_ids[bundle.text[first_positions]] - self._least_id,
                bundle.start[first_positions],
            )
            range_ids, records = self._cells(
                (unique_keys.values >> _KEY_BITS).astype(np.int64),
                [unique_keys.values, *first_occurrences],
            )
            yield self._build(
                [np.full(len(range_ids), row["bundle"]), range_ids, records]
            )

    def _answer(self, cells: pa.Table) -> pa.Table:
        """Return the first occurrence of each multi-document seed in a hash range, for every bundle that emitted it."""
        cell_indices, columns = self._records(cells)
        duplicate_indices = _UniqueValues(columns[0]).repeated()
        cell_indices, keys, doc_ids, starts = (
            column[duplicate_indices] for column in (cell_indices, *columns)
        )
        unique_keys = _UniqueValues(keys)
        inverse = unique_keys.numbers()
        first_ids = unique_keys.reduce(np.minimum, doc_ids)
        first_starts = unique_keys.reduce(
            np.minimum,
            np.where(doc_ids == first_ids[inverse], starts, starts.max(initial=0)),
        )
        is_shared = (first_ids < unique_keys.reduce(np.maximum, doc_ids))[inverse]
        shared_seeds = (
            keys[is_shared],
            first_ids[inverse[is_shared]],
            first_starts[inverse[is_shared]],
        )
        matched_cells, records = self._cells(cell_indices[is_shared], shared_seeds)
        cell_keys = (
            cells[name].to_numpy()[matched_cells] for name in ("bundle", "range")
        )
        return pa.Table.from_batches([self._build([*cell_keys, records])])

    def _hits(self, bundle: Bundle, seeds: Seeds, shared_seeds: pa.Table) -> SeedHits:
        unique_keys = _UniqueValues(seeds.keys % self._n_keys)
        first_positions = seeds.places[unique_keys.firsts]
        last_positions = seeds.places[unique_keys.lasts]
        first_ids = bundle.doc_ids[bundle.text[first_positions]]
        first_starts = bundle.start[first_positions]
        is_shared = first_ids < bundle.doc_ids[bundle.text[last_positions]]

        cell_indices, (keys, doc_ids, starts) = self._records(shared_seeds)
        range_ids = shared_seeds["range"].to_numpy().astype(np.uint64)
        matched_indices = np.searchsorted(
            unique_keys.values, range_ids[cell_indices] << _KEY_BITS | keys
        )
        first_ids[matched_indices], first_starts[matched_indices] = (
            doc_ids.view(np.int64) + self._least_id,
            starts,
        )
        is_shared[matched_indices] = True
        inverse = unique_keys.numbers()
        is_hit = is_shared[inverse]
        return SeedHits(
            seeds.places[is_hit],
            seeds.lengths[is_hit],
            first_ids[inverse[is_hit]],
            first_starts[inverse[is_hit]],
        )

    def _cells(
        self, group_ids: np.ndarray, columns: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct ``group_ids`` and the packed records of each group. ``group_ids`` must be sorted."""
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        offsets = np.append(group_starts, len(group_ids)) * sum(self._widths)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(pack_records(columns, self._widths).tobytes()),
        ]
        return group_ids[group_starts], pa.Array.from_buffers(
            pa.large_binary(), len(group_starts), buffers
        )

    def _records(self, cells: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Unpack ``cells`` and return each record's cell index along with the record columns."""
        counts = pc.binary_length(cells["records"]).to_numpy() // sum(self._widths)
        return np.repeat(np.arange(len(cells)), counts), unpack_records(
            b"".join(cells["records"].to_pylist()), self._widths
        )


def _materialize_in_passes(part: Callable[[int], DataFrame], scratch: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (materialize(part(pass_index), scratch) for pass_index in range(N_PASSES)),
    )
