"""Substring deduplication: find exact and near-duplicate passages across documents using seed chaining."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.chaining import (
    MAX_SKIP,
    RESUME_WORDS,
    Match,
    align_chain,
    chain_matches,
)
from stowhouse.llm.frames import join_with_bitmap_filter, stored_steps
from stowhouse.llm.seed_join import (
    WORD_BYTES,
    Bundle,
    SeedHits,
    SeedJoin,
    Seeds,
    build_bundles,
    pack_records,
    unpack_records,
    hash_words,
)
from stowhouse.llm.seeds import (
    Matches,
    SeedingScheme,
    DenseSeedRegions,
    deserialize_arrays,
    serialize_arrays,
)
from stowhouse.llm.textblocks import (
    Spans,
    TextBlock,
    counts_to_offsets,
    coverage_mask,
    select_id_and_text,
    map_blocks,
)
from stowhouse.sources.storage import materialize, scratch_folder

# Page size, in words, used when fetching the earlier document for alignment.
PAGE_WORDS = 64

# Number of words an alignment looks ahead past its end.
_LOOKAHEAD = MAX_SKIP + RESUME_WORDS
# A chain that overruns its pages gets enough for the rest of its text, capped at this multiple of its page count.
_PAGE_EXPANSION = 256
_BUNDLE_MATCHES_SCHEMA = "bundle long, doc_ids array<long>, counts array<int>, matches binary, thickets binary"
_MATCHES_FIELD = "matches array<struct<start int, length int, other_start int>>"
_CHAINS_SCHEMA = f"doc_id long, chains array<struct<other_id long, first_page int, last_page int, {_MATCHES_FIELD}>>"
_ALIGNED_FIELD = "aligned array<struct<start int, end int, other_id long, other_start int, other_end int, identity double>>"


def find_shared_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Find passages of at least ``min_words`` words that are shared between documents, allowing for a few edits.

    Returns one row per ``doc_id``, ``start`` and ``end`` (zero-based word offsets, end exclusive), with ``other_id``,
    the lowest matching document ID found, and ``identity``, the highest fraction of unedited words. A passage
    starts and ends with matching words, and ASCII letters are compared case-insensitively.

    A seed is generated at every word, short enough that some survive any edits allowed by ``min_identity``. Longer
    seeds are added where the short ones are frequent; see ``seeds.SeedingScheme``. Each seed is joined only to the
    first document containing it, so the cost stays linear however many documents share a sentence. Matches are
    chained per document pair, and each chain is aligned for as long as the texts agree. Every exact copy of an
    earlier document's words is found. An edited copy is missed only if all of its surviving seeds also occur in
    unrelated earlier documents.

    Null texts, short texts and rows with a null ID produce no matches. Repeats within a document and duplicate rows
    do not count as shared. Texts are never truncated, and memory use is proportional to text length.
    Other columns are ignored, and an empty input returns no rows.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    aligned_dfs = []
    with stored_steps(docs.sparkSession, "passages") as scratch_dir:
        pending = build_seed_chains(
            texts, SeedingScheme(min_words, min_identity), scratch_dir
        )
        # Documents whose alignment overruns the fetched pages are retried with a much wider page range.
        while True:
            attempt = materialize(
                _align_chains(
                    _with_texts(pending, texts, scratch_dir), min_words, min_identity
                ),
                scratch_dir,
            )
            aligned_dfs.append(
                attempt.filter("chains IS NULL").select("doc_id", F.inline("aligned"))
            )
            pending = attempt.filter("chains IS NOT NULL").drop("aligned")
            if pending.isEmpty():
                break
            needed_ids = pending.selectExpr(
                "explode(array_append(chains.other_id, doc_id)) AS doc_id"
            ).distinct()
            texts = materialize(
                join_with_bitmap_filter(
                    texts, materialize(needed_ids, scratch_dir), "doc_id"
                ),
                scratch_dir,
            )

        later_side = "struct(doc_id, start, end, other_id, identity)"
        earlier_side = "struct(other_id AS doc_id, other_start AS start, other_end AS end, doc_id AS other_id, identity)"
        both_sides = reduce(DataFrame.unionByName, aligned_dfs).selectExpr(
            f"inline(array({later_side}, {earlier_side}))"
        )
        by_span = both_sides.groupBy("doc_id", "start", "end")
        return materialize(
            by_span.agg(
                F.min("other_id").alias("other_id"), F.max("identity").alias("identity")
            )
        )


def remove_shared_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove from each row of ``docs`` the passages that also occur in a document with a lower ID.

    Returns ``doc_id``, ``n_words``, ``n_shared_words`` (words in any shared passage), ``n_removed_words``, the
    ``passages`` from ``find_shared_passages`` and the remaining ``text``. Whitespace following a passage is removed
    with it. Null texts stay null, and duplicate rows each get the same result.
    """
    passage = F.struct("start", "end", "other_id", "identity")
    passages = find_shared_passages(docs, min_words, min_identity)
    passages = materialize(
        passages.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(passage)).alias("passages")
        )
    )
    passages_type = passages.schema["passages"].dataType.simpleString()

    def remove_passages(batch):
        block = TextBlock(batch["text"])
        edges = np.flatnonzero(np.diff(block.in_word(), prepend=False))
        row_indices = batch["passages"].value_parent_indices().to_numpy()
        words = Spans(
            edges[::2], edges[1::2], None, np.searchsorted(edges[::2], block.offsets)
        )
        starts, ends, other_ids, _ = (
            field.to_numpy() for field in batch["passages"].flatten().flatten()
        )
        starts, ends = (
            words.bounds[row_indices] + np.minimum(offsets, words.counts[row_indices])
            for offsets in (starts, ends)
        )
        is_copy = other_ids < batch["doc_id"].take(row_indices).to_numpy()
        is_shared = coverage_mask(starts, ends, len(words.text))
        is_removed = coverage_mask(starts[is_copy], ends[is_copy], len(words.text))
        next_starts = np.minimum(
            np.append(words.starts, len(block.data))[1:],
            block.offsets[words.text + 1] - 1,
        )
        texts = block.without(
            words.starts[is_removed], next_starts[is_removed], batch["text"].is_valid()
        )
        return (
            batch["doc_id"],
            words.counts,
            words.per_text(is_shared),
            words.per_text(is_removed),
            batch["passages"],
            texts,
        )

    joined = join_with_bitmap_filter(
        select_id_and_text(docs), passages, "doc_id", "left"
    )
    joined = joined.withColumn(
        "passages", F.coalesce("passages", F.array().cast(passages_type))
    )
    count_fields = "n_words long, n_shared_words long, n_removed_words long"
    return map_blocks(
        joined,
        remove_passages,
        f"doc_id long, {count_fields}, passages {passages_type}, text string",
    )


def build_seed_chains(
    texts: DataFrame, scheme: SeedingScheme, scratch_dir: str
) -> DataFrame:
    """Return the ``chains`` of matches with earlier documents per ``doc_id``. Document length bounds their number."""

    def serialize_short_hits(bundle: Bundle, hits: SeedHits) -> list:
        matches = scheme.matches(bundle, hits)
        serialized = serialize_arrays(matches), serialize_arrays(
            scheme.thickets(bundle, hits.places, matches)
        )
        return [
            [value]
            for value in (
                bundle.row["bundle"],
                bundle.row["doc_ids"],
                bundle.row["counts"],
                *serialized,
            )
        ]

    def build_long_seeds(bundle: Bundle) -> Seeds:
        return scheme.long(
            DenseSeedRegions(*deserialize_arrays(bundle.row["thickets"]))
        )

    def chain_all_hits(bundle: Bundle, hits: SeedHits) -> list:
        chains = defaultdict(list)
        matches = scheme.matches(
            bundle, hits, Matches(*deserialize_arrays(bundle.row["matches"]))
        )
        for text_index, chain in _iter_chains(bundle, matches, scheme):
            chains[text_index].append(chain)
        return [bundle.doc_ids[list(chains)], list(chains.values())]

    with scratch_folder(texts.sparkSession, "thickets") as matches_dir:
        with scratch_folder(texts.sparkSession, "bundles") as bundles_dir:
            bundles = build_bundles(texts, bundles_dir)
            seed_join = SeedJoin(bundles)
            short_matches = seed_join.meet(
                bundles,
                scheme.short,
                serialize_short_hits,
                _BUNDLE_MATCHES_SCHEMA,
                matches_dir,
            )
        return materialize(
            seed_join.meet(
                short_matches,
                build_long_seeds,
                chain_all_hits,
                _CHAINS_SCHEMA,
                matches_dir,
            ).distinct(),
            scratch_dir,
        )


def _iter_chains(
    bundle: Bundle, matches: Matches, scheme: SeedingScheme
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(text index, chain)`` pairs. Each chain includes the page range that its alignment may need."""
    text_indices = bundle.text[matches.places]
    starts = bundle.start[matches.places]
    columns = (
        text_indices,
        matches.other_ids,
        starts,
        matches.other_starts,
        matches.support,
        matches.lengths,
    )
    for (text_index, other_id), rows in groupby(
        sorted(zip(*(column.tolist() for column in columns))), itemgetter(0, 1)
    ):
        support = {
            Match(a, a + length, b, b + length): n_words
            for _, _, a, b, n_words, length in rows
        }
        for chain in chain_matches(list(support)):
            if sum(map(support.get, chain)) >= scheme.min_support:
                other_start = chain[0].other_start
                other_end = chain[-1].other_end
                margin = (
                    max(scheme.min_words - (other_end - other_start), 0)
                    + scheme.edits
                    + _LOOKAHEAD
                )
                page_range = (
                    max(other_start - margin, 0) // PAGE_WORDS,
                    (other_end + margin) // PAGE_WORDS,
                )
                yield text_index, (
                    other_id,
                    *page_range,
                    [(match.start, match.length, match.other_start) for match in chain],
                )


def _with_texts(chains: DataFrame, texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Join in each document's ``text`` and the ``pages`` of earlier documents. Only required pages are shuffled."""
    chain_pages_expr = "transform(sequence(chain.first_page, chain.last_page), page -> struct(chain.other_id, page))"
    page_requests = chains.selectExpr(
        "doc_id",
        f"inline(array_distinct(flatten(transform(chains, chain -> {chain_pages_expr}))))",
    )
    pages_by_source = page_requests.groupBy(F.col("other_id").alias("doc_id")).agg(
        F.collect_set("page").alias("pages")
    )

    def extract_pages(batch):
        word_hashes = hash_words(batch["text"])
        row_indices = batch["pages"].value_parent_indices()
        page_numbers = batch["pages"].flatten()
        packed = [pack_records([hashes], [WORD_BYTES]) for hashes in word_hashes]
        page_bytes = [
            packed[i][page * PAGE_WORDS :][:PAGE_WORDS].tobytes()
            for i, page in zip(row_indices.tolist(), page_numbers.tolist())
        ]
        return batch["doc_id"].take(row_indices), page_numbers, page_bytes

    sources = join_with_bitmap_filter(
        texts, materialize(pages_by_source, scratch_dir), "doc_id"
    )
    pages = map_blocks(sources, extract_pages, "other_id long, page int, words binary")
    fetched = page_requests.join(pages.hint("merge"), ["other_id", "page"])
    fetched = fetched.groupBy("doc_id").agg(
        F.collect_list(F.struct("other_id", "page", "words")).alias("pages")
    )
    return join_with_bitmap_filter(texts, chains, "doc_id").join(
        fetched.hint("merge"), "doc_id"
    )


def _align_chains(df: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    """Return each document's ``aligned`` passages, plus its ``chains`` with wider page ranges if it needs a retry."""

    def align_text(
        words: np.ndarray, chains: list[tuple], fetched_pages: list[tuple]
    ) -> tuple[list | None, list]:
        pages = {
            (other_id, page): packed for other_id, page, packed in sorted(fetched_pages)
        }
        chains.sort(key=lambda chain: -sum(length for _, length, _ in chain[-1]))
        covered = bytearray(len(words))
        aligned = []
        expanded_chains = []
        for other_id, first_page, last_page, matches in chains:
            words_before = words_after = 0
            if any(
                covered.find(0, start, start + length) >= 0
                for start, length, _ in matches
            ):
                (other_words,) = unpack_records(
                    b"".join(
                        pages[other_id, page]
                        for page in range(first_page, last_page + 1)
                    ),
                    [WORD_BYTES],
                )
                window_start, window_end = (
                    first_page * PAGE_WORDS,
                    (last_page + 1) * PAGE_WORDS,
                )
                chain = [
                    Match(a, a + length, b - window_start, b - window_start + length)
                    for a, length, b in matches
                ]
                for alignment in align_chain(
                    words, other_words, chain, covered, min_words, min_identity
                ):
                    other_span = (
                        window_start + alignment.other_start,
                        window_start + alignment.other_end,
                    )
                    aligned.append(
                        (
                            alignment.start,
                            alignment.end,
                            other_id,
                            *other_span,
                            1 - alignment.edits / alignment.length,
                        )
                    )
                    words_before = max(
                        words_before,
                        alignment.start * (other_span[0] < window_start + _LOOKAHEAD),
                    )
                    words_after = max(
                        words_after,
                        (len(words) - alignment.end)
                        * (other_span[1] > window_end - _LOOKAHEAD),
                    )
            max_extra_pages = _PAGE_EXPANSION * (last_page + 1 - first_page)
            pages_before, pages_after = (
                min(-(-2 * n_words // PAGE_WORDS), max_extra_pages)
                for n_words in (words_before, words_after)
            )
            expanded_chains.append(
                (
                    other_id,
                    max(first_page - pages_before, 0),
                    last_page + pages_after,
                    matches,
                )
            )
        return None if expanded_chains == chains else expanded_chains, aligned

    def align_batch(batch):
        results = map(
            align_text,
            hash_words(batch["text"]),
            _as_tuples(batch["chains"]),
            _as_tuples(batch["pages"]),
        )
        return batch["doc_id"], *zip(*results)

    return map_blocks(df, align_batch, f"{_CHAINS_SCHEMA}, {_ALIGNED_FIELD}")


def _as_tuples(values: pa.Array) -> list:
    """Convert null-free nested lists and structs to lists and tuples. Much faster than ``to_pylist``, which builds dicts."""
    if pa.types.is_list(values.type):
        items = _as_tuples(values.flatten())
        return [
            items[start:end]
            for start, end in pairwise(
                counts_to_offsets(values.value_lengths().to_numpy()).tolist()
            )
        ]
    if pa.types.is_struct(values.type):
        return list(zip(*map(_as_tuples, values.flatten())))
    return values.to_numpy(zero_copy_only=False).tolist()
