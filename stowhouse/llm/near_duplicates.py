"""Near-duplicate detection with MinHash LSH: candidates are filtered by signature and verified by exact Jaccard."""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.components import connected_components, build_edges_within_groups
from stowhouse.llm.frames import (
    join_with_bitmap_filter,
    pack_row_struct,
    aggregate_by_key,
    unpack_row_struct,
)
from stowhouse.llm.textblocks import (
    TextBlock,
    hash_with_position,
    counts_to_offsets,
    select_id_and_text,
    map_blocks,
    mix64,
)
from stowhouse.sources.storage import materialize, scratch_folder

N_HASHES = 192
# Maximum probability that LSH misses a pair exactly at the threshold. Bands are as selective as this allows.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Reject a pair if its signature agreement is more than this many standard deviations below what the threshold implies.
SIGNATURE_SLACK = 5.5
# Average number of documents and shingles held in memory per comparison tile.
TILE_DOCUMENTS, TILE_SHINGLES = 256, 500_000


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster ``docs``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each document is represented by its set of word n-grams of length ``shingle_words``, with A-Z lowercased; a
    shorter text is a single shingle. Documents with a Jaccard similarity of at least ``threshold`` share an edge.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    Null or wordless texts have no shingles and match nothing. Duplicate rows get the same result. Rows with
    a null id are excluded from matching and are kept, with a null ``component_id``.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        minhashes = materialize(
            _compute_minhash_signatures(
                select_id_and_text(docs), shingle_words, rows_per_band(threshold)
            ),
            scratch_dir,
        )
        eligible = minhashes.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        # Deduplicate identical shingle sets first: link each to the smallest doc_id, and run LSH on that one only.
        representatives = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("holders")
        )
        representatives = materialize(
            representatives.filter("holders > 1"), scratch_dir
        )
        exact_edges = eligible.join(representatives, "digest").filter("doc_id != first")
        exact_edges = materialize(
            exact_edges.select(F.col("doc_id").alias("a"), F.col("first").alias("b")),
            scratch_dir,
        )
        distinct_docs = eligible.withColumnRenamed("doc_id", "id").join(
            exact_edges, F.col("id") == F.col("a"), "left_anti"
        )

        candidate_groups = _find_candidate_groups(distinct_docs, threshold, scratch_dir)
        texts = select_id_and_text(docs).toDF("id", "content")
        match_fn = partial(
            _match_by_exact_jaccard,
            shingle_words=shingle_words,
            threshold=Fraction(str(threshold)),
        )
        edges = build_edges_within_groups(
            candidate_groups,
            lambda df: join_with_bitmap_filter(texts, df, "id"),
            match_fn,
            scratch_dir,
        )
        components = connected_components(
            edges.union(exact_edges), scratch_dir
        ).withColumnRenamed("id", "doc_id")

        clusters = minhashes.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return materialize(clusters)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document from each cluster found by ``cluster_near_duplicates``."""
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    duplicates = clusters.filter("NOT kept").select("doc_id", "kept")
    packed = pack_row_struct(docs, doc_id=F.col("doc_id").cast("long"))
    return unpack_row_struct(
        join_with_bitmap_filter(packed, duplicates, "doc_id", "left").filter(
            "kept IS NULL"
        )
    )


def rows_per_band(threshold: float) -> int:
    """Return the largest number of rows per LSH band that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
    valid_sizes = (
        rows
        for rows in range(1, 17)
        if (1 - threshold**rows) ** (N_HASHES // rows) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_sizes, default=1)


def _find_candidate_groups(
    distinct_docs: DataFrame, threshold: float, scratch_dir: str
) -> DataFrame:
    """Group documents connected by shared LSH bands and similar signatures. Every true match lies within a group."""
    buckets = distinct_docs.select("id", F.explode("bands").alias("group"))
    buckets = buckets.withColumns(
        {"share": F.lit(1 / TILE_DOCUMENTS), "priority": F.xxhash64("id", "group")}
    )
    signatures = distinct_docs.select("id", F.col("signature").alias("content"))
    min_matches = N_HASHES * threshold - SIGNATURE_SLACK * math.sqrt(
        N_HASHES * threshold * (1 - threshold)
    )
    edges = build_edges_within_groups(
        buckets,
        lambda df: df.join(signatures, "id"),
        partial(_match_signatures, least=min_matches),
        scratch_dir,
    )
    components = connected_components(edges, scratch_dir).toDF("id", "group")
    members = components.union(
        components.select(F.col("group").alias("id"), "group").distinct()
    ).join(distinct_docs, "id")

    # The member with the most frequent bands in its group is the best pivot, as it is similar to the most others.
    bands = members.select(
        "id", "group", "n_shingles", F.explode("bands").alias("band")
    )
    bands = materialize(bands, scratch_dir)
    bands_with_counts = bands.join(
        aggregate_by_key(bands, "band", holders=F.count("*")), "band"
    )
    ranked = bands_with_counts.groupBy("group", "id", "n_shingles").agg(
        F.sum("holders").alias("priority")
    )
    tile_fraction = F.greatest(
        F.col("n_shingles") / TILE_SHINGLES, F.lit(1 / TILE_DOCUMENTS)
    )
    return materialize(
        ranked.select("group", "id", tile_fraction.alias("share"), "priority"),
        scratch_dir,
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = TextBlock(texts, lower=True).words()
    window_hashes, _ = words.windows(shingle_words)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        shingles = np.sort(
            window_hashes[start : start + max(count - shingle_words + 1, min(count, 1))]
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def _compute_minhash_signatures(
    docs: DataFrame, shingle_words: int, band_rows: int
) -> DataFrame:
    """Compute each document's shingle count, shingle set digest, LSH band keys and signature (one byte per hash)."""
    multipliers, increments = np.random.default_rng(0).integers(
        1 << 32, size=(2, N_HASHES), dtype=np.uint32
    )
    n_banded_hashes = N_HASHES // band_rows * band_rows

    def minhash_block(block):
        shingle_sets = _build_shingle_sets(block["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[non_empty]
        hashed = np.empty_like(values)
        minhashes = np.zeros((len(shingle_sets), N_HASHES), np.uint64)
        for column, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            np.add(np.multiply(values, multiplier, out=hashed), increment, out=hashed)
            minhashes[non_empty, column] = np.minimum.reduceat(hashed, starts)
        bands = hash_with_position(
            minhashes[:, :n_banded_hashes] << np.uint64(32), np.arange(n_banded_hashes)
        )
        bands = (
            bands.reshape(len(shingle_sets), -1, band_rows).sum(axis=2).view(np.int64)
        )
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        signatures = [row.tobytes() for row in mix64(minhashes).astype(np.uint8)]
        return block["doc_id"], sizes, digests, list(bands), signatures

    return map_blocks(
        docs,
        minhash_block,
        "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary",
    )


def _match_signatures(signatures: pa.Array, least: float) -> np.ndarray:
    matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, N_HASHES
    )
    return (
        np.array([(matrix == row).sum(axis=1, dtype=np.uint8) for row in matrix])
        >= least
    )


def _match_by_exact_jaccard(
    texts: pa.Array, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of texts whose exact Jaccard similarity is at least ``threshold``."""
    shingle_sets = _build_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = 8192
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
