"""Quality filters using simple counts and a likelihood ratio of trusted text to the raw corpus (Xie et al., 2023)."""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.textblocks import (
    Spans,
    TextBlock,
    make_batch_builder,
    build_byte_lookup,
    select_id_and_text,
    iter_blocks,
    map_blocks,
    mix64,
    count_occurrences,
)

# Hash buckets for word n-grams, followed by one bucket per byte bigram.
BUCKETS, BYTE_PAIRS = 1 << 17, 1 << 16
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

_IS_SYMBOL_BYTE = build_byte_lookup(SYMBOLS)
# Character classes for word shape features. All other bytes fall into one extra class.
_SHAPE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    SYMBOLS,
)
_SHAPE_LOOKUP = sum(
    build_byte_lookup(chars, class_id == 1) * np.uint64(class_id)
    for class_id, chars in enumerate(_SHAPE_CLASSES, 1)
)


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, smoothing: float = 5.0
) -> np.ndarray:
    """Return the log probability ratio of ``trusted_docs`` to ``raw_docs`` for each hashed n-gram bucket.

    The n-grams are word unigrams, word bigrams and word shapes, counted over every text in both inputs. Both
    multinomials use the same prior of ``smoothing`` trusted occurrences per bucket, so rare n-grams are neutral.
    If either input has no words, all ratios are zero. Gibberish contains only rare words, but its byte bigrams
    do recur, so byte bigrams are modelled by a separate pair of multinomials.
    """
    trusted_counts = _count_ngram_buckets(trusted_docs)
    raw_counts = _count_ngram_buckets(raw_docs)
    if not trusted_counts[:BUCKETS].any() or not raw_counts[:BUCKETS].any():
        return np.zeros(BUCKETS + BYTE_PAIRS)
    feature_groups = slice(BUCKETS), slice(BUCKETS, None)
    expected = np.concatenate(
        [
            raw_counts[group] * (trusted_counts[group].sum() / raw_counts[group].sum())
            for group in feature_groups
        ]
    )
    return np.log((trusted_counts + smoothing) / (expected + smoothing))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.5,
    spelling_threshold: float = -0.5,
) -> DataFrame:
    """Return the counts, ``log_ratio``, ``spelling_ratio`` and ``kept`` flag for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in five-word windows that occur more
    than once. ``base_failed`` flags texts with fewer than ten words or more than 20% repeated words. Other texts
    are kept if ``log_ratio`` (the mean over word n-grams) is at least ``threshold`` and ``spelling_ratio`` (the
    mean over byte bigrams) is at least ``spelling_threshold``.

    Null and blank texts get zero for every metric and fail. Duplicate rows and rows with a null ID are evaluated
    like any other row, and texts are never truncated.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(batch):
        block = TextBlock(batch["text"])
        words = block.words()
        buckets, text_indices = _hash_ngrams(block, words)
        ngram_sums = np.bincount(
            text_indices, broadcast_ratios.value[buckets], len(block)
        )
        spelling_sums = np.add.reduceat(
            broadcast_ratios.value[BUCKETS:][_encode_byte_bigrams(block)],
            block.offsets[:-1],
        )
        return (
            batch["doc_id"],
            words.counts,
            block.count(block.in_word() & (block.data & 0xC0 != 0x80)),
            block.count(_IS_SYMBOL_BYTE[block.data]),
            count_duplicate_lines(block, words),
            count_repeated_words(words),
            ngram_sums / np.maximum(np.bincount(text_indices, minlength=len(block)), 1),
            np.where(words.counts > 0, spelling_sums / np.diff(block.offsets), 0.0),
        )

    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    ratio_fields = "log_ratio double, spelling_ratio double"
    metrics = map_blocks(
        select_id_and_text(docs),
        compute_metrics,
        f"doc_id long, {count_fields}, {ratio_fields}",
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    is_kept = (
        ~base_failed
        & (F.col("log_ratio") >= threshold)
        & (F.col("spelling_ratio") >= spelling_threshold)
    )
    flag_columns = base_failed.alias("base_failed"), is_kept.alias("kept")
    return metrics.select(*metrics.columns[:-2], *flag_columns, *metrics.columns[-2:])


def calibrate_threshold(
    held_out: DataFrame, log_ratios: np.ndarray, keep_fraction: float = 0.99
) -> float:
    """Return the strictest threshold that retains ``keep_fraction`` of trusted texts not used to fit the ratios.

    The default threshold only rejects text whose n-grams are common in the raw corpus and rare in trusted text.
    Made-up words with plausible spelling score just below zero, so rejecting them needs this tighter threshold.
    """
    scored = apply_quality_rules(held_out, log_ratios).filter("NOT base_failed")
    threshold = scored.agg(F.percentile_approx("log_ratio", 1 - keep_fraction)).first()[
        0
    ]
    if threshold is None:
        raise ValueError("no held-out text passes the base rules")
    return threshold


def count_duplicate_lines(block: TextBlock, words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = block.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return lines.per_text(has_words & ~count_occurrences(lines, lines.hashes)[1])


def count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words in each text covered by a ``REPEAT_WINDOW``-word window that occurs in it more than once."""
    window_hashes, in_bounds = words.windows(REPEAT_WINDOW)
    is_repeated = in_bounds & (count_occurrences(words, window_hashes)[0] > 1)
    is_covered = is_repeated.copy()
    for offset in range(1, REPEAT_WINDOW):
        is_covered[offset:] |= is_repeated[:-offset]
    return words.per_text(is_covered)


def _hash_ngrams(block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each n-gram in a block."""
    bigram_hashes, in_bounds = words.windows(2)
    shape_offsets = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shape_hashes = mix64(
        sum(
            _SHAPE_LOOKUP[block.data[offsets]] << np.uint64(8 * i)
            for i, offsets in enumerate(shape_offsets)
        )
    )
    buckets = np.concatenate(
        [words.hashes, bigram_hashes[in_bounds], shape_hashes]
    ) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate(
        [words.text, words.text[in_bounds], words.text]
    )


def _encode_byte_bigrams(block: TextBlock) -> np.ndarray:
    """Encode each byte and its predecessor as one integer. Every text is delimited by line feeds on both sides."""
    return np.roll(block.data, 1).astype(np.uint16) << 8 | block.data


def _count_ngram_buckets(docs: DataFrame) -> np.ndarray:
    """Count occurrences per bucket. Each task pre-aggregates its texts, and one row per bucket is collected."""
    schema = "bucket int, n long"
    build_batch = make_batch_builder(schema)

    def count_partition(batches):
        totals = np.zeros(BUCKETS + BYTE_PAIRS, np.int64)
        for batch in iter_blocks(batches):
            block = TextBlock(batch["text"])
            totals[:BUCKETS] += np.bincount(
                _hash_ngrams(block, block.words())[0], minlength=BUCKETS
            )
            totals[BUCKETS:] += np.bincount(
                _encode_byte_bigrams(block), minlength=BYTE_PAIRS
            )
        yield build_batch([np.flatnonzero(totals), totals[totals > 0]])

    bucket_totals = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(BUCKETS + BYTE_PAIRS)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts
