"""Text quality classifier using boosted trees over document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from stowhouse.llm.quality_rules import (
    SYMBOLS,
    count_duplicate_lines,
    count_repeated_words,
)
from stowhouse.llm.textblocks import (
    TextBlock,
    iter_block_ranges,
    build_byte_lookup,
    select_id_and_text,
    map_blocks,
    count_occurrences,
)

# Character classes for the byte and word-ending frequency features. All other bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    SYMBOLS,
    string.whitespace,
)
_CHAR_CLASS_LOOKUP = sum(
    build_byte_lookup(chars, class_id == 1) * np.uint8(class_id)
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
)
N_STATISTICS = 11 + 2 * (len(_CHAR_CLASSES) + 1)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return ``N_STATISTICS`` finite features per text, covering length, repetition and character class frequencies."""
    block = TextBlock(texts)
    words = block.words()
    char_classes = _CHAR_CLASS_LOOKUP[block.data]
    n_bytes = np.diff(block.offsets)
    n_words = np.maximum(words.counts, 1)
    n_lines = block.count(block.data == 10)
    word_lengths = words.ends - words.starts
    occurrences, is_first = count_occurrences(words, words.hashes)
    repeats_previous = np.diff(words.hashes, prepend=np.uint64(0)) == 0
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    last_char_classes = char_classes[words.ends - 1]
    word_totals = [
        words.per_text(word_lengths),
        words.per_text(word_lengths <= 3),
        words.per_text(word_lengths > 20),
        words.per_text(is_first),
        words.per_text(repeats_previous),
        words.per_text(occurrences - 1) / n_words,
        count_repeated_words(words),
        words.per_text(char_classes[words.starts] == 2),
        *(
            words.per_text(last_char_classes == class_id)
            for class_id in range(len(_CHAR_CLASSES) + 1)
        ),
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            words.counts / n_lines,
            count_duplicate_lines(block, words) / n_lines,
            *(total / n_words for total in word_totals),
            *(
                block.count(char_classes == class_id) / n_bytes
                for class_id in range(len(_CHAR_CLASSES) + 1)
            ),
        ]
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> BoostedTrees:
    """Train on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), sampled by ID hash.

    At most that many feature rows are collected to the driver. Labels with nulls or no matching document are
    skipped, and duplicates count once. If no labels remain, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )

    def extract_features(batch):
        return (
            batch["doc_id"],
            batch["label"],
            list(compute_text_statistics(batch["text"])),
        )

    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    features_df = map_blocks(
        labelled_docs,
        extract_features,
        "doc_id long, label int, statistics array<double>",
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_STATISTICS)
    )
    return fit_boosted_trees(features, sample["label"].to_numpy())


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality, based on the text alone. Null is scored as an empty string."""

    def score(texts: pa.Array) -> pa.Array:
        blocks = (
            texts.slice(start, length) for start, length in iter_block_ranges(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(
                        model.predict(compute_text_statistics(block))
                        for block in blocks
                    ),
                ]
            )
        )

    return F.arrow_udf(score, "double")(text)
