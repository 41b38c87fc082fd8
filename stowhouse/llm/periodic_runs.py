"""Detect and collapse periodic runs of words, as found in spam, broken scrapes and degenerate model output."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowhouse.llm.grammar import Runs, find_maximal_runs
from stowhouse.llm.textblocks import (
    Spans,
    TextBlock,
    coverage_mask,
    select_id_and_text,
    map_blocks,
    count_occurrences,
    segment_positions,
)

# Prefilter window size. Every window of this many words in a run recurs in that run, so rare windows rule out runs.
_WINDOW_WORDS = 3

_RUN_FIELDS = ("start", "length", "period")


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped_words`` and the collapsed ``text`` for each row of ``docs``.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats`` times its smallest
    period. Runs have a ``start`` (zero-based word offset), ``length`` and ``period``, are sorted by start and period,
    and may nest or overlap. A word is dropped, along with its preceding whitespace, if it lies after the first
    period of any run. Words are compared exactly, using 64-bit hashes.

    Runs are found using a Re-Pair grammar shared by adjacent texts; see ``grammar.find_maximal_runs``. No shuffle
    is needed. Texts are searched in full for all periods, and memory use is proportional to text length.
    Null and blank texts have no runs and are returned unchanged. Duplicate rows and rows with a null ID each get
    their own result, other columns are ignored, and an empty input returns no rows.
    """
    if min_repeats < 2 or min_words < _WINDOW_WORDS:
        raise ValueError(f"a run has at least two periods and {_WINDOW_WORDS} words")

    def collapse_batch(batch):
        block = TextBlock(batch["text"])
        words = block.words()
        runs = _find_block_runs(words, min_words, min_repeats)
        is_dropped = coverage_mask(
            runs.starts + runs.periods, runs.ends, len(words.starts)
        )
        dropped_indices = np.flatnonzero(is_dropped)
        fields = (
            runs.starts - words.bounds[words.text[runs.starts]],
            runs.ends - runs.starts,
            runs.periods,
        )
        runs_per_text = pa.ListArray.from_arrays(
            np.searchsorted(runs.starts, words.bounds),
            pa.StructArray.from_arrays(fields, _RUN_FIELDS),
        )
        texts = block.without(
            words.ends[dropped_indices - 1],
            words.ends[dropped_indices],
            batch["text"].is_valid(),
        )
        return (
            batch["doc_id"],
            words.counts,
            runs_per_text,
            words.per_text(is_dropped),
            texts,
        )

    run_schema = ", ".join(f"{name} long" for name in _RUN_FIELDS)
    schema = f"doc_id long, n_words long, runs array<struct<{run_schema}>>, n_dropped_words long, text string"
    return map_blocks(select_id_and_text(docs), collapse_batch, schema)


def _find_block_runs(words: Spans, min_words: int, min_repeats: int) -> Runs:
    """Find the runs in a block, with positions given as word indices into the block.

    A run cannot contain a window that occurs too rarely in its text. Splitting the texts at those
    windows therefore loses no runs, and only segments that are long enough are passed to the grammar.
    """
    periods = range(1, min_words + _WINDOW_WORDS)
    min_occurrences = min(
        (max(min_words, min_repeats * period) - _WINDOW_WORDS + 1) // period
        for period in periods
    )
    window_hashes, in_bounds = words.windows(_WINDOW_WORDS)
    is_candidate = in_bounds & (
        count_occurrences(words, window_hashes)[0] >= min_occurrences
    )
    edges = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2] + _WINDOW_WORDS - 1
    starts = starts[lengths >= min_words]
    lengths = lengths[lengths >= min_words]
    word_indices = np.repeat(starts, lengths) + segment_positions(lengths)
    runs = find_maximal_runs(
        np.unique(words.hashes[word_indices], return_inverse=True)[1],
        lengths,
        min_words,
        min_repeats,
    )
    return Runs(
        word_indices[runs.starts], word_indices[runs.ends - 1] + 1, runs.periods
    )
