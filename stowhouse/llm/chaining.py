"""Chaining of seed matches between two texts, and their alignment into approximately matching passages."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Gap penalty per word skipped in either text, in units of matched words.
GAP_COST = 0.05
# An alignment extends across a gap of up to MAX_SKIP words if RESUME_WORDS matching words follow.
MAX_SKIP, RESUME_WORDS = 12, 3


class Match(NamedTuple):
    """Word range ``start`` to ``end`` in one text, aligned with ``other_start`` to ``other_end`` in another."""

    start: int
    end: int
    other_start: int
    other_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.other_end - self.other_start)


class MaxFenwickTree:
    """Fenwick tree supporting prefix-maximum queries and point updates in logarithmic time."""

    def __init__(self, size: int, least):
        self._least = least
        self._nodes = [least] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def best_below(self, index: int):
        best = self._least
        while index > 0:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def max_allowed_edits(length: int, min_identity: float) -> int:
    """Return the maximum number of edits allowed in a passage of ``length`` words."""
    return int((1 - min_identity) * length + 1e-9)


def chain_matches(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition matches into colinear chains, highest-scoring chain first.

    A chain's score is its matched word count minus ``GAP_COST`` per skipped word. The penalty is linear, so the
    best predecessor of a match is a prefix maximum over the matches that end before it, kept in a Fenwick tree.
    """
    other_ends = sorted({match.other_end for match in matches})
    tree = MaxFenwickTree(len(other_ends), (float("-inf"), -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [(m.end, False, i) for i, m in enumerate(matches)] + [
        (m.start, True, i) for i, m in enumerate(matches)
    ]
    for _, is_start, i in sorted(events):
        match = matches[i]
        if is_start:
            best_score, best_idx = tree.best_below(
                bisect_right(other_ends, match.other_start)
            )
            gain = best_score - GAP_COST * (match.start + match.other_start)
            scores[i], predecessors[i] = match.length + max(gain, 0), (
                best_idx if gain > 0 else -1
            )
        else:
            adjusted_score = scores[i] + GAP_COST * (match.end + match.other_end)
            tree.raise_to(bisect_left(other_ends, match.other_end), (adjusted_score, i))

    chains, unassigned = [], set(range(len(matches)))
    for i in sorted(unassigned, key=lambda i: (-scores[i], matches[i])):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: np.ndarray,
    other_words: np.ndarray,
    chain: Sequence[Match],
    covered: bytearray,
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Extend a chain's matches into passages and mark them in ``covered``. Fully covered matches are skipped.

    Each match is extended in both directions, bridging mismatches with the shortest gap after which the
    texts agree again; a gap costs as many edits as its longer side. If the alignment's identity is below
    ``min_identity``, its exact runs are considered individually. Gaps overcount closely spaced edits and cannot
    bridge edits near an end, so any match still uncovered falls back to edit-distance alignment.
    """
    aligned_end, accepted = (0, 0), []

    def needs_alignment(match: Match) -> bool:
        # Seeds are matched by hash, so compare the actual words to rule out collisions.
        start, end, other_start, other_end, _ = match
        has_uncovered_words = covered.find(0, start, end) >= 0
        return (
            has_uncovered_words
            and words[start:end].tobytes()
            == other_words[other_start:other_end].tobytes()
        )

    def accept_passages(passages: list[Match]) -> None:
        for passage in passages:
            if passage.length >= min_words:
                accepted.append(passage)
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )

    context_words = words[
        max(chain[0].start - len(other_words), 0) : chain[-1].end + len(other_words)
    ]
    if not any(map(needs_alignment, chain)) or not _has_min_word_overlap(
        context_words, other_words, min_words, min_identity
    ):
        return []
    for match in filter(needs_alignment, chain):
        start, other_start = match.start, match.other_start
        if (
            match.length < min_words
            and start < aligned_end[0]
            and other_start < aligned_end[1]
        ):
            continue
        reversed_runs = _extend_alignment(
            words[:start][::-1], other_words[:other_start][::-1], 0, 0
        )
        left_runs = [
            Match(start - b, start - a, other_start - d, other_start - c)
            for a, b, c, d, _ in reversed_runs
        ]
        right_runs = _extend_alignment(
            words, other_words, left_runs[0].start, left_runs[0].other_start
        )
        runs, edits = [*left_runs[:0:-1], *right_runs], sum(
            run.edits for run in reversed_runs + right_runs
        )
        alignment = Match(
            runs[0].start, runs[-1].end, runs[0].other_start, runs[-1].other_end, edits
        )
        aligned_end = (alignment.end, alignment.other_end)
        meets_identity = edits <= max_allowed_edits(alignment.length, min_identity)
        accept_passages(
            [alignment] if meets_identity else [run._replace(edits=0) for run in runs]
        )
    for match in filter(needs_alignment, chain):
        accept_passages(
            _align_by_edit_distance(
                words,
                other_words,
                match.start,
                match.other_start,
                min_words,
                min_identity,
            )
        )
    return accepted


def _has_min_word_overlap(
    words: np.ndarray, other_words: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Check whether any span has enough words that also occur in ``other_words`` to form a passage.

    This prefilter rejects most chains.
    """
    in_other = np.zeros(1 << 16, bool)
    min_matches = min_words - max_allowed_edits(min_words, min_identity)
    in_other[other_words.astype(np.uint16)] = True
    prefix_scores = np.append(
        0, np.cumsum(in_other[words.astype(np.uint16)] - min_identity)
    )
    return bool(
        (
            prefix_scores[min_matches:]
            > np.minimum.accumulate(prefix_scores[:-min_matches]) - 1e-6
        ).any()
    )


def _align_by_edit_distance(
    words: np.ndarray,
    other_words: np.ndarray,
    start: int,
    other_start: int,
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Return the best passage, if any, within ``2 * min_words`` of the anchor that has matching words at both ends."""
    window = 2 * min_words
    left = words[:start][::-1][:window]
    other_left = other_words[:other_start][::-1][:window]
    right = words[start : start + window]
    other_right = other_words[other_start : other_start + window]
    match_matrices = left[:, None] == other_left, right[:, None] == other_right

    # A word missing from the other window always costs an edit, which prunes most anchors cheaply.
    backward, forward = (
        np.append(0, np.cumsum(side.any(axis=1) - min_identity))
        for side in match_matrices
    )
    min_matches = min_words - max_allowed_edits(min_words, min_identity)
    max_extents = [
        np.flatnonzero(side + opposite.max() > -1e-9)[-1]
        for side, opposite in ((backward, forward), (forward, backward))
    ]
    if (
        sum(side[:n].any(axis=1).sum() for side, n in zip(match_matrices, max_extents))
        < min_matches
    ):
        return []

    backward, forward = (
        _find_alignment_ends(side[:n], max_allowed_edits(window, min_identity))
        for side, n in zip(match_matrices, max_extents)
    )
    size, other_size, edits = backward[:, :, None] + forward[:, None, :]
    length = np.maximum(size, other_size)
    is_valid = (length >= min_words) & (edits <= (1 - min_identity) * length + 1e-9)
    if not is_valid.any():
        return []
    b, f = np.unravel_index(
        np.argmax(np.where(is_valid, length - 2 * edits, -2 * window)), is_valid.shape
    )
    bounds = (
        start - backward[0, b],
        start + forward[0, f],
        other_start - backward[1, b],
        other_start + forward[1, f],
    )
    return [Match(*map(int, bounds), int(edits[b, f]))]


def _find_alignment_ends(match_matrix: np.ndarray, max_edits: int) -> np.ndarray:
    """Return both prefix lengths and the edit distance for each alignment that ends on matching words."""
    columns = np.arange(match_matrix.shape[1] + 1)
    # Store each distance minus its column index, so that a row's insertions reduce to a running minimum.
    dp = np.zeros((len(match_matrix) + 1, len(columns)), np.int64)
    for i, row_matches in enumerate(match_matrix):
        dp[i + 1, 0] = i + 1
        np.minimum(dp[i, :-1] - row_matches, dp[i, 1:] + 1, out=dp[i + 1, 1:])
        np.minimum.accumulate(dp[i + 1], out=dp[i + 1])
    # Skip endpoints that an insertion reaches at the same cost: they pad a shorter alignment without adding a match.
    is_endpoint = (
        match_matrix & (dp[1:, 1:] < dp[1:, :-1]) & (dp[1:, 1:] <= dp[:-1, 1:])
    )
    size, other_size = (indices + 1 for indices in np.nonzero(is_endpoint))
    ends = np.stack([size, other_size, dp[size, other_size] + other_size])
    return np.hstack([np.zeros((3, 1), np.int64), ends[:, ends[2] <= max_edits]])


def _extend_alignment(
    words: np.ndarray, other_words: np.ndarray, start: int, other_start: int
) -> list[Match]:
    """Return the exact-match runs from the given offsets onwards, each with the edit cost of the preceding gap."""
    runs, edits = [], 0
    while True:
        run_length = _common_prefix_length(words[start:], other_words[other_start:])
        runs.append(
            Match(
                start, start + run_length, other_start, other_start + run_length, edits
            )
        )
        start = start + run_length
        other_start = other_start + run_length
        lookahead = MAX_SKIP + RESUME_WORDS
        match_matrix = (
            words[start : start + lookahead, None]
            == other_words[other_start : other_start + lookahead]
        )
        for _ in range(RESUME_WORDS - 1):
            match_matrix = match_matrix[:-1, :-1] & match_matrix[1:, 1:]
        skips, other_skips = np.nonzero(match_matrix)
        if not len(skips):
            return runs
        edits, _, skip, other_skip = min(
            (max(a, b), a + b, a, b)
            for a, b in zip(skips.tolist(), other_skips.tolist())
        )
        start = start + skip
        other_start = other_start + other_skip


def _common_prefix_length(words: np.ndarray, other_words: np.ndarray) -> int:
    length = min(len(words), len(other_words))
    step = 512
    for start in range(0, length, step):
        end = min(start + step, length)
        mismatches = np.flatnonzero(words[start:end] != other_words[start:end])
        if len(mismatches):
            return start + int(mismatches[0])
    return length
