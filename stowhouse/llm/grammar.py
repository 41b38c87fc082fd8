"""Vectorized Re-Pair (Larsson and Moffat, 1999) and periodic run detection on the resulting grammar."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stowhouse.llm.textblocks import counts_to_offsets, mix64, segment_positions

# Approximate number of candidate periods checked per batch. Bounds the memory usage of the search.
SLICE_PERIODS = 1 << 19

# (modulus, base) for two polynomial fingerprints. Substrings are treated as equal if both fingerprints match.
_FINGERPRINT_PARAMS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 742_938_285))


class Grammar(NamedTuple):
    """Binary grammar: each rule's left and total expansion lengths, and each occurrence's rule and start offset."""

    left_lengths: np.ndarray
    lengths: np.ndarray
    use_rules: np.ndarray
    use_starts: np.ndarray


class Runs(NamedTuple):
    """Periodic ranges from ``starts`` to ``ends`` (exclusive) in which symbols ``periods`` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        return Runs(*(column[selector] for column in self))


def build_re_pair_grammar(ids: np.ndarray, seq_lengths: np.ndarray) -> Grammar:
    """Build a single grammar for the sequences concatenated in ``ids``, whose lengths are ``seq_lengths``.

    Pairs that occur at least twice become rules, most frequent first. The remaining symbols of each sequence
    are then merged into a balanced binary tree, so every sequence is derived from a single symbol.
    """
    symbols = ids.astype(np.int64)
    starts = np.arange(len(ids))
    lengths = np.ones(len(ids), np.int64)
    seq_ids = np.repeat(np.arange(len(seq_lengths)), seq_lengths)
    n_terminals = int(ids.max(initial=0)) + 1
    n_rules = 0
    has_repeats = True
    layers = [Grammar(*np.zeros((4, 0), np.int64))]
    while (same_seq := seq_ids[:-1] == seq_ids[1:]).any():
        pairs = symbols[:-1] << 32 | symbols[1:]
        if has_repeats:
            positions = _select_frequent_pairs(pairs, same_seq)
            has_repeats = len(positions) > 0
        if not has_repeats:
            positions = np.flatnonzero(
                same_seq & (segment_positions(np.bincount(seq_ids))[:-1] % 2 == 0)
            )
        _, first_idx, rules = np.unique(
            pairs[positions], return_index=True, return_inverse=True
        )
        pair_lengths = lengths[positions] + lengths[positions + 1]
        layers.append(
            Grammar(
                lengths[positions[first_idx]],
                pair_lengths[first_idx],
                n_rules + rules,
                starts[positions],
            )
        )
        symbols[positions], lengths[positions] = (
            n_terminals + n_rules + rules,
            pair_lengths,
        )
        n_rules += len(first_idx)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols[keep_mask]
        starts = starts[keep_mask]
        lengths = lengths[keep_mask]
        seq_ids = seq_ids[keep_mask]
    return Grammar(*map(np.concatenate, zip(*layers)))


def _select_frequent_pairs(pairs: np.ndarray, same_seq: np.ndarray) -> np.ndarray:
    """Return the positions of repeated pairs that are more frequent than every pair overlapping any occurrence.

    A replacement never makes an adjacent pair more frequent, so replacing all of these pairs in one pass yields
    the same rules as repeatedly replacing the most frequent pair. Ties are broken by hash.
    """
    indices = np.arange(len(pairs))
    # In a run of identical symbols the pairs overlap, so only every other one can be replaced.
    same_as_prev = np.append(False, (pairs[1:] == pairs[:-1]) & same_seq[:-1])
    positions = np.flatnonzero(
        same_seq
        & (
            (indices - np.maximum.accumulate(np.where(same_as_prev, 0, indices))) % 2
            == 0
        )
    )
    unique_pairs, pair_idx, counts = np.unique(
        pairs[positions], return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(unique_pairs), np.int64)
    ranks[np.lexsort((mix64(unique_pairs.view(np.uint64)), counts))] = np.arange(
        len(unique_pairs)
    )
    padded_ranks = np.full(len(pairs) + 2, -1)
    padded_ranks[positions + 1] = ranks[pair_idx]
    is_selected = counts > 1
    is_selected[
        pair_idx[
            np.maximum(padded_ranks[positions], padded_ranks[positions + 2])
            > ranks[pair_idx]
        ]
    ] = False
    return positions[is_selected[pair_idx]]


def find_maximal_runs(
    ids: np.ndarray, seq_lengths: np.ndarray, min_length: int, min_repeats: int
) -> Runs:
    """Find all maximal runs with at least ``min_length`` symbols and ``min_repeats`` repeats of their smallest period.

    A run crosses the split point of the lowest rule that covers it. Each rule is therefore searched once, its
    runs are shifted to every occurrence of the rule, and partial runs found in lower rules are merged into the
    full run. The result is sorted by start and period.
    """
    grammar = build_re_pair_grammar(ids, seq_lengths)
    run_batches = [
        np.zeros((4, 0), np.int64),
        *_find_crossing_runs(
            grammar, _SubstringComparator(ids), min_length, min_repeats
        ),
    ]
    rules, starts, ends, periods = _keep_smallest_periods(np.hstack(run_batches))
    runs_per_rule = np.bincount(rules, minlength=len(grammar.lengths))
    runs_per_use = runs_per_rule[grammar.use_rules]
    run_idx = np.repeat(
        counts_to_offsets(runs_per_rule)[grammar.use_rules], runs_per_use
    ) + segment_positions(runs_per_use)
    offsets = np.repeat(grammar.use_starts, runs_per_use)
    return _merge_runs(
        Runs(starts[run_idx] + offsets, ends[run_idx] + offsets, periods[run_idx]),
        len(ids),
    )


class _SubstringComparator:
    """Compares substrings of a sequence in constant time using prefix fingerprints."""

    def __init__(self, ids: np.ndarray):
        self.ids, self._tables = ids, []
        for modulus, base in _FINGERPRINT_PARAMS:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(ids):
                powers = np.append(
                    powers, powers * pow(base, len(powers), modulus) % modulus
                )
            self._tables.append(
                (
                    modulus,
                    powers,
                    counts_to_offsets(ids * powers[: len(ids)] % modulus) % modulus,
                )
            )

    def _repeats(
        self, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for modulus, powers, prefix_sums in self._tables:
            shifted_hashes = prefix_sums[ends + shifts] - prefix_sums[starts + shifts]
            is_equal &= (
                (prefix_sums[ends] - prefix_sums[starts]) * powers[shifts]
                - shifted_hashes
            ) % modulus == 0
        return is_equal

    def agreement(
        self,
        positions: np.ndarray,
        shifts: np.ndarray,
        limits: np.ndarray,
        forwards: bool,
    ) -> np.ndarray:
        """Return the longest common extension of ``positions`` and ``positions + shifts``, capped at ``limits``."""
        low, high = np.zeros_like(limits), limits.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            starts = positions[active] - (0 if forwards else mid)
            is_equal = self._repeats(starts, starts + mid, shifts[active])
            low[active[is_equal]], high[active[~is_equal]] = (
                mid[is_equal],
                mid[~is_equal] - 1,
            )
        return low


def _find_crossing_runs(
    grammar: Grammar, text: _SubstringComparator, min_length: int, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield stacked (rules, starts, ends, periods) of the runs crossing each rule's split point, clipped to the rule."""
    rule_starts = np.empty(len(grammar.lengths), np.int64)
    rule_starts[grammar.use_rules] = grammar.use_starts
    period_offsets = counts_to_offsets(
        np.where(grammar.lengths >= min_length, grammar.lengths // min_repeats, 0)
    )
    for batch_start in range(0, period_offsets[-1], SLICE_PERIODS):
        # A crossing run has a full period immediately before or immediately after the split point.
        candidate_ids = np.arange(
            2 * batch_start, 2 * min(batch_start + SLICE_PERIODS, period_offsets[-1])
        )
        rules = np.searchsorted(period_offsets, candidate_ids // 2, "right") - 1
        periods = candidate_ids // 2 - period_offsets[rules] + 1
        rel_pos = grammar.left_lengths[rules] - np.where(candidate_ids % 2, 1, periods)
        candidates = np.stack([rules, periods, rel_pos, rule_starts[rules] + rel_pos])
        candidates = candidates[
            :, (rel_pos >= 0) & (rel_pos + periods < grammar.lengths[rules])
        ]
        rules, periods, rel_pos, abs_pos = candidates[
            :, text.ids[candidates[3]] == text.ids[candidates[3] + candidates[1]]
        ]

        starts = rel_pos - text.agreement(abs_pos, periods, rel_pos, forwards=False)
        ends = (
            rel_pos
            + periods
            + text.agreement(
                abs_pos,
                periods,
                grammar.lengths[rules] - rel_pos - periods,
                forwards=True,
            )
        )
        runs = np.stack([rules, starts, ends, periods])
        yield _keep_smallest_periods(
            runs[:, ends - starts >= np.maximum(min_length, min_repeats * periods)]
        )


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Sort and deduplicate runs by (rule, start, end), dropping duplicates found at multiples of the period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_runs(runs: Runs, size: int) -> Runs:
    """Drop runs contained in another run with the same period, and sort the rest by start and period."""
    runs = runs.take(np.lexsort((-runs.ends, runs.starts, runs.periods)))
    running_max_end = np.maximum.accumulate(runs.periods * (size + 1) + runs.ends)
    runs = runs.take(np.diff(running_max_end, prepend=0) > 0)
    return runs.take(np.lexsort((runs.periods, runs.starts)))
