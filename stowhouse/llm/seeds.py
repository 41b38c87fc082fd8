"""Generate seeds for finding duplicate passages and merge their hits into matches."""

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from stowhouse.llm.chaining import max_allowed_edits
from stowhouse.llm.seed_join import Bundle, SeedHits, Seeds
from stowhouse.llm.textblocks import (
    counts_to_offsets,
    coverage_mask,
    mix64,
    segment_positions,
)

# Maximum length of a contiguous seed, used when passages allow very few edits.
MAX_SEED_WORDS = 8


class Matches(NamedTuple):
    """Spans of a bundle that also occur in an earlier document. ``support`` is the evidence for a passage, in words."""

    places: np.ndarray
    lengths: np.ndarray
    other_ids: np.ndarray
    other_starts: np.ndarray
    support: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(column[indexer] for column in self))


class DenseSeedRegions(NamedTuple):
    """Regions of a bundle with a high density of shared seeds, given by start positions (``places``) and ``lengths``.

    For each word across all regions, ``runs`` is its shared seed's hash (or 0) and ``opens`` flags a window start.
    """

    places: np.ndarray
    lengths: np.ndarray
    runs: np.ndarray
    opens: np.ndarray


def serialize_arrays(arrays: Matches | DenseSeedRegions) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(data)).values())


def compute_seed_params(min_words: int, min_identity: float) -> tuple[int, int]:
    """Return the largest seed width that leaves two or more seeds intact in any passage, and the minimum intact count.

    An edit only invalidates the seeds that cover it. In a passage of at least twice ``min_words``, one half is
    itself a valid passage, so the minimum count is always reached within that length.
    """
    for width in range(MAX_SEED_WORDS, 0, -1):
        min_seeds = min(
            n - width + 1 - width * max_allowed_edits(n, min_identity)
            for n in range(min_words, 2 * min_words)
        )
        if min_seeds > 1:
            return width, min_seeds
    raise ValueError("min_identity must leave two words of a passage unedited")


class SeedingScheme:
    """Seeding scheme for passages of at least ``min_words`` words, of which a fraction ``min_identity`` is unedited."""

    def __init__(self, min_words: int, min_identity: float):
        if min_words < 2 * MAX_SEED_WORDS:
            raise ValueError(f"passages must have at least {2 * MAX_SEED_WORDS} words")
        self.min_words = min_words
        self.edits = max_allowed_edits(min_words, min_identity)
        self.width, min_seeds = compute_seed_params(min_words, min_identity)
        # Minimum number of words a chain's seeds must cover before alignment. Every valid passage meets this.
        self.min_support = min(2 * self.width, min_seeds + self.width - 1)
        # Number of candidate positions for each randstrobe link.
        self._play = max(self.edits, 1) + 1

    def short(self, bundle: Bundle) -> Seeds:
        """Return a seed for every n-gram of ``width`` words."""
        positions = np.flatnonzero(bundle.left >= self.width)
        return Seeds(
            self._runs(bundle)[positions],
            positions,
            np.full(len(positions), self.width),
        )

    def thickets(
        self, bundle: Bundle, shared_positions: np.ndarray, known_matches: Matches
    ) -> DenseSeedRegions:
        """Find ``min_words`` windows that the short seeds at ``shared_positions`` cover about as densely as a passage.

        In these windows, each seed's first document may share only a phrase or sentence, masking the document that
        contains the full passage. Windows inside ``known_matches`` are skipped, as an earlier text already covers them.
        """
        n_words = len(bundle.text)
        window_size = self.min_words
        long_matches = known_matches.take(known_matches.lengths >= self.min_words)
        uncovered_cumsum = counts_to_offsets(
            ~coverage_mask(shared_positions, shared_positions + self.width, n_words)
        )
        # Allow more uncovered words than edits, since words between two nearby edits are not in any intact seed either.
        window_starts = np.flatnonzero(
            2 * (uncovered_cumsum[window_size:] - uncovered_cumsum[:-window_size])
            <= 3 * self.edits
        )
        is_matched = coverage_mask(
            long_matches.places,
            long_matches.places + long_matches.lengths - window_size + 1,
            n_words,
        )
        window_starts = window_starts[
            (bundle.left[window_starts] >= window_size) & ~is_matched[window_starts]
        ]

        positions = np.flatnonzero(
            coverage_mask(
                window_starts,
                window_starts
                + np.minimum(window_size + self._play, bundle.left[window_starts]),
                n_words,
            )
        )
        region_starts = np.flatnonzero(
            _group_start_mask(
                positions - np.arange(len(positions)), bundle.text[positions]
            )
        )
        hashes = np.zeros(n_words, np.uint32)
        is_window_start = np.zeros(n_words, bool)
        hashes[shared_positions], is_window_start[window_starts] = (
            self._runs(bundle)[shared_positions].astype(np.uint32) | 1,
            True,
        )
        return DenseSeedRegions(
            positions[region_starts],
            np.diff(region_starts, append=len(positions)),
            hashes[positions],
            is_window_start[positions],
        )

    def long(self, regions: DenseSeedRegions) -> Seeds:
        """Return long seeds, which are specific enough not to match by chance or on a fragment of a passage.

        One type hashes all ``min_words`` of a window and finds every exact duplicate. The others are randstrobes
        (Sahlin, 2021), which tolerate insertions and deletions by linking a short seed to later ones selected by hash:
        a nearby seed, one at the end of the window, or one each from the middle and the end.
        """
        width = self.width
        window_size = self.min_words
        padding = self.min_words + self._play
        # Pad each region so that links cannot cross into the next one.
        local_offsets = segment_positions(regions.lengths)
        padded_indices = (
            np.repeat(
                counts_to_offsets(regions.lengths + padding)[:-1], regions.lengths
            )
            + local_offsets
        )
        hashes = np.zeros(
            len(padded_indices) + padding * (len(regions.lengths) + 1), np.uint32
        )
        hashes[padded_indices], has_seed = regions.runs, regions.runs > 0
        positions = (np.repeat(regions.places, regions.lengths) + local_offsets)[
            has_seed
        ]
        seed_indices = padded_indices[has_seed]
        is_window_start = regions.opens[has_seed]
        unshared_cumsum = counts_to_offsets(hashes == 0)

        is_fully_shared = is_window_start & (
            unshared_cumsum[seed_indices + window_size - width + 1]
            == unshared_cumsum[seed_indices]
        )
        keys = _combine_hashes(
            hashes[seed_indices[is_fully_shared] + offset]
            for offset in (*range(0, window_size - width, width), window_size - width)
        )
        seeds_by_type = [
            Seeds(keys, positions[is_fully_shared], np.full(len(keys), window_size))
        ]
        near, middle, far = (
            self._links(hashes, offset)[seed_indices]
            for offset in (width, (window_size - self._play) // 2, window_size - width)
        )
        for is_eligible, links in (
            (True, [near]),
            (is_window_start, [far, far]),
            (is_window_start, [middle, far]),
        ):
            is_linked = is_eligible & np.all(links, axis=0)
            keys = _combine_hashes(
                strobe[is_linked] for strobe in (hashes[seed_indices], *links)
            )
            seeds_by_type.append(
                Seeds(keys, positions[is_linked], np.full(len(keys), width))
            )
        return Seeds(*map(np.concatenate, zip(*seeds_by_type)))

    def matches(
        self, bundle: Bundle, hits: SeedHits, known_matches: Matches | None = None
    ) -> Matches:
        """Merge ``hits`` on earlier documents into maximal matches, dropping those too isolated to be in a passage.

        If the short seeds' ``known_matches`` are given, ``hits`` come from long seeds and one hit is enough support.
        """
        support = (
            hits.lengths
            if known_matches is None
            else np.full(len(hits.places), self.min_support)
        )
        candidates = Matches(*hits, support).take(
            hits.first_ids < bundle.doc_ids[bundle.text[hits.places]]
        )
        candidates = _merge_diagonal_matches(
            bundle,
            (
                candidates
                if known_matches is None
                else Matches(*map(np.concatenate, zip(candidates, known_matches)))
            ),
        )

        # Cluster matches that are within a passage of each other and on diagonals reachable within its edit budget.
        candidates = candidates.take(
            np.lexsort((candidates.places, candidates.other_ids))
        )
        gaps = np.diff(candidates.places, prepend=0) - np.roll(candidates.lengths, 1)
        proximity_groups = np.cumsum(
            _group_start_mask(candidates.other_ids, bundle.text[candidates.places])
            | (gaps > 2 * self.min_words)
        )
        order = np.lexsort(
            (candidates.other_starts - candidates.places, proximity_groups)
        )
        candidates = candidates.take(order)
        diagonal_shifts = np.diff(
            candidates.other_starts - candidates.places, prepend=0
        )
        cluster_ids = np.cumsum(
            _group_start_mask(proximity_groups[order])
            | (diagonal_shifts > 2 * self.edits)
        )
        candidates = candidates.take(
            (np.bincount(cluster_ids, candidates.support) >= self.min_support)[
                cluster_ids
            ]
        )

        # Repetitive text matches the same source span many times. Keeping the first and last per passage is enough.
        dedup_keys = (
            candidates.other_ids,
            bundle.text[candidates.places],
            candidates.other_starts,
            candidates.lengths,
        )
        order = np.lexsort((candidates.places, *dedup_keys[::-1]))
        is_first = _group_start_mask(
            *(column[order] for column in dedup_keys),
            bundle.start[candidates.places[order]] // self.min_words,
        )
        return candidates.take(order[is_first | np.roll(is_first, -1)])

    def _runs(self, bundle: Bundle) -> np.ndarray:
        """Hash the ``width``-word n-gram at each position. Hashes that run past the end of a text are not valid."""
        words = np.append(bundle.words(), np.zeros(self.width, np.uint64))
        return _combine_hashes(
            words[offset : offset - self.width] for offset in range(self.width)
        )

    def _links(self, hashes: np.ndarray, min_offset: int) -> np.ndarray:
        """For each position, return the seed closest by XOR distance at or just past ``min_offset``, or 0 if none."""
        missing_mask = np.where(hashes == 0, ~np.uint32(0), np.uint32(0))
        min_xor = np.full(len(hashes), ~np.uint32(0))
        for offset in range(min_offset, min_offset + self._play):
            np.minimum(
                min_xor[:-offset],
                hashes[:-offset] ^ hashes[offset:] | missing_mask[offset:],
                out=min_xor[:-offset],
            )
        return np.where(min_xor & 1, 0, min_xor ^ hashes)


def _combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays element-wise into order-sensitive 64-bit hashes."""
    return mix64(
        sum(
            hashes * (mix64(np.array([i], np.uint64)) | 1)
            for i, hashes in enumerate(hash_arrays, 1)
        )
    )


def _group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    return np.any(
        [np.diff(column, prepend=~column[:1]) != 0 for column in columns], axis=0
    )


def _merge_diagonal_matches(bundle: Bundle, matches: Matches) -> Matches:
    """Merge overlapping or adjacent matches on the same diagonal."""
    matches = matches.take(
        np.lexsort(
            (matches.places, matches.other_starts - matches.places, matches.other_ids)
        )
    )
    diagonal_ids = np.cumsum(
        _group_start_mask(
            matches.other_ids,
            matches.other_starts - matches.places,
            bundle.text[matches.places],
        )
    )
    # Offset each diagonal into a disjoint range so that a single running maximum handles all of them.
    diagonal_offsets = diagonal_ids * (len(bundle.text) + 1)
    running_max_end = np.maximum.accumulate(
        diagonal_offsets + matches.places + matches.lengths
    )
    group_starts = np.flatnonzero(
        diagonal_offsets + matches.places > np.append(0, running_max_end)[:-1]
    )
    lengths = (
        np.maximum.reduceat(matches.places + matches.lengths, group_starts)
        - matches.places[group_starts]
    )
    support = np.maximum(np.maximum.reduceat(matches.support, group_starts), lengths)
    return matches.take(group_starts)._replace(lengths=lengths, support=support)
