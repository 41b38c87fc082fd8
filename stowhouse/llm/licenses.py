"""License detection by TF-IDF cosine similarity to templates, with inheritance from the nearest license file."""

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.frames import aggregate_by_key
from stowhouse.llm.license_templates import PROPRIETARY_LICENSE_ID, TEMPLATES
from stowhouse.llm.textblocks import (
    Spans,
    TextBlock,
    build_byte_lookup,
    map_blocks,
    segment_positions,
    segment_sums,
)
from stowhouse.sources.storage import materialize

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying|copyright)([.-][^/]*)?$"
# Adjacent lines are also matched as one passage if at least this fraction of their words occurs in the templates.
HEADER_SHARE = 0.6
# Minimum cosine similarity for SPDX tags. Strict, because similar identifiers refer to different licenses.
SPDX_TAG_SIMILARITY = 0.99

_IS_TERM_BYTE = build_byte_lookup(
    string.ascii_letters + string.digits, beyond_ascii=True
)
_IS_SENTENCE_END_BYTE = build_byte_lookup(".!?:")
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:([^\n]*)"
# Captures each identifier in an SPDX expression, excluding any version range suffix or WITH exception.
_SPDX_ID_PATTERN = re.compile(
    r"(?i)([a-z0-9][\w.-]*?)(?:-only|-or-later)?(?![\w.-])\+?(?:\s+WITH\s+[\w.-]+)?"
)


class TemplateIndex:
    """Inverted index of license templates, stored as L2-normalized TF-IDF vectors over unigrams and bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words = _words(pa.array([text for _, text in templates], pa.string()))[1]
        template_idx, terms, frequencies = _compute_term_frequencies(
            words, words.bounds[:-1], words.bounds[1:]
        )
        self._words = np.unique(words.hashes)
        self._terms, term_idx, self._n_postings = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._idf = 1 + np.log((1 + len(templates)) / (1 + self._n_postings))
        self._unknown_idf = 1 + np.log(1 + len(templates))
        weights = frequencies * self._idf[term_idx]
        self._norms = np.sqrt(np.bincount(template_idx, weights**2))
        order = np.argsort(term_idx, kind="stable")
        self._first_posting = np.cumsum(self._n_postings) - self._n_postings
        self._template, self._weight = (
            template_idx[order],
            (weights / self._norms[template_idx])[order],
        )
        self._most_mass = np.maximum.reduceat(self._weight**2, self._first_posting)

    def match(
        self, texts: pa.Array, match_full: np.ndarray, threshold: float
    ) -> list[dict[str, float]]:
        """Return each text's license scores by descending match weight. ``match_full`` adds a full-text comparison."""
        texts, matches_by_text = texts.fill_null(""), [[] for _ in texts]
        tagged_idx = np.flatnonzero(
            pc.match_substring_regex(texts, _SPDX_TAG_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        expressions = (
            (i, expression)
            for i in tagged_idx
            for expression in re.findall(_SPDX_TAG_PATTERN, texts[i].as_py())
        )
        tags = [
            (i, name)
            for i, expression in expressions
            for name in _SPDX_ID_PATTERN.findall(expression)
        ]
        if tags:
            words = _words(
                pa.array([f"SPDX-License-Identifier: {name}" for _, name in tags])
            )[1]
            for *match, start, _ in self._matches(
                words, words.bounds[:-1], words.bounds[1:], SPDX_TAG_SIMILARITY
            ):
                matches_by_text[tags[words.text[start]][0]].append(match)

        block, words = _words(
            pc.replace_substring_regex(texts, _SPDX_TAG_PATTERN, "") if tags else texts
        )
        starts, ends = np.hstack(
            [
                self._passages(block, words),
                [words.bounds[:-1][match_full], words.bounds[1:][match_full]],
            ]
        )
        # Resolve overlapping matches by weight, so a full notice takes precedence over license names it mentions.
        is_matched = np.zeros(len(words.starts), bool)
        for *match, start, end in sorted(
            self._matches(words, starts, ends, threshold), key=lambda match: -match[0]
        ):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                matches_by_text[words.text[start]].append(match)
        return list(map(_best_score_per_license, matches_by_text))

    def _passages(self, block: TextBlock, words: Spans) -> np.ndarray:
        """Return the word ranges of all lines, sentences, paragraphs and runs of lines that use license vocabulary."""
        line_bounds = np.searchsorted(
            words.starts, np.append(block.lines().starts, len(block.data))
        )
        n_words = np.diff(line_bounds)
        n_in_vocab = segment_sums(
            _lookup_sorted(self._words, words.hashes) >= 0, line_bounds
        )
        sentence_ends = np.searchsorted(
            words.starts,
            np.flatnonzero(
                _IS_SENTENCE_END_BYTE[block.data[:-1]] & ~block.in_word()[1:]
            ),
        )
        para_bounds = np.union1d(line_bounds[:-1][n_words == 0], words.bounds)
        segmentations = (
            line_bounds,
            para_bounds,
            np.union1d(sentence_ends, para_bounds),
            np.union1d(sentence_ends, line_bounds),
        )
        ranges = [np.stack([bounds[:-1], bounds[1:]]) for bounds in segmentations]

        header_lines = np.flatnonzero(
            (n_words > 0) & (n_in_vocab >= HEADER_SHARE * n_words)
        )
        starts = line_bounds[header_lines]
        ends = line_bounds[header_lines + 1]
        run_ends = (ends[:-1] != starts[1:]) | (np.diff(words.text[starts]) != 0)
        for breaks in (
            (run_ends, run_ends | (np.diff(header_lines) > 1))
            if len(header_lines)
            else ()
        ):
            ranges.append(
                np.stack(
                    [starts[np.append(True, breaks)], ends[np.append(breaks, True)]]
                )
            )
        starts, ends = np.hstack(ranges)
        return np.stack(np.divmod(np.unique(starts << 32 | ends), 1 << 32))

    def _matches(
        self, words: Spans, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield (weight, license, cosine, start, end) for each range whose best template reaches ``threshold``.

        The squared cosine is bounded by the sum of the template's squared weights over the range's terms. Ranges
        that miss the threshold even with each term's maximum weight across templates are pruned before vectorizing.
        """
        unigram_idx = _lookup_sorted(self._terms, words.hashes)
        bigram_starts = np.flatnonzero((unigram_idx[:-1] >= 0) & (unigram_idx[1:] >= 0))
        bigram_idx = _lookup_sorted(self._terms, _hash_bigrams(words, bigram_starts))
        max_sq_weights = np.where(unigram_idx >= 0, self._most_mass[unigram_idx], 0)
        max_sq_weights[bigram_starts] += np.where(
            bigram_idx >= 0, self._most_mass[bigram_idx], 0
        )
        prefix_sums = np.append(0, np.cumsum(max_sq_weights))
        is_candidate = (starts < ends) & (
            prefix_sums[ends] - prefix_sums[starts] >= threshold**2 - 1e-6
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        for offset in range(0, len(starts), 4096):
            cosines = self._cosines(
                words, starts[offset : offset + 4096], ends[offset : offset + 4096]
            )
            for i in np.flatnonzero(cosines.max(axis=1) >= threshold):
                template_idx = cosines[i].argmax()
                cosine = min(float(cosines[i, template_idx]), 1.0)
                word_range = (starts[offset + i], ends[offset + i])
                yield round(cosine**4 * self._norms[template_idx], 9), self.names[
                    template_idx
                ], cosine, *word_range

    def _cosines(
        self, words: Spans, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        range_idx, terms, frequencies = _compute_term_frequencies(words, starts, ends)
        term_idx = _lookup_sorted(self._terms, terms)
        weights = frequencies * np.where(
            term_idx >= 0, self._idf[term_idx], self._unknown_idf
        )
        weights /= np.sqrt(np.bincount(range_idx, weights**2))[range_idx]
        n_postings = np.where(term_idx >= 0, self._n_postings[term_idx], 0)
        postings = np.repeat(
            self._first_posting[term_idx], n_postings
        ) + segment_positions(n_postings)
        flat_idx = (
            np.repeat(range_idx, n_postings) * len(self.names)
            + self._template[postings]
        )
        products = np.repeat(weights, n_postings) * self._weight[postings]
        return np.bincount(flat_idx, products, len(starts) * len(self.names)).reshape(
            len(starts), -1
        )


def _words(texts: pa.Array) -> tuple[TextBlock, Spans]:
    block = TextBlock(texts, lower=True)
    return block, block.words(_IS_TERM_BYTE[block.data])


def _best_score_per_license(matches: list) -> dict[str, float]:
    """Map each license to its highest-weight match's cosine. The proprietary id is kept only if nothing else matched."""
    cosines = {}
    for _, name, cosine in sorted(matches, key=lambda match: -match[0]):
        cosines.setdefault(name, cosine)
    return {
        name: cosine
        for name, cosine in cosines.items()
        if name != PROPRIETARY_LICENSE_ID
    } or cosines


def _hash_bigrams(words: Spans, starts: np.ndarray) -> np.ndarray:
    return words.hashes[starts] * np.uint64(3) + words.hashes[starts + 1]


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _compute_term_frequencies(
    words: Spans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the range index, term hash and sublinear TF of each distinct unigram and bigram in each word range."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    word_idx = starts[range_idx] + segment_positions(lengths)
    has_next = word_idx + 1 < ends[range_idx]
    term_range_idx = np.append(range_idx, range_idx[has_next])
    terms = np.append(words.hashes[word_idx], _hash_bigrams(words, word_idx[has_next]))
    _, first_idx, counts = np.unique(
        terms + term_range_idx.astype(np.uint64), return_index=True, return_counts=True
    )
    return term_range_idx[first_idx], terms[first_idx], 1 + np.log(counts)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``score``, ``origin``, ``declared_in`` and ``licenses`` per file.

    ``files`` must have a ``/``-separated ``path``, and ``templates`` holds (license name, text) pairs. Every line,
    sentence and paragraph is matched against the templates regardless of text length, as is every identifier in an
    SPDX expression. License files (``LICENSE``, ``COPYING``, etc.) are also matched in full. ``licenses`` lists all
    matches with a cosine similarity of at least ``threshold``, ``license`` is the highest-weight match, and
    ``origin`` is 'own'. A file without a match inherits the licenses of the nearest ancestor folder that has a
    recognized license file, with ``origin`` 'inherited'. Multiple license files in a folder are ranked by score,
    then by path. If there is nothing to inherit, the five license columns are null.

    A file with null or empty text has no license of its own but can inherit one. A file with a null path neither
    inherits nor propagates licenses. Duplicate rows and rows with a null id are scanned normally.
    """
    index = TemplateIndex(templates)

    def scan_batch(batch):
        match_full = batch["is_license_file"].to_numpy(zero_copy_only=False)
        scores = index.match(batch["text"], match_full, threshold)
        top_match_cols = zip(
            *(next(iter(cosines.items()), (None, None)) for cosines in scores)
        )
        return (
            batch["doc_id"],
            batch["path"],
            match_full,
            *top_match_cols,
            [sorted(cosines) or None for cosines in scores],
        )

    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("is_license_file")
    texts = files.select(F.col("doc_id").cast("long"), "path", "text", is_license_file)
    match_schema = "license string, score double, licenses array<string>"
    scanned = map_blocks(
        texts,
        scan_batch,
        f"doc_id long, path string, is_license_file boolean, {match_schema}",
    )
    folder = F.regexp_replace("path", r"[^/]*\z", "")
    scanned = materialize(scanned.withColumn("folder", folder)).withColumn(
        "folder_key", F.xxhash64("folder")
    )

    finding = F.struct(
        (-F.col("score")).alias("rank"), "path", "license", "score", "licenses"
    )
    declarations = scanned.filter("is_license_file AND license IS NOT NULL")
    all_licenses = F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses"))))
    declarations = aggregate_by_key(
        declarations,
        "folder_key",
        finding=F.min(finding).withField("licenses", all_licenses),
    )
    declarations = declarations.withColumnRenamed("folder_key", "ancestor_key")
    # Resolve ancestors per folder, since there are far fewer folders than files. Depth 0 is the root.
    folders = scanned.select("folder_key", "folder").dropna().distinct()
    depths = F.explode(F.sequence(F.lit(0), F.size(F.split("folder", "/")) - 1)).alias(
        "depth"
    )
    ancestor = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("concat(substring_index(folder, '/', depth), '/')")
    )
    ancestors = folders.select("*", depths).withColumn(
        "ancestor_key", F.xxhash64(ancestor)
    )
    inherited = aggregate_by_key(
        ancestors.join(declarations, "ancestor_key"),
        "folder_key",
        inherited=F.max_by("finding", "depth"),
    )

    has_own_license = F.col("license").isNotNull()
    resolved = F.when(has_own_license, finding).otherwise(F.col("inherited"))
    return scanned.join(inherited, "folder_key", "left").select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["score"].alias("score"),
        F.when(has_own_license, "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .alias("origin"),
        resolved["path"].alias("declared_in"),
        resolved["licenses"].alias("licenses"),
    )
