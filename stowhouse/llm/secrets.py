"""Detect secrets in text with regex patterns and a character-level Markov model. No Python runs on executors."""

import logging
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Secret kind -> (regex, capture group of the secret, minimum secret length). The group must end the match.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# The model only scores runs of these characters.
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Common identifier words, used as a fallback for documents with no Latin-script phrases.
COMMON_WORDS = """
    access account action address application archive array backup base buffer build cache category change channel
    check client code column comment component config connection content context control count create current
    database date default delete description directory document download element engine error event export factory
    field file filter folder format function group handler header history image import index input instance item
    language length library limit list load local manager maximum media message method model module name network
    news number object option order output package page parameter parser path policy position process product
    profile project property provider public query queue reader record release remote report request resource
    response result review schema search security server service session settings source start state static status
    storage stream string system table target task template test text thread time type update upload user value
    version view window worker writer""".split()
# Matches word boundaries within snake_case, kebab-case, path-style and camelCase identifiers.
_WORD_BOUNDARY_PATTERN = (
    r"(?<=[A-Za-z])[_/-](?=[A-Za-z])|(?<=[a-z]{3})(?=[A-Z][a-z]{2})"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. non-random) for each transition between two ``ALPHABET`` characters."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a string of two or more ``ALPHABET`` characters."""
        # The optimiser constant-folds this into a single array literal.
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            _transition_indices(value),
            F.lit(0.0),
            lambda acc, index: acc + F.get(lookup, index),
        )
        return total / (F.length(value) - 1)


def train_randomness_model(
    samples: DataFrame, max_samples: int = 200_000, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit a first-order Markov chain per class of ``samples`` (``value``, ``is_random``) and return their log ratios.

    Uses at most ``max_samples`` distinct rows, sampled by hash. Rows with nulls or with characters outside
    ``ALPHABET`` are skipped. If either class has no samples, a warning is logged and every score is 0.
    """
    valid_df = (
        samples.select("value", "is_random")
        .dropna()
        .filter(F.col("value").rlike(r"\A[A-Za-z0-9+/_-]{2,}\z"))
    )
    sampled_df = (
        valid_df.distinct()
        .orderBy(F.xxhash64("value"), "value", "is_random")
        .limit(max_samples)
    )
    bigrams_df = sampled_df.select(
        "is_random", F.explode(_transition_indices(F.col("value"))).alias("cell")
    )
    counts = {
        (row.is_random, row.cell): row["count"]
        for row in bigrams_df.groupBy("is_random", "cell").count().collect()
    }
    if len({is_random for is_random, _ in counts}) < 2:
        log.warning(
            "there are no samples of random or of ordinary strings; only the patterns will find secrets"
        )
        counts = {}

    log_ratios = [0.0] * len(ALPHABET) ** 2
    for row_start in range(0, len(log_ratios), len(ALPHABET)):
        indices = range(row_start, row_start + len(ALPHABET))
        for is_random, sign in ((True, 1), (False, -1)):
            smoothed_counts = [
                counts.get((is_random, index), 0) + smoothing for index in indices
            ]
            total = sum(smoothed_counts)
            for index, count in zip(indices, smoothed_counts):
                log_ratios[index] += sign * math.log(count / total)
    return RandomnessModel(tuple(round(ratio, 4) for ratio in log_ratios))


def build_weakly_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, phrases_per_document: int = 12
) -> DataFrame:
    """Generate training samples from at most ``max_documents`` unlabelled documents, sampled by hash.

    Each document contributes at most ``phrases_per_document`` distinct three-word phrases, sampled by hash from its
    full text. Identifiers also count as phrases, and a text with no phrases falls back to ``COMMON_WORDS``.
    Non-random samples join a phrase's words, sometimes with a number, into snake, kebab, camel, constant and
    path-style identifiers. Random samples are digests of the phrase in common key encodings.
    """
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    spaced_text = F.regexp_replace("text", _WORD_BOUNDARY_PATTERN, " ")
    texts = texts.withColumn(
        "own",
        F.regexp_extract_all(
            spaced_text, F.lit(r"\b[A-Za-z]{2,40}( [A-Za-z]{2,40}){2}\b"), 0
        ),
    )

    def build_fallback_phrase(n: Column) -> Column:
        word_indices = (
            F.pmod(F.hash("doc_id", n, F.lit(position)), len(COMMON_WORDS))
            for position in range(3)
        )
        return F.concat_ws(
            " ",
            *(
                F.get(F.split(F.lit(" ".join(COMMON_WORDS)), " "), index)
                for index in word_indices
            ),
        )

    fallback_phrases = F.transform(
        F.sequence(F.lit(1), F.lit(phrases_per_document)), build_fallback_phrase
    )
    phrases = F.when(F.array_size("own") > 0, F.col("own")).otherwise(fallback_phrases)
    # Include doc_id in the hash so that a phrase shared by many documents is sampled independently in each.
    hashed = F.transform(
        F.array_distinct(phrases),
        lambda p: F.struct(F.xxhash64("doc_id", p), p.alias("phrase")),
    )
    phrases_df = texts.select(
        F.explode(
            F.slice(F.sort_array(hashed), 1, phrases_per_document)["phrase"]
        ).alias("phrase")
    )
    phrase = F.col("phrase")
    digits = F.crc32("phrase").cast("string")
    snake_case = F.translate(F.lower(phrase), " ", "_")
    non_random_values = [
        F.translate(phrase, " ", ""),
        F.translate(F.initcap(phrase), " ", ""),
        F.concat(F.translate(phrase, " ", "-"), F.lit("-"), F.substring(digits, 1, 4)),
        F.concat(F.translate(phrase, " ", "/"), F.lit("/"), digits),
        snake_case,
        F.upper(snake_case),
    ]
    base64_digest = F.substring(F.base64(F.unhex(F.sha2(phrase, 256))), 1, 40)
    random_values = [
        base64_digest,
        F.translate(base64_digest, "+/", "-_"),
        F.upper(F.translate(base64_digest, "+/", "")),
        F.lower(F.translate(base64_digest, "+/", "")),
        F.md5(phrase),
    ]
    labelled_samples = [
        F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))
        for is_random, values in ((False, non_random_values), (True, random_values))
        for value in values
    ]
    return phrases_df.select(F.inline(F.array(*labelled_samples)))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    threshold: float = 0.5,
    shortest: int = 20,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``), for every row of ``docs``.

    Each of ``SECRET_PATTERNS`` yields leftmost, non-overlapping matches. A run of at least ``shortest`` ``ALPHABET``
    characters that scores above ``threshold`` is reported as ``random``, unless a pattern found the same secret span.
    An assignment's span covers its value or, with ``whole_matches``, the full match starting at the keyword.
    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then in ``SECRET_KINDS`` order.

    Null or empty texts have no secrets, and long texts are never truncated. Duplicate rows and rows with a null ID
    are scanned like any other. Lowering ``shortest`` detects shorter keys at the cost of more false positives.
    """
    if shortest < 2:
        raise ValueError("a string needs two characters to be scored")
    text = F.col("text")
    pattern_spans = [
        _find_match_spans(
            text,
            pattern,
            group,
            lambda value, min_length=min_length: F.length(value) >= min_length,
        )
        for pattern, group, min_length in SECRET_PATTERNS.values()
    ]
    random_spans = _find_match_spans(
        text,
        f"[A-Za-z0-9+/_-]{{{shortest},}}",
        0,
        lambda value: model.score(value) > threshold,
    )
    spans_df = docs.select(
        "doc_id",
        *(
            spans.alias(kind)
            for kind, spans in zip(SECRET_KINDS, [*pattern_spans, random_spans])
        ),
    )
    reported_spans = {
        kind: F.col(kind)["match" if whole_matches else "value"]
        for kind in SECRET_PATTERNS
    }
    random_only_spans = F.array_except(
        "random.value", F.concat(*(f"{kind}.value" for kind in SECRET_PATTERNS))
    )
    spans_df = spans_df.withColumns(reported_spans | {"random": random_only_spans})

    def make_sort_key(rank: int) -> Callable[[Column], Column]:
        rank_col = F.lit(rank).alias("rank")
        return lambda span: F.struct(
            F.shiftright(span, 32).alias("start"), rank_col, span.alias("span")
        )

    def decode_span(item: Column) -> Column:
        start = item["start"].cast("int")
        end = (item["span"] % (1 << 32)).cast("int")
        return F.struct(
            F.get(F.lit(list(SECRET_KINDS)), item["rank"]).alias("kind"),
            start.alias("start"),
            end.alias("end"),
        )

    sorted_spans = F.sort_array(
        F.concat(
            *(
                F.transform(kind, make_sort_key(rank))
                for rank, kind in enumerate(SECRET_KINDS)
            )
        )
    )
    return spans_df.select(
        "doc_id", F.transform(sorted_spans, decode_span).alias("secrets")
    )


def _transition_indices(value: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def to_index(bigram: Column) -> Column:
        first, second = (
            F.position(F.substring(bigram, position, 1), F.lit(ALPHABET)) - 1
            for position in (1, 2)
        )
        return first * len(ALPHABET) + second

    return F.transform(F.regexp_extract_all(value, F.lit("(?=(..))"), 1), to_index)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling (a Hillis-Steele scan), since appending to an array copies it."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, scan_step)


def _find_match_spans(
    text: Column, pattern: str, group: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``match`` and ``value`` spans, encoded as ``start * 2^32 + end``, where ``group`` passes ``predicate``."""
    matches, values = (
        F.regexp_extract_all(text, F.lit(pattern), group_index)
        for group_index in (0, group)
    )
    # A match's end offset is the cumulative length of all gaps and matches up to and including it.
    end_deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def encode_spans(hit: Column, end: Column) -> Column:
        fields = (
            ((end - F.length(hit[name])).cast("long") * (1 << 32) + end).alias(name)
            for name in ("match", "value")
        )
        return F.when(hit.isNotNull() & predicate(hit["value"]), F.struct(*fields))

    spans = F.zip_with(
        F.arrays_zip(matches.alias("match"), values.alias("value")),
        _prefix_sums(end_deltas),
        encode_spans,
    )
    empty_spans = F.array().cast("array<struct<match: long, value: long>>")
    return F.when(text.rlike(pattern), F.array_compact(spans)).otherwise(empty_spans)
