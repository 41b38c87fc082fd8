"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and encoding.

Each stage takes ``(spark, docs, data_dir)``. Its output is materialized as Parquet and read back as the next
stage's ``docs``, so no stage is recomputed and losing an executor only reruns its active tasks.

Every stage processes texts without truncation and returns an empty table for empty input. Extra columns,
regardless of their names, pass through unchanged until the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.llm.bpe import encode_documents
from stowhouse.llm.line_templates import drop_boilerplate
from stowhouse.llm.mixing import apply_mix, mix_sources
from stowhouse.llm.near_duplicates import drop_near_duplicates
from stowhouse.llm.quality_classifier import quality_score
from stowhouse.llm.queries import (
    QUALITY_SCORE_THRESHOLD,
    assign_source_weights,
    load_default_vocabulary,
    fit_quality_model,
    read_table,
)
from stowhouse.sources.storage import materialize, scratch_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by quality score. All rows are kept unless the training labels include both classes.

    Null text is scored as an empty string. Duplicate rows and rows with a null id are also scored by their text.
    """
    model = fit_quality_model(docs, data_dir)
    if not model.leaves.any():
        return docs
    return docs.filter(quality_score(F.col("text"), model) >= QUALITY_SCORE_THRESHOLD)


def drop_template_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Drop documents that are more than 90% boilerplate.

    Null, empty and blank texts are unchanged. Duplicate rows are counted once and are all retained.
    """
    return drop_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with null, empty or blank text or a null id are always kept. Identical rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample each document 0 to 3 times to match the target source weights.

    Null, empty and blank texts have no words and are dropped. A null source is a separate source that sorts last.
    """
    return apply_mix(
        docs, mix_sources(docs, assign_source_weights(docs), share=1.0, max_repeats=3)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` per row, including duplicates. Null or empty text has no tokens."""
    encoded_df = encode_documents(docs, load_default_vocabulary())
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_template_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. Only the final output is kept in shared storage."""
    docs = read_table(spark, data_dir, "documents")
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, data_dir), scratch_dir)
        return materialize(STAGES[-1][1](spark, docs, data_dir))
