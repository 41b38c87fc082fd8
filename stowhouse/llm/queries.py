"""Predefined corpus jobs that return DataFrames. Reports take a DataFrame; other jobs take ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) for a subset of documents,
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowhouse.functions.text import unescape_path
from stowhouse.llm.boosting import BoostedTrees
from stowhouse.llm.bpe import ByteBpe, compute_round_trip_digests
from stowhouse.llm.clustering import cluster_vectors, select_initial_centroids, quantize
from stowhouse.llm.frames import join_with_bitmap_filter, with_global_index
from stowhouse.llm.licenses import scan_licenses
from stowhouse.llm.line_templates import remove_template_lines
from stowhouse.llm.main_text import extract_main_text
from stowhouse.llm.mixing import mix_sources
from stowhouse.llm.near_duplicates import cluster_near_duplicates
from stowhouse.llm.neighbours import find_nearest_neighbours
from stowhouse.llm.passages import remove_shared_passages
from stowhouse.llm.periodic_runs import collapse_periodic_runs
from stowhouse.llm.quality_classifier import quality_score, train_quality_classifier
from stowhouse.llm.quality_rules import apply_quality_rules, fit_log_ratios
from stowhouse.llm.secrets import (
    SECRET_PATTERNS,
    find_secrets,
    train_randomness_model,
    build_weakly_labelled_samples,
)
from stowhouse.llm.textblocks import select_id_and_text
from stowhouse.session import create_local_df
from stowhouse.sources.storage import materialize, scratch_folder

# Minimum score for a document to be classified as high quality.
QUALITY_SCORE_THRESHOLD = 0.7
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Matches the SPDX identifiers of licences whose terms also apply to derivative works.
COPYLEFT_PATTERN = r"GPL-|^MPL-|-SA-"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into ``doc_id``, ``path`` and ``text``. Spark skips names that start with . or _."""
    path = unescape_path("_metadata.file_path")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64(path).alias("doc_id"),
        path.alias("path"),
        F.make_valid_utf8("value").alias("text"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return train_quality_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in ``docs``, in code point order with nulls last."""
    with scratch_folder(docs.sparkSession, "weights") as scratch_dir:
        sources = materialize(docs.select("source").distinct(), scratch_dir)
        ranked = with_global_index(
            sources, [F.col("source").asc_nulls_last()], scratch_dir
        )
        weight = F.get(
            F.lit(list(SOURCE_WEIGHTS)),
            (F.col("position") % len(SOURCE_WEIGHTS)).cast("int"),
        )
        return materialize(ranked.select("source", weight.alias("weight")))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of the pattern matches, and all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    secrets_df = find_secrets(
        docs,
        train_randomness_model(build_weakly_labelled_samples(docs)),
        whole_matches=True,
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 0.85 similarity threshold on three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using the documents labelled high quality as the trusted text."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    with scratch_folder(spark, "trusted") as scratch_dir:
        trusted_ids = (
            read_table(spark, data_dir, "labels")
            .filter("quality = 1")
            .select("doc_id")
            .distinct()
        )
        log_ratios = fit_log_ratios(
            join_with_bitmap_filter(
                docs, materialize(trusted_ids, scratch_dir), "doc_id"
            ),
            docs,
        )
    return apply_quality_rules(docs, log_ratios)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document and report how many were removed."""
    return remove_template_lines(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, with up to three repeats."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_source_weights(docs), share=1.0, max_repeats=3)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return compute_round_trip_digests(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(F.col("text"), fit_quality_model(docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def build_license_report(files: DataFrame) -> DataFrame:
    """Return the declared or inherited licences of each file (doc_id, path, text), with ``is_copyleft`` if any is copyleft."""
    return scan_licenses(files).withColumn(
        "is_copyleft", F.exists("licenses", lambda name: name.rlike(COPYLEFT_PATTERN))
    )


def scan_folder_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_license_report`` on a directory tree of source files."""
    return build_license_report(read_files(spark, folder))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each document's shared passages of at least 50 words, and its text with the later copies removed."""
    return remove_shared_passages(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8, ten iterations), its squared distance, the inertias and a centroid digest."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=1024
    )
    assignments, centroids, _ = cluster_vectors(
        vectors, select_initial_centroids(vectors, k=8, seed=3), rounds=10
    )
    inertias = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38)")))
        .collect()
    )
    total_inertia = sum(inertias.values())
    clusters = [
        (cluster_id, inertia, total_inertia, ",".join(map(str, centroids[cluster_id])))
        for cluster_id, inertia in inertias.items()
    ]
    clusters = create_local_df(
        spark,
        clusters,
        "cluster int, own decimal(38), total decimal(38), centroid string",
    ).select(
        "cluster",
        F.col("own").try_cast("long").alias("cluster_inertia"),
        F.col("total").try_cast("long").alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )
    return assignments.join(F.broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and the collapsed text."""

    def pick_most_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    collapsed = collapse_periodic_runs(docs, min_words=6, min_repeats=4)
    run_lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    return collapsed.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(
            F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")), 256
        ).alias("collapsed_sha256"),
        "n_dropped_words",
    )


def documents_without_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its text with each run collapsed to a single period."""
    return collapse_periodic_runs(read_table(spark, data_dir, "documents"))
