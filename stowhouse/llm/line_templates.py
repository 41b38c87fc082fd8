"""Line deduplication by log template mining, using a fixed-depth parse tree as in Drain (He et al., 2017)."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.frames import (
    join_with_bitmap_filter,
    pack_row_struct,
    stored_steps,
    aggregate_by_key,
    unpack_row_struct,
)
from stowhouse.llm.textblocks import (
    TextBlock,
    hash_with_position,
    counts_to_offsets,
    build_byte_lookup,
    select_id_and_text,
    map_blocks,
    mix64,
    segment_positions,
    segment_sums,
)
from stowhouse.sources.storage import materialize, scratch_folder

# Minimum constant tokens per template. Prevents short sentences of common words from being grouped together.
MIN_CONSTANT_TOKENS = 5

_IS_DIGIT_BYTE = build_byte_lookup(string.digits)


def remove_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
) -> DataFrame:
    """Remove recurring lines from the ``text`` column of ``docs`` and add ``n_removed_lines``.

    Tokens containing a digit are masked as variables, unless they make up most of the line. The token count and
    the first ``leading_tokens`` tokens then route the line to a leaf of the parse tree. Each remaining token is a
    field: a constant if it is about as frequent in the leaf as the line's other fields, and a wildcard otherwise.
    The result is the line's template if the fraction of constant tokens is at least ``similarity``. Otherwise the
    line is its own template.

    A template is recurring if it appears in at least ``min_texts`` distinct texts. Its lines are kept only in the
    text with the smallest ``doc_id``, so no content is lost entirely. Identical texts are counted once and get
    identical results, so duplicate rows and exact copies never remove each other's lines.

    Blank lines and null or empty texts are preserved. Rows with a null id are counted but sort last. Texts and
    lines are never truncated. Other columns pass through, but an existing ``n_removed_lines`` is overwritten.
    """
    rows = _strip_template_lines(
        docs.drop("n_removed_lines"), min_texts, leading_tokens, similarity
    )
    return unpack_row_struct(
        rows, text=F.col("text"), n_removed_lines=F.col("n_removed_lines")
    )


def drop_boilerplate(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    min_own_share: float = 0.1,
) -> DataFrame:
    """Remove lines as in ``remove_template_lines`` and drop mostly boilerplate documents, keeping the input columns.

    A document that loses lines is dropped if only whitespace, or less than ``min_own_share`` of its characters,
    remains. It is a near-duplicate of the texts that keep those lines, which could no longer be detected from the
    remaining text. ``n_chars`` is updated if the column exists.
    """
    rows = _strip_template_lines(docs, min_texts, leading_tokens, similarity)
    is_unchanged = F.col("n_removed_lines") == 0
    has_enough_content = F.col("text").rlike(r"\S") & (
        F.length("text") >= min_own_share * F.length("row.text")
    )
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unpack_row_struct(
        rows.filter(is_unchanged | has_enough_content), **updated_cols
    )


def _strip_template_lines(
    docs: DataFrame, min_texts: int, leading_tokens: int, similarity: float
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its cleaned ``text`` and ``n_removed_lines``."""
    with stored_steps(docs.sparkSession, "line-templates") as scratch_dir:
        parsed = _parse_lines(select_id_and_text(docs), leading_tokens)
        lines = materialize(parsed.drop("fields", "n_tokens"), scratch_dir)
        frequent_leaves = aggregate_by_key(
            lines,
            "leaf",
            n_lines=F.count("*"),
            varied=F.min("variant") < F.max("variant"),
        )
        frequent_leaves = materialize(
            frequent_leaves.filter(F.col("n_lines") >= min_texts).drop("n_lines"),
            scratch_dir,
        )
        lines = materialize(
            join_with_bitmap_filter(lines, frequent_leaves, "leaf"), scratch_dir
        )
        with scratch_folder(docs.sparkSession, "line-fields") as fields_dir:
            variants = _aggregate_variants(lines.filter("varied"), parsed, fields_dir)
            templates = materialize(
                _mine_templates(
                    variants, min_texts, leading_tokens, similarity, fields_dir
                ),
                scratch_dir,
            )
        template = F.coalesce("template", "variant").alias("template")
        labeled_lines = join_with_bitmap_filter(
            lines, templates, "variant", "left"
        ).select(template, "doc_id", "text_key", "line_no")
        labeled_lines = materialize(labeled_lines, scratch_dir)

        template_texts = labeled_lines.groupBy("template", "text_key").agg(
            F.min("doc_id").alias("doc_id")
        )
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
        recurring = aggregate_by_key(
            template_texts,
            "template",
            n_texts=F.count("*"),
            keeper=F.min_by("text_key", sort_key),
        )
        recurring = materialize(
            recurring.filter(F.col("n_texts") >= min_texts), scratch_dir
        )
        dropped_lines = join_with_bitmap_filter(
            labeled_lines, recurring, "template"
        ).filter("text_key != keeper")
        dropped_lines = materialize(
            dropped_lines.groupBy("text_key").agg(
                F.collect_set("line_no").alias("dropped")
            )
        )

    rows = join_with_bitmap_filter(
        pack_row_struct(docs, text_key=F.xxhash64("text")),
        dropped_lines,
        "text_key",
        "left",
    )
    # Use a set difference on line numbers: a per-line membership test would be quadratic in the number of lines.
    kept_indices_sql = "array_except(sequence(0, size(parts) - 1), dropped)"
    kept_lines = F.expr(
        f"transform(array(split(row.text, '\\n')), parts -> transform({kept_indices_sql}, n -> parts[n]))[0]"
    )
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(kept_lines, "\n")
    )
    n_removed = F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    return rows.select("row", text.alias("text"), n_removed.alias("n_removed_lines"))


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Parse each non-blank line into its ``leaf``, ``fields`` and ``variant`` (the line's hash with numbers masked)."""

    def parse_batch(batch):
        block = TextBlock(batch["text"])
        words, lines = block.words(), block.lines()
        line_bounds = np.searchsorted(
            words.starts, np.append(lines.starts, len(block.data))
        )
        n_tokens = np.diff(line_bounds)
        has_digit = np.zeros(len(words.starts), bool)
        has_digit[
            np.searchsorted(
                words.starts, np.flatnonzero(_IS_DIGIT_BYTE[block.data]), "right"
            )
            - 1
        ] = True
        is_variable = has_digit & np.repeat(
            2 * segment_sums(has_digit, line_bounds) <= n_tokens, n_tokens
        )
        positions = segment_positions(n_tokens)
        hashes = np.where(is_variable, np.uint64(0), words.hashes)
        positional_hashes = hash_with_position(hashes, positions)

        leaves = segment_sums(
            positional_hashes * (positions < leading_tokens), line_bounds
        ) + mix64(n_tokens.astype(np.uint64))
        n_fields = np.maximum(n_tokens - leading_tokens, 0)
        # Hash fields without their position so that they compress as well as words do when stored.
        fields = hashes[positions >= leading_tokens].astype(np.int32)

        non_blank_idx = np.flatnonzero(n_tokens)
        row_idx = lines.text[non_blank_idx]
        return (
            batch["doc_id"].take(row_idx),
            batch["text_key"].take(row_idx),
            non_blank_idx - lines.bounds[row_idx],
            n_tokens[non_blank_idx],
            leaves[non_blank_idx].view(np.int64),
            segment_sums(positional_hashes, line_bounds)[non_blank_idx].view(np.int64),
            pa.ListArray.from_arrays(
                counts_to_offsets(n_fields[non_blank_idx]), fields
            ),
        )

    schema = "doc_id long, text_key long, line_no int, n_tokens int, leaf long, variant long, fields array<int>"
    return map_blocks(
        docs.withColumn("text_key", F.xxhash64("text")), parse_batch, schema
    )


def _aggregate_variants(
    lines: DataFrame, parsed: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return one row per ``variant`` in ``lines``, with its ``leaf``, ``n_tokens``, ``fields`` and ``n_texts``.

    Fields are as large as the corpus, so the first pass does not materialize them. The texts are parsed
    again instead, and only one representative line per required variant is shuffled.
    """
    line_key = F.xxhash64("text_key", "line_no")
    representatives = lines.groupBy("variant").agg(
        F.countDistinct("text_key").alias("n_texts"), F.min(line_key).alias("line")
    )
    line_fields = parsed.select(line_key.alias("line"), "leaf", "n_tokens", "fields")
    variants = join_with_bitmap_filter(
        line_fields, materialize(representatives, scratch_dir), "line"
    ).drop("line")
    # Deduplicate, since exact copies of a text produce the same line key.
    return materialize(variants.distinct(), scratch_dir)


def _mine_templates(
    variants: DataFrame,
    min_texts: int,
    leading_tokens: int,
    similarity: float,
    scratch_dir: str,
) -> DataFrame:
    """Return the ``template`` of each ``variant`` that has one, using field counts instead of collecting each leaf."""
    fields = variants.select(
        "variant", "leaf", "n_texts", F.posexplode("fields").alias("place", "field")
    )
    fields = fields.select(
        "variant",
        "n_texts",
        "place",
        F.xxhash64("leaf", "place", "field").alias("cell"),
    )
    frequent_cells = (
        fields.groupBy("cell")
        .agg(F.sum("n_texts").alias("support"))
        .filter(F.col("support") >= min_texts)
    )
    variant_cells = join_with_bitmap_filter(
        fields, materialize(frequent_cells, scratch_dir), "cell"
    ).groupBy("variant")
    variant_cells = variant_cells.agg(
        F.sort_array(F.collect_list(F.struct("support", "place", "cell")), False).alias(
            "cells"
        )
    )

    median_support = F.get("cells", F.floor(F.col("n_fields") / 2).cast("int"))[
        "support"
    ]
    constants = F.filter("cells", lambda cell: 2 * cell["support"] >= median_support)
    rows = variants.select(
        "variant", "n_tokens", F.size("fields").alias("n_fields")
    ).join(variant_cells, "variant")
    rows = rows.withColumn("constants", constants["cell"])
    n_constant = leading_tokens + F.array_size("constants")
    has_template = (n_constant >= similarity * F.col("n_tokens")) & (
        n_constant >= MIN_CONSTANT_TOKENS
    )
    return rows.filter(has_template).select(
        "variant", F.xxhash64(F.sort_array("constants")).alias("template")
    )
