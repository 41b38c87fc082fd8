"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004)."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.frames import pack_row_struct, aggregate_by_key, unpack_row_struct
from stowhouse.llm.textblocks import mix64, word_count
from stowhouse.sources.storage import materialize, scratch_folder

# Each flight phase processes about FLIGHT_UNITS documents and leaves at most LANDING_UNITS of them undecided.
FLIGHT_UNITS, LANDING_UNITS = 2000, 14

_PROBABILITY_EPSILON = 1e-9


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that the sources match their target weights.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for every row of ``docs``.

    Sizes are in words. A budget of ``share`` times the total word count is split across sources according to
    ``weights`` (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source's size, and
    the excess is redistributed to the other sources by weight. Each document is sampled ``target / source_size``
    times, rounded up or down so that its source's word and document totals both stay on target. The last few
    documents per source cannot be balanced exactly and are rounded to minimize the word count error. Results are
    deterministic. Documents are never split, so a source can miss its target by up to half of its longest
    document, plus ``LANDING_UNITS`` words.

    A null source is treated as its own source. Sources without a positive weight are not sampled, and duplicate
    weight entries are summed. Null or wordless texts have size 0 and are never sampled. Duplicate rows and rows
    with a null id count as separate documents.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "mixing") as scratch_dir:
        source_key = F.xxhash64("source").alias("source")
        doc_sizes = docs.select(
            F.col("doc_id").cast("long"),
            source_key,
            word_count(F.col("text")).alias("size"),
        )
        doc_sizes = materialize(doc_sizes, scratch_dir)
        source_stats = aggregate_by_key(
            doc_sizes, "source", source_size=F.sum("size"), pending=F.count("*")
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy(source_key)
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        source_stats = materialize(
            source_stats.join(weights, "source", "left").fillna({"weight": 0}),
            scratch_dir,
        )

        sampling_rate = F.least(
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
            F.lit(float(max_repeats)),
        )
        df = doc_sizes.join(
            _with_target_sizes(source_stats, share, max_repeats), "source"
        )
        df = df.withColumn(
            "copies", F.when(F.col("size") > 0, sampling_rate).otherwise(0.0)
        )
        df = df.select(
            "doc_id", "source", "size", "source_size", "target", "pending", "copies"
        )
        copies = F.round("copies").cast("long")
        result = _run_balanced_sampling(df, seed, scratch_dir).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
        )
        return materialize(result)


def apply_mix(docs: DataFrame, mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``mix_sources``, averaging the counts of duplicate ids."""
    copy_counts = (
        mix_plan.groupBy("doc_id")
        .agg(F.round(F.avg("copies")).cast("int").alias("copies"))
        .filter("copies > 0")
    )
    packed = pack_row_struct(docs, doc_id=F.col("doc_id").cast("long"))
    packed = packed.join(
        copy_counts, packed["doc_id"].eqNullSafe(copy_counts["doc_id"])
    )
    return unpack_row_struct(
        packed.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _with_target_sizes(
    source_stats: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess of capped sources by weight."""
    max_size = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight > max_size)
        totals = source_stats.agg(
            F.sum("source_size").alias("words"),
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, max_size).otherwise(0)).alias("filled"),
            F.sum(F.when(is_capped, 0.0).otherwise(weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return source_stats.withColumn(
                "target", F.least(weight * words_per_weight, max_size.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (share * totals.words - totals.filled) / totals.open_weight,
        )
        n_capped = totals.n_full


def _run_balanced_sampling(df: DataFrame, seed: int, scratch_dir: str) -> DataFrame:
    """Round ``copies`` to integers. Large sources are partitioned, and undecided rows are regrouped each round."""
    decided_dfs, round_no = [], 0

    def sample_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("doc_id", "ascending"), ("size", "ascending"), ("copies", "ascending")]
        )
        ids, sizes, copies = (
            table[name].fill_null(0).to_numpy() for name in ("doc_id", "size", "copies")
        )
        partition_seed = mix64(ids.view(np.uint64)).sum()
        base_copies = np.floor(copies + _PROBABILITY_EPSILON)
        probs = run_flight_phase(
            np.maximum(copies - base_copies, 0),
            sizes,
            np.random.default_rng([seed, round_no, int(partition_seed)]),
        )
        if table["pending"][0].as_py() <= FLIGHT_UNITS:
            probs = run_landing_phase(probs, sizes)
        return table.set_column(
            table.schema.get_field_index("copies"),
            "copies",
            pa.array(base_copies + probs),
        )

    is_undecided = F.abs(F.col("copies") - F.round("copies")) > _PROBABILITY_EPSILON
    while True:
        partition_id = F.pmod(
            F.xxhash64("doc_id", "size", F.lit(round_no)),
            F.ceil(F.col("pending") / FLIGHT_UNITS),
        )
        partitioned = df.withColumn("part", partition_id)
        sampled = materialize(
            partitioned.groupBy("source", "part").applyInArrow(
                sample_partition, partitioned.schema
            ),
            scratch_dir,
        )
        decided_dfs.append(sampled.filter(~is_undecided))
        remaining = sampled.filter(is_undecided).drop("pending")
        if remaining.isEmpty():
            return reduce(DataFrame.unionByName, decided_dfs)
        df = remaining.join(
            aggregate_by_key(remaining, "source", pending=F.count("*")), "source"
        )
        round_no += 1


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_UNITS`` remain fractional.

    Preserves their sum, their size-weighted sum, and each one's expected value. Disjoint triples are updated
    together, each along the direction that satisfies both constraints, until one of the three reaches 0 or 1.
    """
    probs = probs.astype(float)
    while len(undecided := _find_undecided_indices(probs)) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        triple_probs = probs[triples]
        triple_sizes = sizes[triples].astype(float)
        direction = np.roll(triple_sizes, 1, axis=1) - np.roll(triple_sizes, -1, axis=1)
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            step_up = (
                np.where(direction > 0, 1 - triple_probs, triple_probs)
                / np.abs(direction)
            ).min(axis=1)
            step_down = (
                np.where(direction > 0, triple_probs, 1 - triple_probs)
                / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (step_up + step_down) < step_down,
            step_up,
            -step_down,
        )
        probs[triples] = triple_probs + step[:, None] * direction
    return np.where(
        np.abs(probs - probs.round()) > _PROBABILITY_EPSILON, probs, probs.round()
    )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search, minimizing word count plus document count error."""
    undecided = _find_undecided_indices(probs)
    rounded = probs.round()
    assignments = (
        np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = assignments - probs[undecided]
    rounded[undecided] = assignments[
        np.argmin(np.abs(errors @ sizes[undecided]) + np.abs(errors.sum(axis=1)))
    ]
    return rounded


def _find_undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (probs > _PROBABILITY_EPSILON) & (probs < 1 - _PROBABILITY_EPSILON)
    )
