"""Approximate cosine nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import astuple, dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowhouse.llm.frames import (
    join_with_bitmap_filter,
    stored_steps,
    with_global_index,
)
from stowhouse.llm.textblocks import make_batch_builder
from stowhouse.session import create_local_df, session_settings
from stowhouse.sources.storage import materialize

# Number of projected dimensions in each curve's grid, and bits per dimension.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
# Each curve is split into blocks of BLOCK_ROWS rows. Queries are compared with a block in batches of QUERY_BATCH.
BLOCK_ROWS, QUERY_BATCH = 512, 1024
# For wide windows, up to this many blocks are merged, and the query batch size shrinks by the same factor.
MAX_JOINED_BLOCKS = 64

# Number of curves sorted and searched per pass, which bounds shuffle disk usage.
SORTED_CURVES, SEARCHED_CURVES = 16, 4

# Curve positions are consecutive integers, which the Parquet v2 writer delta-encodes.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

_SCORES_SCHEMA = "query long, point long, vec_id long, score double"
_BOUNDS_SCHEMA = "query long, point long, least double, most double"


@dataclass(frozen=True)
class Curves:
    """Per-curve parameters: a random projection, each axis's mean and standard deviation, and a random grid shift."""

    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve."""
        standardized = (
            _l2_normalize(vectors) @ self.projections - self.centres
        ) / self.spreads
        # The logistic function approximates the normal CDF, spreading each axis evenly over the grid.
        uniform = (1 + np.tanh(0.85 * standardized)) / 2
        cells = np.minimum(
            (0.9 * uniform + self.shifts) * 2**CURVE_BITS, 2**CURVE_BITS - 1
        ).astype(np.uint8)
        return (
            hilbert_keys(cells.reshape(-1, CURVE_DIMENSIONS), CURVE_BITS)
            .reshape(len(cells), len(vectors))
            .T
        )

    def some(self, curve_ids: list[int]) -> "Curves":
        return Curves(*(values[curve_ids] for values in astuple(self)))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (one per row) using Skilling's transform."""
    axes = np.array(cells.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, np.uint8(0), (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.uint8)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def find_nearest_neighbours(
    vectors: DataFrame,
    query_ids: DataFrame,
    k: int = 5,
    n_curves: int = 32,
    recall: float = 0.97,
    sample_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    Returns ``query_id``, ``rank``, ``vec_id``, ``score`` and ``window``.

    ``vectors`` has ``vec_id`` and ``embedding``, and ``query_ids`` lists the rows (``vec_id``) to use as queries.
    Every row is indexed on ``n_curves`` curves, and a query is compared with the rows in a window around its
    position on each. The search shuffles only quantized codes of one byte per dimension. Their known quantization
    errors determine which rows could be in a query's top k. Those candidates are fetched once and reranked by
    exact cosine similarity, with ties broken by the smaller id.

    ``window`` is the number of rows searched on either side of a query, before rounding out to whole blocks.
    It is calibrated by running an exact search for up to ``sample_rows`` queries and taking the smallest window
    that achieves the target ``recall``. Clustered data needs narrow windows; unstructured data needs wide ones.

    Rows with a null id, and vectors that are null, all zero or contain a null or non-finite value, are ignored.
    Vectors are zero-padded to a common length for comparison. Duplicate rows count once.
    """
    spark = vectors.sparkSession
    with session_settings(spark, _DELTA_ENCODING_OPTIONS), stored_steps(
        spark, "neighbours"
    ) as scratch_dir:
        corpus = _deduplicate_vectors(vectors, query_ids).withColumn(
            "point", F.monotonically_increasing_id()
        )
        corpus = materialize(corpus, scratch_dir)
        dim = corpus.agg(F.max(F.size("embedding"))).first()[0] or 1
        # Identical vectors tie, so only the first k + 1 can appear in any result. The first is the query for all of them.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("probe").orderBy("vec_id")
        )
        points = (
            _with_quantized_codes(corpus, dim)
            .withColumn("nth", duplicate_rank)
            .filter(F.col("nth") <= k + 1)
        )
        query_flags = (
            corpus.filter("is_query")
            .select("probe", F.lit(1).alias("nth"), F.lit(True).alias("asks"))
            .distinct()
        )
        points = materialize(
            points.join(query_flags, ["probe", "nth"], "left").drop("nth"), scratch_dir
        )

        def collect_sample(df: DataFrame) -> pa.Table:
            sampled_ids = (
                df.orderBy(F.xxhash64("probe"), "vec_id")
                .limit(sample_rows)
                .select("point")
            )
            sample = corpus.join(F.broadcast(sampled_ids), "point").toArrow()
            return sample.sort_by([("probe", "ascending"), ("vec_id", "ascending")])

        curves = _fit_curves(
            _to_matrix(collect_sample(points)["embedding"], dim), n_curves, seed
        )
        curve_batches = batched(range(n_curves), SORTED_CURVES)
        positions = reduce(
            DataFrame.union,
            (
                _compute_curve_positions(points, curves, list(curve_ids), scratch_dir)
                for curve_ids in curve_batches
            ),
        )
        window = _calibrate_window(
            corpus, positions, collect_sample(points.filter("asks")), k + 1, dim, recall
        )

        candidates = create_local_df(spark, [], f"{_BOUNDS_SCHEMA}, limit double")
        for curve_ids in batched(range(n_curves), SEARCHED_CURVES):
            indexed_points = positions.filter(F.col("curve").isin(*curve_ids)).join(
                points.hint("merge"), "point"
            )
            matches = _search_windows(
                indexed_points,
                candidates.groupBy("query").agg(F.min("limit").alias("limit")),
                window,
                k + 1,
            )
            candidates = materialize(
                _prune_candidates(candidates.drop("limit").union(matches), k + 1),
                scratch_dir,
            )
        top_k = _select_top_k(
            _rerank(candidates, corpus, dim, scratch_dir), "query", k + 1
        ).drop("rank", "point")

        query_points = points.filter("asks").select(
            "probe", F.col("point").alias("query")
        )
        queries = corpus.filter("is_query").select(
            "probe", F.col("vec_id").alias("query_id")
        )
        matches = queries.join(top_k.join(query_points, "query"), "probe").filter(
            "query_id != vec_id"
        )
        ranked = _select_top_k(matches, "query_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return materialize(ranked.withColumn("window", F.lit(window)))


def _deduplicate_vectors(vectors: DataFrame, query_ids: DataFrame) -> DataFrame:
    """Return the distinct valid rows, adding an ``is_query`` flag and ``probe``, a digest of the vector."""
    all_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & all_finite
    )
    valid_df = valid_df.filter(F.exists("embedding", lambda x: x != 0))
    digest = F.unhex(F.md5(F.col("embedding").cast("string")))
    query_flags = query_ids.select(
        F.col("vec_id").cast("long"), F.lit(True).alias("is_query")
    ).distinct()
    return (
        valid_df.distinct()
        .withColumn("probe", digest)
        .join(query_flags, "vec_id", "left")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = np.zeros((len(list_array), dim))
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_curves(sample: np.ndarray, n_curves: int, seed: int) -> Curves:
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    projections = rng.standard_normal((n_curves, dim, CURVE_DIMENSIONS))
    if dim >= CURVE_DIMENSIONS:
        projections = np.linalg.qr(projections).Q
    projected = (
        _l2_normalize(sample if len(sample) else np.ones((1, dim))) @ projections
    )
    means = projected.mean(axis=1, keepdims=True)
    stds = projected.std(axis=1, keepdims=True) + 1e-9
    return Curves(projections, means, stds, rng.uniform(0, 0.1, means.shape))


def _with_quantized_codes(corpus: DataFrame, dim: int) -> DataFrame:
    """Replace each embedding with an int8 ``code`` and its ``error``, the L2 distance between the two once normalized."""
    schema = "point long, vec_id long, probe binary, code binary, error float"
    build_batch = make_batch_builder(schema)

    def quantize(batch):
        normalized = _l2_normalize(_to_matrix(batch["embedding"], dim))
        codes = np.rint(
            127 * normalized / np.abs(normalized).max(axis=1, keepdims=True)
        ).astype(np.int8)
        errors = np.linalg.norm(normalized - _l2_normalize(codes), axis=1) + 1e-6
        return build_batch(
            [
                batch["point"],
                batch["vec_id"],
                batch["probe"],
                [code.tobytes() for code in codes],
                errors,
            ]
        )

    return corpus.select("point", "vec_id", "probe", "embedding").mapInArrow(
        lambda batches: map(quantize, batches), schema
    )


def _dequantize(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalize(
        np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    )


def _compute_curve_positions(
    points: DataFrame, curves: Curves, curve_ids: list[int], scratch_dir: str
) -> DataFrame:
    """Compute each point's ``position`` on the given curves.

    Only keys and ids are sorted. Positions are numbered consecutively across these curves.
    """
    schema, curves = "point long, vec_id long, curve int, key long", curves.some(
        curve_ids
    )
    build_batch = make_batch_builder(schema)

    def compute_keys(batches):
        for chunk in (
            batch.slice(start, QUERY_BATCH)
            for batch in batches
            for start in range(0, len(batch), QUERY_BATCH)
        ):
            ids = (
                np.repeat(chunk[name].to_numpy(), len(curve_ids))
                for name in ("point", "vec_id")
            )
            yield build_batch(
                [
                    *ids,
                    np.tile(curve_ids, len(chunk)),
                    curves.keys(_dequantize(chunk["code"])).ravel(),
                ]
            )

    keys = points.select("point", "vec_id", "code").mapInArrow(compute_keys, schema)
    return with_global_index(
        keys,
        [F.col("curve"), F.col("key"), F.col("vec_id")],
        scratch_dir,
        dropped=["key", "vec_id"],
    )


def _select_top_k(scores: DataFrame, key: str, k: int) -> DataFrame:
    agg_exprs = (
        F.max_by(name, "score").alias(name)
        for name in scores.columns
        if name not in (key, "vec_id")
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    )
    return (
        scores.groupBy(key, "vec_id")
        .agg(*agg_exprs)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _calibrate_window(
    corpus: DataFrame,
    positions: DataFrame,
    sample: pa.Table,
    k: int,
    dim: int,
    recall: float,
) -> int:
    """Return the window needed to achieve ``recall`` on the ``sample`` queries, using each neighbour's best curve."""
    if not len(sample):
        return k
    query_points = sample["point"].to_numpy()
    queries = _l2_normalize(_to_matrix(sample["embedding"], dim))
    build_batch = make_batch_builder(_SCORES_SCHEMA)

    def search_exact(batch):
        ids = batch["vec_id"].to_numpy()
        candidates = _l2_normalize(_to_matrix(batch["embedding"], dim))
        approx_scores = queries @ candidates.T
        kth = -min(k, len(ids))
        query_idx, match_idx = np.nonzero(
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, kth, None] - 1e-12
        )
        # Matmul rounding depends on matrix position, so recompute row-wise to give identical vectors identical scores.
        scores = (queries[query_idx] * candidates[match_idx]).sum(axis=1)
        order = np.lexsort((ids[match_idx], -scores, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order]) < k
        ]
        return build_batch(
            [
                query_points[query_idx[order]],
                batch["point"].take(match_idx[order]),
                ids[match_idx[order]],
                scores[order],
            ]
        )

    exact_scores = corpus.select("point", "vec_id", "embedding").mapInArrow(
        lambda batches: map(search_exact, batches), _SCORES_SCHEMA
    )
    pairs = (
        _select_top_k(exact_scores, "query", k)
        .filter("query != point")
        .select("query", "point")
        .collect()
    )
    point_ids = create_local_df(
        corpus.sparkSession,
        {(point,) for pair in pairs for point in pair},
        "point long",
    )
    grouped = positions.join(F.broadcast(point_ids), "point").groupBy("point")
    positions_by_point = dict(
        grouped.agg(
            F.sort_array(F.collect_list(F.struct("curve", "position")))["position"]
        ).collect()
    )

    def compute_min_window(query: int, point: int) -> int:
        offsets = (
            np.array(positions_by_point[query])
            - np.array(positions_by_point[point]) // BLOCK_ROWS * BLOCK_ROWS
        )
        return np.maximum(-offsets, offsets - BLOCK_ROWS + 1).min()

    return max(
        k,
        int(
            np.quantile(
                [compute_min_window(*pair) for pair in pairs] or [0],
                recall,
                method="higher",
            )
        ),
    )


def _search_windows(
    indexed_points: DataFrame, limits: DataFrame, window: int, k: int
) -> DataFrame:
    """Cogroup each query with the blocks its windows overlap, and compute distance bounds to their ``k`` nearest rows.

    Rows beyond a query's ``limit``, the distance within which earlier curves already found ``k`` rows, are pruned.
    """
    n_merged_blocks = min(-(-2 * window // BLOCK_ROWS), MAX_JOINED_BLOCKS)

    def get_block_id(offset: int):
        return F.floor((F.col("position") + offset) / (n_merged_blocks * BLOCK_ROWS))

    candidates = indexed_points.select(
        "curve", get_block_id(0).alias("block"), "point", "code", "error"
    )
    window_blocks = F.explode(
        F.sequence(get_block_id(-window), get_block_id(window))
    ).alias("block")
    queries = indexed_points.filter("asks").select(
        "curve", window_blocks, "point", "code", "error"
    )
    queries = queries.toDF(
        "on_curve", "at_block", "query", "query_code", "query_error"
    ).join(limits, "query", "left")
    build_batch = make_batch_builder(_BOUNDS_SCHEMA)

    def search_block(query_table: pa.Table, block_table: pa.Table) -> pa.Table:
        results = [build_batch([[], [], [], []])]
        if len(block_table) and len(query_table):
            points = block_table["point"].to_numpy()
            codes = _dequantize(block_table["code"])
            kth = min(k, len(block_table)) - 1
            for batch in query_table.combine_chunks().to_batches(
                QUERY_BATCH // n_merged_blocks
            ):
                distances = np.sqrt(
                    np.maximum(2 - 2 * _dequantize(batch["query_code"]) @ codes.T, 0)
                )
                errors = (
                    batch["query_error"].to_numpy()[:, None]
                    + block_table["error"].to_numpy()
                )
                lower_bounds = distances - errors
                upper_bounds = distances + errors
                previous_limit = batch["limit"].fill_null(np.inf).to_numpy()
                limit = np.minimum(
                    np.partition(upper_bounds, kth, axis=1)[:, kth], previous_limit
                )
                match_idx = np.nonzero(lower_bounds <= limit[:, None])
                results.append(
                    build_batch(
                        [
                            batch["query"].take(match_idx[0]),
                            points[match_idx[1]],
                            lower_bounds[match_idx],
                            upper_bounds[match_idx],
                        ]
                    )
                )
        return pa.Table.from_batches(results)

    cogrouped = queries.groupBy("on_curve", "at_block").cogroup(
        candidates.groupBy("curve", "block")
    )
    return cogrouped.applyInArrow(search_block, _BOUNDS_SCHEMA)


def _prune_candidates(bounds: DataFrame, k: int) -> DataFrame:
    """Deduplicate each query's candidates and drop those beyond ``limit``, the ``k``-th smallest upper bound."""
    pairs = bounds.repartition("query").groupBy("query", "point")
    pairs = pairs.agg(F.max("least").alias("least"), F.min("most").alias("most"))
    limit = F.nth_value("most", k).over(Window.partitionBy("query").orderBy("most"))
    return pairs.withColumn("limit", limit).filter("limit IS NULL OR least <= limit")


def _rerank(
    pairs: DataFrame, corpus: DataFrame, dim: int, scratch_dir: str
) -> DataFrame:
    """Compute the exact cosine similarity of each (query, point) pair."""
    build_batch = make_batch_builder(_SCORES_SCHEMA)

    def score_batch(batch):
        query_vectors, candidate_vectors = (
            _l2_normalize(_to_matrix(batch[name], dim))
            for name in ("asked", "embedding")
        )
        return build_batch(
            [
                batch["query"],
                batch["point"],
                batch["vec_id"],
                (query_vectors * candidate_vectors).sum(axis=1),
            ]
        )

    queries = corpus.select(
        F.col("point").alias("query"), F.col("embedding").alias("asked")
    )
    queries = join_with_bitmap_filter(
        queries, materialize(pairs.select("query").distinct(), scratch_dir), "query"
    )
    candidates = join_with_bitmap_filter(
        corpus.select("point", "vec_id", "embedding"),
        pairs.select("query", "point"),
        "point",
    )
    return candidates.join(queries.hint("merge"), "query").mapInArrow(
        lambda batches: map(score_batch, batches), _SCORES_SCHEMA
    )
