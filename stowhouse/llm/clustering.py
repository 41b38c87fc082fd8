"""Exact k-means on integer vectors, accelerated with geometrically tightened distance bounds.

Each vector keeps an upper bound on the distance to its centroid and a lower bound on the distance to any other
(Hamerly, 2010). When a centroid moves, lower bounds decrease only by how much closer it can have come to the
bounding sphere of the vector's cluster (Ryšavý and Hamerly, 2016), which is often far less than its drift.
"""

from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.textblocks import make_batch_builder
from stowhouse.sources.storage import materialize, scratch_folder

# Squared distances between vectors below this squared norm always fit in 64 bits.
MAX_SQUARED_NORM = 2.0**61
# Approximate number of distances held in memory at once during a full centroid scan.
MAX_DISTANCES_PER_SCAN = 1 << 22
# Bounds are widened by this relative margin on every update, so that rounding error never decides a near tie.
_BOUND_EPSILON = 1e-7

_STATE_SCHEMA = "vec_id long, vector array<int>, cluster int, upper double, lower double, scanned boolean, distance long"


class ClusteringResult(NamedTuple):
    """``assignments`` (vec_id, cluster, squared distance), ``centroids``, and the number of full scans per round."""

    assignments: DataFrame
    centroids: np.ndarray
    scans: list[int]


class _CentroidUpdate(NamedTuple):
    """New centroids, with each cluster's upper-bound increase, lower-bound decrease and pruning radius."""

    centroids: np.ndarray
    drifts: np.ndarray
    approaches: np.ndarray
    half_gaps: np.ndarray


def quantize(embeddings: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    An embedding is dropped if it is null, its length differs from ``dimensions``, it has a null or non-finite
    component, or its norm could overflow the distances (``MAX_SQUARED_NORM``). Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and Spark treats NaN as greater than every number.
    is_in_range = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < MAX_SQUARED_NORM
    )
    valid_df = embeddings.filter(
        (F.array_size("embedding") == dimensions) & is_in_range
    )
    vector = F.transform(scaled, lambda x: F.floor(x).cast("int"))
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def select_initial_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return up to ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Null ids sort last."""
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array(
        [
            row.vector
            for row in vectors.orderBy(sort_key.asc_nulls_last(), "vector").take(k)
        ],
        np.int64,
    )


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, rounds: int
) -> ClusteringResult:
    """Run up to ``rounds`` of k-means on the output of ``quantize`` from ``centroids``, then a final assignment.

    Each vector is assigned to its nearest centroid, with ties going to the lowest index. A centroid is updated to
    the componentwise ``floor(sum / count)`` of its vectors, or left unchanged if its cluster is empty. Only vectors
    with inconclusive bounds are compared with all centroids, in integer arithmetic, so the result matches standard
    k-means. Duplicate rows each count, rows with a null id are clustered normally, and empty input returns no rows.

    Vectors are never shuffled. Each round materializes the vectors and their bounds to shared storage, replacing
    the previous round's files, and collects one row per cluster to the driver.
    """
    spark, scan_counts = vectors.sparkSession, []
    state = vectors.selectExpr(
        "vec_id", "vector", "0 AS cluster", "double('Infinity') AS upper", "0D AS lower"
    )
    if not len(centroids):
        if not vectors.isEmpty():
            raise ValueError("vectors need at least one centroid")
        return ClusteringResult(
            state.selectExpr("vec_id", "cluster", "0L AS distance"),
            centroids,
            scan_counts,
        )

    update = _build_centroid_update(centroids, centroids, np.zeros(len(centroids)))
    with ExitStack() as stack:
        for _ in range(rounds):
            # Release the previous round's files as soon as this round's are written.
            with stack.pop_all():
                state = materialize(
                    _assign_clusters(state, update),
                    stack.enter_context(scratch_folder(spark, "k-means")),
                )
            update, n_scanned = _recompute_centroids(state, update.centroids)
            scan_counts.append(n_scanned)
            if not update.drifts.any():
                break
        assignments = materialize(
            _assign_clusters(state, update, measure=True).select(
                "vec_id", "cluster", "distance"
            )
        )
    return ClusteringResult(assignments, update.centroids, scan_counts)


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """For each sphere, bound how much closer a centroid moving from ``old`` to ``new`` can get to any point in it.

    Consider the plane through the displacement and the sphere's centre, with the origin at the displacement's
    midpoint. For a point at distance r, with component y along the displacement, the distance decreases by at most
    ``drift * y / max(r, drift / 2)``. On the sphere, y / r is greatest at a tangent from the origin. The distance
    cannot decrease for a sphere entirely behind the origin.
    """
    drift = np.linalg.norm(new - old)
    if not drift:
        return np.zeros(len(centres))
    direction = (new - old) / drift
    offsets = centres - (old + new) / 2
    parallel = offsets @ direction
    perpendicular = np.linalg.norm(offsets - parallel[:, None] * direction, axis=1)
    distances = np.hypot(parallel, perpendicular)
    is_outside = distances > radii
    half_angles = np.full(len(centres), np.pi)
    half_angles[is_outside] = np.arcsin(radii[is_outside] / distances[is_outside])
    cosines = np.cos(np.maximum(np.arctan2(perpendicular, parallel) - half_angles, 0))
    return drift * (
        np.maximum(np.minimum(cosines, 2 * (parallel + radii) / drift), 0)
        + _BOUND_EPSILON
    )


def _build_centroid_update(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray
) -> _CentroidUpdate:
    old_float = old.astype(float)
    new_float = new.astype(float)
    max_decreases = np.zeros(len(old))
    min_separations = np.full(len(old), np.inf)
    for cluster_id in range(len(old)):
        is_other = np.arange(len(old)) != cluster_id
        decreases = max_distance_decrease(
            old_float, radii, old_float[cluster_id], new_float[cluster_id]
        )
        np.maximum(max_decreases, decreases, out=max_decreases, where=is_other)
        np.minimum(
            min_separations,
            np.linalg.norm(new_float - new_float[cluster_id], axis=1),
            out=min_separations,
            where=is_other,
        )
    return _CentroidUpdate(
        new,
        np.linalg.norm(new_float - old_float, axis=1) * (1 + _BOUND_EPSILON),
        max_decreases,
        min_separations / 2 * (1 - _BOUND_EPSILON),
    )


def _recompute_centroids(
    state: DataFrame, centroids: np.ndarray
) -> tuple[_CentroidUpdate, int]:
    """Return the update that moves each centroid to its cluster mean, and the number of fully scanned vectors."""
    sums = F.array(*(F.expr(f"sum(vector[{n}])") for n in range(centroids.shape[1])))
    cluster_stats = (
        state.groupBy("cluster")
        .agg(F.count("*"), sums, F.max("upper"), F.count_if("scanned"))
        .collect()
    )
    means = centroids.copy()
    radii = np.zeros(len(centroids))
    for cluster_id, count, total, radius, _ in cluster_stats:
        means[cluster_id], radii[cluster_id] = np.array(total) // count, radius
    return _build_centroid_update(centroids, means, radii), sum(
        row[-1] for row in cluster_stats
    )


def _assign_clusters(
    state: DataFrame, update: _CentroidUpdate, measure: bool = False
) -> DataFrame:
    """Recompute assignments and bounds after a centroid update. ``distance`` is null unless ``measure`` is set."""
    build_batch = make_batch_builder(_STATE_SCHEMA)
    centroids = update.centroids

    def assign_batch(batch):
        points = (
            batch["vector"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1)
            .astype(np.int64)
        )
        clusters = batch["cluster"].to_numpy().copy()
        upper = batch["upper"].to_numpy() + update.drifts[clusters]
        lower = batch["lower"].to_numpy() - update.approaches[clusters]
        prune_threshold = np.maximum(lower, update.half_gaps[clusters])
        needs_tightening = upper >= prune_threshold
        upper[needs_tightening] = np.sqrt(
            _squared_norms(
                points[needs_tightening] - centroids[clusters[needs_tightening]]
            )
        ) * (1 + _BOUND_EPSILON)
        needs_scan = upper >= prune_threshold
        clusters[needs_scan], upper[needs_scan], lower[needs_scan] = (
            _find_nearest_centroids(points[needs_scan], centroids)
        )
        distances = (
            _squared_norms(points - centroids[clusters])
            if measure
            else [None] * len(batch)
        )
        return build_batch(
            (
                batch["vec_id"],
                batch["vector"],
                clusters,
                upper,
                lower,
                needs_scan,
                distances,
            )
        )

    def assign_partition(batches):
        slice_size = max(MAX_DISTANCES_PER_SCAN // max(centroids.shape), 1)
        return (
            assign_batch(batch.slice(start, slice_size))
            for batch in batches
            for start in range(0, len(batch), slice_size)
        )

    return state.select("vec_id", "vector", "cluster", "upper", "lower").mapInArrow(
        assign_partition, _STATE_SCHEMA
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, an upper bound on that distance and a lower bound on the second nearest."""
    squared_distances = (
        _squared_norms(points)[:, None]
        - 2 * (points @ centroids.T)
        + _squared_norms(centroids)
    )
    nearest = squared_distances.argmin(axis=1)
    distances = np.sqrt(squared_distances)
    is_nearest = np.arange(len(centroids)) == nearest[:, None]
    return (
        nearest,
        distances[is_nearest] * (1 + _BOUND_EPSILON),
        np.where(is_nearest, np.inf, distances).min(axis=1) * (1 - _BOUND_EPSILON),
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
