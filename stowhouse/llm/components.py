"""Connected components, and edge generation within candidate groups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowhouse.llm.frames import aggregate_by_key
from stowhouse.llm.textblocks import make_batch_builder
from stowhouse.sources.storage import materialize


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``id`` and ``root`` (the smallest reachable id) for every non-root node in ``edges`` (``a``, ``b``).

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., 2014).
    A node's neighbours are only aggregated to their minimum, never collected. Each iteration is materialized.
    """
    star_edges = materialize(_canonicalize_edges(edges), scratch_dir)
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)), scratch_dir)
    return star_edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_neighbours = aggregate_by_key(
        edges, "id", least=F.min("root")
    ).withColumnRenamed("id", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "id", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(aggregate_by_key(edges, "id", least=F.min("root")), "id")
    return _canonicalize_edges(
        joined.select(
            F.explode(F.array("id", "root")).alias("a"), F.col("least").alias("b")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "id")).alias("is_leaf", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def build_edges_within_groups(
    members: DataFrame,
    add_content: Callable[[DataFrame], DataFrame],
    compute_adjacency: Callable[[pa.Array], np.ndarray],
    scratch_dir: str,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as an all-pairs comparison within each group.

    ``members`` has ``group``, ``id``, ``share`` (the fraction of a tile the member occupies) and ``priority``.
    ``add_content`` adds a ``content`` column to rows with an ``id``, and ``compute_adjacency`` maps the contents
    of one tile to a symmetric boolean matrix. A tile emits at most one edge per member rather than one per pair.

    Each group is partitioned into tiles, and its highest-priority member, the pivot, is replicated to all of them.
    Members connected to the pivot need no further comparison with each other, so a large group of near-duplicates
    takes linear work. Only the remaining members are compared against every tile of their group, so no pair is missed.
    """
    groups = aggregate_by_key(
        members,
        "group",
        size=F.count("*"),
        tiles=F.ceil(F.sum("share")),
        pivot=F.max_by("id", "priority"),
        roster=F.bit_xor(F.xxhash64("id")),
    )
    groups = groups.filter("size > 1").dropDuplicates(["roster", "size", "pivot"])
    n_tiles = F.greatest(F.least("tiles", F.col("size") - 1), F.lit(1)).alias("tiles")
    candidates = members.join(groups, "group").select(
        "group", "id", "share", "pivot", n_tiles
    )
    candidates = materialize(
        add_content(materialize(candidates, scratch_dir)), scratch_dir
    )

    is_pivot = F.col("id") == F.col("pivot")
    tile_ids = F.when(is_pivot, _index_sequence("tiles")).otherwise(
        F.array(_hash_bucket("tiles"))
    )
    first_pass = materialize(
        _compare_within_tiles(
            candidates.withColumn("tile", F.explode(tile_ids)), compute_adjacency
        ),
        scratch_dir,
    )
    edges = first_pass.select("a", "b")
    disconnected = first_pass.filter("apart").select("group", F.col("a").alias("id"))
    if disconnected.isEmpty():
        return edges

    disconnected = candidates.join(disconnected, ["group", "id"], "left_semi")
    round_counts = materialize(
        aggregate_by_key(disconnected, "group", rounds=F.ceil(F.sum("share"))),
        scratch_dir,
    )
    replicated_disconnected = disconnected.join(round_counts, "group").withColumn(
        "visited", F.explode(_index_sequence("tiles"))
    )
    replicated_candidates = candidates.join(round_counts, "group").withColumn(
        "round", F.explode(_index_sequence("rounds"))
    )
    tile_assignments = replicated_disconnected.withColumn(
        "round", _hash_bucket("rounds")
    ).unionByName(replicated_candidates.withColumn("visited", _hash_bucket("tiles")))
    second_pass = _compare_within_tiles(
        tile_assignments.withColumn(
            "tile", F.col("round") * F.col("tiles") + F.col("visited")
        ),
        compute_adjacency,
    )
    return edges.union(second_pass.select("a", "b"))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_col))


def _compare_within_tiles(
    tiled_members: DataFrame, compute_adjacency: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Link each member to the smallest id reachable within its tile.

    In multi-tile groups, ``apart`` flags the members that are not connected to the pivot.
    """
    schema = "group long, a long, b long, apart boolean"
    build_batch = make_batch_builder(schema)

    def build_edges(batches):
        for batch in batches:
            ids, contents = batch["members"].values.flatten()
            ids = ids.to_numpy()
            offsets = batch["members"].offsets.to_numpy()
            roots = ids.copy()
            is_disconnected = np.zeros(len(ids), bool)
            for start, end, pivot, is_split in zip(
                offsets, offsets[1:], batch["pivot"].to_numpy(), batch["split"].tolist()
            ):
                member_ids = ids[start:end]
                roots[start:end] = labels = _propagate_min_labels(
                    member_ids, compute_adjacency(contents[start:end])
                )
                if is_split:
                    is_disconnected[start:end] = ~np.isin(
                        labels, labels[member_ids == pivot]
                    )
            groups = np.repeat(batch["group"].to_numpy(), np.diff(offsets))
            emit_mask = is_disconnected | (roots != ids)
            yield build_batch(
                [
                    groups[emit_mask],
                    ids[emit_mask],
                    roots[emit_mask],
                    is_disconnected[emit_mask],
                ]
            )

    keys = ["group", "tile", "pivot", (F.col("tiles") > 1).alias("split")]
    tiles = tiled_members.groupBy(*keys).agg(
        F.collect_list(F.struct("id", "content")).alias("members")
    )
    return tiles.mapInArrow(build_edges, schema)


def _propagate_min_labels(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = ids
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels
