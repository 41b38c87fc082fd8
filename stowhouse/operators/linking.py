"""Record linkage: group IDs into one person when their records share a contact detail."""

import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowhouse.functions.names import quote
from stowhouse.operators.ranking import get_top_n_per_group
from stowhouse.sources.storage import materialize, scratch_folder

log = logging.getLogger(__name__)

LINK_COLUMNS = ("email", "cc")

# Values shared by more IDs than this are treated as placeholders (e.g. a default address) and create no links.
MAX_IDS_PER_VALUE = 100


def build_shared_value_edges(
    df: DataFrame, columns: Sequence[str], max_holders: int, scratch_dir: str
) -> DataFrame:
    """Build edges ``(a, b)`` connecting each ID to the smallest ID with the same value in the same column.

    Most values belong to a single ID, and a cheap pass over their hashes filters those out. For the rest, one
    edge per ID gives the same connectivity as all pairs. Detecting a placeholder takes only ``max_holders + 1``
    IDs, so the top-N step shuffles at most that many rows per value from each task.
    """
    value_exprs = ", ".join(f"string({quote(name)})" for name in columns)
    id_values = (
        df.selectExpr("id", f"posexplode(array({value_exprs})) AS (kind, value)")
        .filter("id IS NOT NULL AND value != ''")
        .withColumn("hash", F.xxhash64("kind", "value"))
    )
    shared_hashes = (
        id_values.groupBy("hash")
        .agg(F.expr("min(id) < max(id) AS is_shared"))
        .filter("is_shared")
    )
    id_values = (
        id_values.join(materialize(shared_hashes, scratch_dir), "hash", "left_semi")
        .drop("hash")
        .distinct()
    )
    capped_ids = get_top_n_per_group(
        id_values, ["kind", "value"], [F.asc("id")], max_holders + 1
    )
    id_groups = capped_ids.groupBy("kind", "value").agg(
        F.collect_list("id").alias("ids")
    )
    id_groups = id_groups.filter(F.size("ids").between(2, max_holders))
    return id_groups.select(
        F.array_min("ids").alias("a"), F.explode("ids").alias("b")
    ).filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``(a, b)``, using a member node as the label.

    The graph is contracted until no edges remain. In each iteration, every node merges into the node with the
    smallest hash among itself and its neighbours. This removes a steady fraction of the nodes even from a long
    chain, so the graph shrinks geometrically and the iteration count is logarithmic. The per-iteration mappings
    are then composed in reverse order. Each iteration is materialized to shared storage.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, "components") as scratch_dir:
        mappings = []
        for iteration in itertools.count():
            edges = materialize(edges, scratch_dir)
            if mappings and edges.isEmpty():
                break
            # Reseeding keeps chains shrinking; using each seed for two iterations collapses a star of any size.
            mappings.append(
                materialize(
                    _select_representatives(edges, seed=iteration // 2), scratch_dir
                )
            )
            edges = _contract_edges(edges, mappings[-1])
        log.info("contracted the graph in %d steps", len(mappings))

        components = mappings.pop().toDF("node", "component")
        for representatives in reversed(mappings):
            joined_df = representatives.join(
                components.toDF("head", "component"), "head", "left"
            )
            components = joined_df.select(
                "node", F.coalesce("component", "head").alias("component")
            )
        return materialize(components)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidate_expr = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS candidate"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", candidate_expr)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS head")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped_edges = edges.join(representatives.toDF("a", "head_a"), "a").join(
        representatives.toDF("b", "head_b"), "b"
    )
    non_loop_edges = mapped_edges.filter("head_a != head_b")
    return non_loop_edges.selectExpr(
        "least(head_a, head_b) AS a", "greatest(head_a, head_b) AS b"
    ).distinct()


def link_records(
    df: DataFrame,
    columns: Sequence[str] = LINK_COLUMNS,
    max_holders: int = MAX_IDS_PER_VALUE,
) -> DataFrame:
    """Return each distinct ``id`` with its ``person_id`` (the smallest ID in its group) and ``group_size``.

    IDs are linked transitively by matching non-empty values in any one of ``columns``.
    """
    with scratch_folder(df.sparkSession, "links") as scratch_dir:
        components = connected_components(
            build_shared_value_edges(df, columns, max_holders, scratch_dir)
        )
    groups = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("size")
    )
    linked_df = components.join(materialize(groups), "component").select(
        F.col("node").alias("id"), "person_id", "size"
    )
    ids = df.select("id").filter("id IS NOT NULL").distinct()
    return ids.join(linked_df, "id", "left").selectExpr(
        "id", "coalesce(person_id, id) AS person_id", "coalesce(size, 1) AS group_size"
    )
