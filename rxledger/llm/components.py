"""Connected components of arbitrarily large graphs, using recursive contraction over bounded blocks of edges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import aggregate_by
from rxledger.functions.joins import lookup_join
from rxledger.functions.scratch import materialise
from rxledger.llm.parcels import Batches, iter_blocks
from rxledger.llm.tasks import map_partitions

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest id connected to it.

    Each task finds the components of its own partition. A node that appears in several partitions
    connects their local roots, and those edges form a smaller graph that is solved recursively. Each
    edge is partitioned by one of its endpoints, chosen pseudo-randomly, so even a long chain shrinks by
    a constant factor per round. Range partitioning also splits up the edges of high-degree nodes.
    """
    edges_df = materialise(edges_df.toDF("one", "other"))
    if not (edge_count := edges_df.count()):
        return edges_df.toDF("node", "component")

    def find_partition_roots(batches: Batches) -> Batches:
        endpoints = (
            (batch["one"].to_numpy(), batch["other"].to_numpy()) for batch in batches
        )
        for src_ids, dst_ids in iter_blocks(endpoints, 2 * links_per_task):
            yield pa.record_batch(
                list(find_local_components(src_ids, dst_ids)), ["node", "root"]
            )

    partition_key = F.least(
        F.xxhash64("one", F.lit(edge_count)), F.xxhash64("other", F.lit(edge_count))
    )
    partitioned_df = edges_df.repartitionByRange(
        partition_key, "one", "other"
    ).coalesce(math.ceil(edge_count / links_per_task))
    roots_df = materialise(
        map_partitions(partitioned_df, find_partition_roots, "node long, root long")
    )
    parents_df = materialise(
        aggregate_by(
            roots_df, ["node"], parent="min(root)", is_disputed="min(root) < max(root)"
        )
    )
    root_edges_df = (
        roots_df.join(parents_df.filter("is_disputed"), "node")
        .filter("root != parent")
        .select("root", "parent")
    )
    merged_df = connected_components(root_edges_df.distinct(), links_per_task).toDF(
        "parent", "component"
    )
    resolved_df = lookup_join(parents_df, merged_df, ["parent"])
    return materialise(
        resolved_df.selectExpr("node", "coalesce(component, parent) AS component")
    )


def find_local_components(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in these edges and, for each, the smallest id in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]
