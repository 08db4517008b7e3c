"""Connected components using a local union-find on each bounded-size partition of the edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.components import connected_components
from immolake.operators.joins import measured_lookup
from immolake.sources.scratch import materialize


def union_find(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component.

    ``edges`` must be materialized and have bigint endpoint columns ``one`` and ``other``.

    Edges are range-partitioned, which co-locates a node's edges but still splits high-degree
    nodes. Each task reduces its partition to a forest. Trees from different partitions that share
    a node are then merged by contracting the graph of their roots.
    """
    num_partitions = edges.count() // edges_per_task + 1
    partitioned_df = edges.select("one", "other").repartitionByRange(
        num_partitions, "one", "other"
    )
    local_roots = materialize(
        partitioned_df.mapInArrow(_find_partition_roots, "node long, root long")
    )
    if len(local_roots.inputFiles()) == 1:
        return local_roots

    min_roots = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("tree"))
    )
    root_edges = measured_lookup(local_roots, min_roots, ["node"]).filter(
        "root != tree"
    )
    root_edges = root_edges.select("root", "tree").distinct()
    global_roots = connected_components(root_edges, measured_lookup).toDF(
        "tree", "root"
    )
    joined_df = measured_lookup(min_roots, global_roots, ["tree"], spread_by="node")
    return materialize(joined_df.selectExpr("node", "nvl(root, tree) AS root"))


def _find_partition_roots(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays), return_inverse=True
    )
    parents = list(range(len(nodes)))
    sizes = [1] * len(nodes)

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in zip(*endpoint_indices.reshape(-1, 2).T.tolist()):
        small_root, large_root = sorted((find(src), find(dst)), key=sizes.__getitem__)
        if small_root != large_root:
            parents[small_root] = large_root
            sizes[large_root] += sizes[small_root]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[list(map(find, range(len(nodes))))]}
    )
