"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.scratch import materialize


def connected_components(edge_list: DataFrame, max_contractions: int = 2) -> DataFrame:
    """Map each ``node`` to its component's ``root``, the minimum node. Roots and isolated nodes are omitted.

    ``edge_list`` has two columns, both integers or both structs of integers. Up to ``max_contractions`` times, edges
    are first sorted and contracted within each batch, which shrinks an ordered chain by a factor of the batch size.

    The remaining graph uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): each pass halves any chain, the edge count never grows, and no adjacency list is collected.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        if max_contractions:
            return _components_by_contraction(edges, max_contractions)
        edges = _small_star(_large_star(edges))
    return edges


def _components_by_contraction(edges: DataFrame, max_contractions: int) -> DataFrame:
    """Find components per batch, then merge those that share a node by recursing on the contracted graph."""
    local_roots = materialize(_find_roots_per_batch(edges.orderBy("node")))
    min_roots = _find_min_neighbours(local_roots)
    contracted_edges = local_roots.join(broadcast_if_small(min_roots), "node").select(
        "root", "least"
    )
    global_roots = connected_components(
        contracted_edges, max_contractions - 1
    ).withColumnRenamed("node", "least")
    roots = min_roots.join(
        broadcast_if_small(global_roots), "least", "left"
    ).selectExpr("node", "coalesce(root, least) as root")
    return materialize(roots.filter("node != root"))


def _find_roots_per_batch(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, treating each Arrow batch of ``edges`` as its own graph."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns)
            node_keys = np.column_stack(
                nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]
            )
            _, first_seen, ranks = np.unique(
                node_keys, axis=0, return_index=True, return_inverse=True
            )
            pairs = ranks.reshape(2, -1)
            parent = np.arange(len(first_seen))
            # Union-find: attach the larger root to the smaller and compress paths until every pair shares a root.
            while (parent[pairs[0]] != parent[pairs[1]]).any():
                np.minimum.at(
                    parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                [nodes.take(first_seen), nodes.take(first_seen[parent])],
                batch.schema.names,
            )

    return edges.mapInArrow(find_roots, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour, if that is smaller still."""
    min_neighbours = broadcast_if_small(_find_min_neighbours(edges)).withColumnRenamed(
        "node", "root"
    )
    redirected = edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )
    return materialize(redirected.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = edges.join(broadcast_if_small(_find_min_neighbours(edges)), "node")
    return materialize(
        joined.selectExpr(
            "if(root = least, node, root) as node", "least as root"
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize first: adaptive query execution cannot split a hot key in a join directly after an aggregation.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (member, points, is_root)"
    )
    return (
        roles.groupBy("member")
        .agg(expr("sum(points) + max(is_root) as roles"))
        .filter("roles > 1")
        .isEmpty()
    )
