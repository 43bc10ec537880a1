"""Connected components.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which never add edges and shorten paths geometrically.
The small-star step is extended to contract all nodes that are connected within a partition.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from profilecast.operators.relational import lookup_join
from profilecast.sources.storage import materialize

# Maximum number of edges a task holds in memory. May be exceeded by up to one Arrow batch.
_CHUNK_EDGES = 2_000_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` rows, where the component ID is its smallest node.

    Nodes are numbers or strings. The smallest node of each component has no row of its own.
    """
    parent_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    )
    while True:
        parent_edges = materialize(_contract_edges(parent_edges), "components")
        if _has_converged(parent_edges):
            return parent_edges
        parent_edges = _compress_paths(parent_edges)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repartition the edges by node and contract each partition into stars.

    Also contracting before the shuffle limits skew: a high-degree node keeps one edge per chunk.
    """
    return (
        edges.mapInArrow(_contract_partition, edges.schema)
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_contract_partition, edges.schema)
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "grandparent")
    )
    return lookup_join(edges, parents, "component").selectExpr(
        "node", "coalesce(grandparent, component) AS component"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: each child has one parent, which is a root."""
    return (
        edges.selectExpr("stack(2, node, true, component, false) AS (node, has_parent)")
        .groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _CHUNK_EDGES:
            stars = _contract_to_stars(pa.Table.from_batches(chunk))
            # The last node may have more edges in the next chunk, so carry its edge over.
            is_last = pc.equal(stars["node"], batch["node"][-1])
            yield from stars.filter(pc.invert(is_last)).to_batches()
            chunk = stars.filter(is_last).to_batches()
    if chunk:
        yield from _contract_to_stars(pa.Table.from_batches(chunk)).to_batches()


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Link each node to the smallest node reachable through ``edges``."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["component"].chunks)
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    indices = np.arange(len(nodes))
    root = indices.copy()
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    leaves = indices[root != indices]
    return pa.table([nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema)
