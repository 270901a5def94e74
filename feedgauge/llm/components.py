"""Connected components using large-star/small-star (Kiveris et al., 2014), with partition-local edge contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from feedgauge.llm.rows import salted_join
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

EDGES_PER_BLOCK = 500_000


def _compute_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each non-root node to the minimum node in its component, using only the edges in `batches`."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_per_block: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= links_per_block:
            yield _compute_local_components(block)
            block = []
    if block:
        yield _compute_local_components(block)


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    return edges.filter("node != root").distinct()


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = salted_join(
        edges, _find_min_neighbours(edges, "root"), "root", "node", "left"
    )
    return _canonicalize_edges(
        joined.selectExpr("node", "coalesce(least, root) AS least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    minima = _find_min_neighbours(edges, "node")
    return _canonicalize_edges(
        salted_join(edges, minima, "node", "root").select("root", "least").union(minima)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, down)")
    return (
        nodes.groupBy("node")
        .agg(expr("sum(down) > 0 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .count()
        == 0
    )


def connected_components(
    pairs: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component.

    `pairs` is an edge list with two bigint columns. Every iteration is checkpointed. A task holds about
    `links_per_block` edges in memory at a time, regardless of component size.
    """
    edges = checkpoint(_canonicalize_edges(pairs))
    while True:
        blocks = edges.coalesce(max(1, math.ceil(edges.count() / links_per_block)))
        edges = checkpoint(
            blocks.mapInArrow(
                partial(_contract_edges, links_per_block=links_per_block), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
