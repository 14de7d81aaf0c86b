"""Distributed connected components for graphs of any size.

Each task first merges the edges in its own partition. Components that span partitions are resolved by
the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), in a number of iterations logarithmic in the length of the longest
path. Both steps only aggregate a minimum per node, so no task has to collect a full neighbourhood.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
    xxhash64,
)

from jobatlas.operators.groups import with_group_aggregates
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

# Limits the number of edges a task holds in memory.
_BATCHES_PER_MERGE = 100


def find_component_roots(
    edges: DataFrame, src_col: str, dst_col: str, locality: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node of its connected component.

    Edges are undirected; self-loops and edges with a null endpoint are ignored. `locality` names a column
    whose value connected edges tend to share. It reduces iterations and does not affect the result.
    """
    ship_library(edges.sparkSession)
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    distinct_edges = (
        edges.filter(col(src_col) != col(dst_col))
        .groupBy(*endpoints)
        .agg(F.min(xxhash64(locality)).alias("place"))
    )
    # The rebalance hint splits a skewed locality that is too large for one task.
    colocated_edges = distinct_edges.hint("rebalance", "place").drop("place")
    merged_edges = materialize(
        colocated_edges.mapInArrow(_merge_locally, colocated_edges.schema)
    )
    while not _is_star_forest(merged_edges):
        merged_edges = materialize(_small_star(materialize(_large_star(merged_edges))))
    return merged_edges


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union edges into a copy of `roots`, which maps each node in 0..n-1 to the minimum node of its component."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each buffered group of edges with edges from its nodes to their local component roots."""
    while buffered_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "root") for batch in buffered_batches]
        )
        nodes = endpoints.unique().sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        indices = np.arange(len(nodes))
        roots = merge_roots(indices, src, dst)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)}).filter(
            roots != indices
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.toDF("centre", "neighbour").union(
        edges.select("root", "node")
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges,
        "centre",
        "neighbour",
        least=(F.min, least("centre", "neighbour")),
    )
    larger_neighbours = edges_with_min.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(edges, "node", "root", least=(F.min, "root"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
