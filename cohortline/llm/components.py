"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.joins import lookup
from cohortline.llm.tasks import distribute_library
from cohortline.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 500_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace a batch of edges with one edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. `edges` must have two long columns.

    Root nodes have no output row. Each iteration points every node at its grandparent and moves the node's other
    edges to its parent (Liu and Tarjan, 2019). Tasks then contract their partitions in bounded batches of edges.
    Each iteration is materialized, and none collects an entire component or a node's adjacency list.
    """
    distribute_library(edges.sparkSession)
    edges = edges.toDF("node", "root")
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
        )
        parents = lookup(_find_unconverged_nodes(edges), "parents")
        if parents.isEmpty():
            return edges
        parent = F.coalesce("parent", "root")
        grandparent = F.coalesce("grandparent", "root")
        edges = (
            edges.join(parents, "node", "left")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                F.when(parent == F.col("root"), F.col("node")).otherwise(parent),
                grandparent,
            )
            .toDF("node", "root")
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and a child, each with its smallest parent."""
    parent_nodes = edges.select(
        F.col("root").alias("node"), F.lit(None).cast("long").alias("root")
    )
    return (
        edges.union(parent_nodes)
        .groupBy("node")
        .agg(F.min("root").alias("parent"), F.count("*").alias("n_links"))
        .filter("parent IS NOT NULL AND n_links > 1")
        .drop("n_links")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield contract_to_stars(*map(np.asarray, pa.concat_batches(buffer).columns))
            buffer = []
    if buffer:
        yield contract_to_stars(*map(np.asarray, pa.concat_batches(buffer).columns))
