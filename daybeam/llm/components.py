"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from daybeam.llm.corpus import join_aggregate
from daybeam.runtime import ScratchTables

EDGE_SCHEMA = "node long, parent long"
BATCHES_PER_CONTRACTION = 100


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to count - 1 with the lowest node in their connected component."""
    labels = np.arange(count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connected components as the input."""
    ids, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = ids[label_components(len(ids), nodes[: len(left)], nodes[len(left) :])]
    return pa.record_batch(
        {"node": ids[ids != parents], "parent": parents[ids != parents]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is its component's lowest id.

    Edges are first contracted within each partition. Each iteration then applies pointer jumping
    to the edge from a node to its lowest neighbour, and reattaches the node's other edges to that
    neighbour, until every component is a star. The edge count never grows, and path lengths halve
    each iteration. High-degree nodes only go through partial aggregations and skew-splittable joins.
    """
    edges = _orient_edges(edges, col("node"), col("parent")).distinct()
    scratch = ScratchTables()
    edges = scratch.write(edges.mapInArrow(_contract_edges, EDGE_SCHEMA))
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = join_aggregate(edges, min_parents, "node")
        joined = join_aggregate(
            joined, min_parents.toDF("parent", "next"), "parent", "left"
        )
        is_min_parent = col("parent") == col("lowest")
        src = when(is_min_parent, col("node")).otherwise(col("lowest"))
        changed = (~is_min_parent | col("next").isNotNull()).alias("moved")
        updated = _orient_edges(joined, src, coalesce("next", "parent"), changed)
        updated = scratch.advance(
            updated.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        edges = updated.filter(col("node") != col("parent")).drop("moved")
        if updated.filter("moved").isEmpty():
            return edges


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return df.select(*endpoints, *extra_cols)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        yield spanning_forest(edges["node"].to_numpy(), edges["parent"].to_numpy())
