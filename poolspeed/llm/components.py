"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.frames import materialize
from poolspeed.operators.partitioning import join_summary


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Roots themselves are omitted. Two steps alternate until the graph is a star forest. First, each
    task contracts about ``edges_per_task`` edges at a time into local stars. Then, across tasks,
    each node is relinked to its minimum neighbour's parent, and its other smaller neighbours are
    linked to that minimum neighbour. The edge count never grows, and the edges of a high-degree
    node are only aggregated or joined, so they never have to be collected in a single task.
    """
    num_partitions = edges.count() // edges_per_task + 1
    contract = partial(_contract_partition, edges_per_task)
    while True:
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(contract, "node long, root long"),
            "links",
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_rewire_edges(edges), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no node with a parent has children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("is_root").alias("is_root")
    )
    return node_stats.where("links > 1 AND is_root = 0").count() == 0


def _rewire_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    grandparents = parents.toDF("root", "beyond")
    joined = join_summary(
        join_summary(edges, parents, "node"), grandparents, "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("lowest")
    return joined.select(
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("root")).alias("node"),
        F.coalesce(F.when(is_parent_edge, F.col("beyond")), "lowest").alias("root"),
    ).distinct()


def _contract_partition(
    at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack(batch.columns))
        if sum(map(len, buffer)) >= at_once:
            yield _build_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.concatenate(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )
