"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.joins import materialize

LINKS = "node long, label long"
# Number of buffered edges at which a task runs a contraction.
LINKS_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, label` for every non-root node in `edges`. The label is its component's root (smallest node).

    `edges` point from a `node` to a smaller `label`. Each iteration applies pointer jumping, then merges labels that
    share a node within each partition. The iteration count is logarithmic in the longest path, and each iteration is
    materialized. Skewed labels occur only on the probe side of a join of two materialized tables, which Spark splits.
    """
    prev_checksum = None
    while True:
        edges = materialize(edges)
        labels = materialize(edges.groupBy("node").agg(F.min("label").alias("label")))
        # Nodes never lose their labels and labels only decrease, so an unchanged count and sum imply convergence.
        checksum = labels.selectExpr(
            "count(*)", "sum(cast(label AS decimal(38, 0)))"
        ).first()
        if checksum == prev_checksum or not checksum[0]:
            return labels
        prev_checksum = checksum
        with_next_label = edges.join(labels.toDF("label", "next"), "label", "left")
        edges_by_node = with_next_label.selectExpr(
            "node", "nvl(next, label) AS label"
        ).repartition("node")
        edges = edges_by_node.sortWithinPartitions("node").mapInArrow(
            _contract_batches, LINKS
        )


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) to about one edge per node, preserving connectivity."""
    buffer, num_buffered = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered >= LINKS_IN_MEMORY:
            star_edges = _to_star_edges(np.hstack(buffer))
            if star_edges.shape[1] >= LINKS_IN_MEMORY // 2:
                yield _to_record_batch(star_edges)
                # Carry over the last edge so that a node whose edges span the flush is still merged.
                star_edges = batch[:, -1:]
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
    if num_buffered:
        yield _to_record_batch(_to_star_edges(np.hstack(buffer)))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["label"].to_numpy()])
        for batch in batches
    )


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "label": edges[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the smallest node in its component, excluding self-loops."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]].copy()
