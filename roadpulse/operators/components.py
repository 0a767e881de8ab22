"""Connected components of an undirected graph of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from roadpulse.sources.sinks import materialize

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node id.

    The sorted edges are split into chunks of about ``chunk_size``, and each chunk is contracted
    independently. A node assigned different roots in different chunks links those roots; these
    links form a much smaller graph, which is solved recursively. No task holds more than one chunk
    in memory, regardless of component size.

    Args:
        edges: columns ``node`` and ``other``, both strings or both numeric. Fewer passes are needed
            when adjacent nodes are close in sort order.
    """
    node_type = dict(edges.dtypes)["node"]
    sorted_edges = edges.select("node", "other").orderBy("node", "other")
    contracted_df = sorted_edges.mapInArrow(
        lambda batches: contract_chunks(batches, chunk_size),
        f"node {node_type}, root {node_type}",
    )
    roots = materialize(contracted_df, "component-roots")
    labels = roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = (
        roots.join(labels, "node")
        .filter(col("root") != col("component"))
        .select(col("root").alias("node"), col("component").alias("other"))
    )
    if root_edges.isEmpty():
        return labels
    merged_labels = connected_components(root_edges.distinct(), chunk_size).toDF(
        "component", "merged"
    )
    return labels.join(merged_labels, "component", "left").select(
        "node", coalesce("merged", "component").alias("component")
    )


def contract_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_EDGES
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges to one (``node``, ``root``) edge per node."""
    chunk, n_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk.append(batch.slice(start, chunk_size))
            n_edges += chunk[-1].num_rows
            if n_edges >= chunk_size:
                yield _contract_chunk(chunk)
                chunk, n_edges = [], 0
    if chunk:
        yield _contract_chunk(chunk)


def _contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the smallest node reachable within the chunk, using union-find."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "other") for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
