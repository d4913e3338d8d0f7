"""Distributed connected components for a graph with any number of partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, explode, struct

from filmloom.operators.joins import salted_lookup_join
from filmloom.workspace import ScratchSpace, materialize

_EDGES_PER_CHUNK = 2_000_000

# Multiplying by this odd constant permutes ids, so paths of ascending ids contract as fast as any other.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the bigint `(source, target)` edges with a representative node of its `component`.

    Each task contracts its local edges into star graphs centred on *hubs*. A node assigned different hubs
    by different tasks creates edges between those hubs, which form the smaller graph for the next iteration.
    Long paths take a logarithmic number of iterations, and each node shuffles one row per chunk of edges,
    regardless of its degree. Labels are then propagated back through the iterations in reverse order.
    """
    with ScratchSpace() as scratch:
        levels: list[DataFrame] = []
        while True:
            stars = edges.select("source", "target").mapInArrow(
                _contract_partition, "node bigint, hub bigint, rank bigint"
            )
            nodes = scratch.store(
                stars.groupBy("node").agg(
                    collect_set(struct("rank", "hub")).alias("hubs")
                )
            )
            levels.append(nodes)
            boundary_nodes = nodes.filter("size(hubs) > 1")
            if boundary_nodes.isEmpty():
                break
            hub_edges = boundary_nodes.withColumn("source", _min_hub()).select(
                "source", explode("hubs.hub").alias("target")
            )
            edges = hub_edges.filter("source != target").distinct()

        labels = levels.pop().select("node", _min_hub().alias("component"))
        for level in reversed(levels):
            hub_labels = scratch.store(labels).withColumnRenamed("node", "hub")
            node_hubs = level.select("node", _min_hub().alias("hub"))
            labelled = salted_lookup_join(
                node_hubs, hub_labels, ["hub"], spread_by="node", how="left"
            )
            labels = labelled.select(
                "node", coalesce("component", "hub").alias("component")
            )
        return materialize(labels)


def _min_hub() -> Column:
    return array_min("hubs")["hub"]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its local component using vectorised union-find."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    ranks, first_indices, node_indices = np.unique(
        endpoints * _HASH_MULTIPLIER, return_index=True, return_inverse=True
    )
    sources, targets = np.split(node_indices, 2)
    root = np.arange(len(ranks))
    while len(sources):
        np.minimum.at(root, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[sources] != root[targets]
        sources = root[sources[roots_differ]]
        targets = root[targets[roots_differ]]
    nodes = endpoints[first_indices]
    return pa.record_batch({"node": nodes, "hub": nodes[root], "rank": ranks[root]})
