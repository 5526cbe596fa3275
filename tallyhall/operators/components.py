"""Connected components of an undirected graph."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column bigint edge list with its `component` (minimum node id).

    Sorted edges are contracted one Arrow batch at a time. Nodes that occur in several batches
    connect those batches' components into a much smaller graph, which is solved recursively.
    When neighbours have close ids, even very long chains converge in a few passes.
    """
    oriented = edges.toDF("a", "b").selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    )
    oriented = oriented.repartitionByRange("low", "high").sortWithinPartitions(
        "low", "high"
    )
    batch_labels = materialize(
        oriented.mapInArrow(_label_batches, "node long, label long"), "components"
    )
    labels = batch_labels.groupBy("node").agg(F.min("label").alias("component"))
    cross_batch_edges = join_skewed_to_aggregate(batch_labels, labels, "node").filter(
        "label != component"
    )
    if cross_batch_edges.isEmpty():
        return labels
    merged = connected_components(
        cross_batch_edges.select("label", "component").distinct()
    )
    return join_skewed_to_aggregate(
        labels, merged.toDF("component", "merged"), "component", "left"
    ).select("node", coalesce("merged", "component").alias("component"))


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node it is connected to within its batch of edges."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "label"])
