"""Connected components for distributed edge tables and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.frames import stored
from quaymill.operators.common.joins import with_shuffle_hint


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node``, given materialized ``edges`` with columns ``node`` and ``other``.

    Each iteration merges the nodes that choose the same neighbour and continues on the contracted graph. The first
    iteration chooses the lowest id, which collapses stars and cliques immediately. Later iterations choose at random,
    which shrinks any graph, including long chains, by a constant factor.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        priority = (
            F.xxhash64("other", F.lit(len(mappings))) if mappings else F.col("other")
        )
        mappings.append(stored(_choose_neighbours(edges, priority)))
        edges = stored(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            with_shuffle_hint(labels.toDF("component", "final")), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _choose_neighbours(edges: DataFrame, priority: Column) -> DataFrame:
    endpoints = edges.select(F.array("node", "other").alias("ends"))
    candidates = endpoints.withColumn("node", F.explode("ends")).withColumn(
        "other", F.explode("ends")
    )
    return candidates.groupBy("node").agg(
        F.min_by("other", priority).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(with_shuffle_hint(mapping.toDF("node", "first")), "node")
        .join(with_shuffle_hint(mapping.toDF("other", "second")), "other")
        .filter(F.col("first") != F.col("second"))
        .select(
            F.greatest("first", "second").alias("node"),
            F.least("first", "second").alias("other"),
        )
        .distinct()
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels) or not min_labels.any():
            return min_labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
