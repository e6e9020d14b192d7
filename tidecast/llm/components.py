"""Connected components of a large undirected graph, by alternating star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]`` in place; a group's label is its smallest index."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels[:] = shorter


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has the columns ``node`` and ``root``, two linked nodes in either
    order; repeated links and links of a node with itself do no harm.  Returns
    ``node`` and ``component``, one row per node that is linked with another and
    isn't itself the smallest of its component.

    Large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond") point every node at the smallest neighbour until
    nothing changes; the number of steps grows with the logarithm of the longest
    path.  Minima are aggregated before the shuffle and joined back, so a node
    with very many links is never gathered in one task.  Each step is a
    checkpoint in the shared folder.
    """
    edges = links.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("other")).select("node", F.least("node", "other").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct().checkpoint()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        edges = small.where("node <> root").distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("root").alias("component"))
