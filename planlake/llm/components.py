"""Connected components of a graph given as links, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is one of its nodes.

    Each round lets every node choose, among itself and its neighbours, the node with
    the smallest random priority, and merges it into that choice.  The graph shrinks by
    a constant factor a round whatever its shape (chains, stars and cliques alike).
    Null ends and loops are ignored.  A node that many links share only meets partial
    minimums and joins whose large partitions Spark can split.
    """
    links = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    labels, level = None, 0
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(level), c).alias("rank"), F.col(c).alias("id"))
        chosen = ends.groupBy("node").agg(F.min(rank("other")).alias("best"))
        chosen = stored(chosen.select("node", F.least("best", rank("node"))["id"].alias("chosen")), "merges")
        of = lambda c: chosen.select(F.col("node").alias(c), F.col("chosen").alias(f"new_{c}"))
        if labels is None:
            labels = chosen.withColumnRenamed("chosen", "component")
        else:
            moved = labels.join(of("component"), "component", "left")
            labels = moved.select("node", F.coalesce("new_component", "component").alias("component"))
        moved = links.join(of("a"), "a").join(of("b"), "b").where("new_a <> new_b")
        links = stored(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links"
        )
        level += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stored(labels, "components")


class LocalForest:
    """Labels of the parts of one task's rows, and which links joined two parts."""

    def __init__(self, size: int):
        self.labels = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Join the ends of each link; returns the indexes of a smallest set of links that does so."""
        used = []
        left = np.arange(len(a))
        while len(left):
            la, lb = self.labels[a[left]], self.labels[b[left]]
            apart = la != lb
            left, la, lb = left[apart], la[apart], lb[apart]
            if not len(left):
                break
            high, first = np.unique(np.maximum(la, lb), return_index=True)
            used.append(left[first])
            parent = np.arange(len(self.labels))
            parent[high] = np.minimum(la, lb)[first]
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
            self.labels = parent[self.labels]
        return np.concatenate(used) if used else np.zeros(0, np.int64)
