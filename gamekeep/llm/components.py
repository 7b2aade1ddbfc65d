"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekeep.sinks.refresh import stage


def _roots(links: DataFrame) -> DataFrame:
    """Each node with a smaller neighbour, and the node reached by always going to the smallest."""
    parents = stage(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "parents")
    while True:
        onward = parents.select(F.col("node").alias("via"), F.col("root").alias("next"))
        jumped = parents.join(onward, F.col("root") == F.col("via"), "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        parents = stage(jumped, "parents")
        if parents.where("moved").isEmpty():
            return parents.select("node", "root")


def _relabel(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by their roots, where they have one."""
    roots = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = table.join(roots, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots themselves.

    The root is the smallest node of the component. In each round every node
    joins its smallest neighbour, such chains are followed to their ends, and
    the links between what was joined remain; their number falls at least by
    half. All joins go from links to one row for each node, so a node with very
    many links is split among tasks.
    """
    links = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    links = stage(links.where(F.col("low") < F.col("high")).distinct(), "links")
    found = None
    while not links.isEmpty():
        roots = _roots(links)
        found = roots if found is None else stage(_relabel(found, "root", roots).unionByName(roots), "roots")
        links = _relabel(_relabel(links, "low", roots), "high", roots)
        links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        links = stage(links.where(F.col("low") < F.col("high")).distinct(), "links")
    if found is None:
        return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return found


def smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest one it is joined to by links a-b."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root
