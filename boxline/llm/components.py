"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.util import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a BIGINT, b BIGINT)`` with its component.

    Returns ``(node, component)``, one row per node that has an edge to
    another node; ``component`` is the smallest node reachable.  Self loops,
    repeated edges and rows with a null end change nothing.

    Each pass re-hangs every node's larger neighbours, then its smaller ones,
    on the smallest neighbour known (alternating large-star and small-star),
    until all components are stars.  Passes grow with the logarithm of the
    longest path; each is written to the shared checkpoint folder, so neither
    the plan nor the work of a lost executor grows with the passes.  No
    node's neighbours are ever gathered in one row: minima are aggregated
    partially and joined back.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links, "components")
    state = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("root"))
        large = both.join(root, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a <> b")
        links = cut_lineage(small.unionByName(low.select("a", F.col("root").alias("b"))).distinct(), "components")
        after = _signature(links)
        if after == state:
            break
        state = after
    roots = links.select("b", "b").distinct()
    return links.union(roots).toDF("node", "component")


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of edges; used to tell that a pass changed nothing."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect what the links ``a[i] - b[i]`` connect.

    At most one link per node is returned, so a task that finds a dense group
    hands on its nodes rather than its pairs.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
