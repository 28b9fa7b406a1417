"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.sources.workspace import persist_and_read

EDGES = "src long, dst long"


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each node's component, for nodes ``0..n-1`` and edges ``a-b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        keep = root[a] != root[b]
        a, b = a[keep], b[keep]
    return root


def forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edges that join the same nodes as the given ones: each node with its smallest peer."""
    nodes, at = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = local_roots(at[: len(src)], at[len(src) :], len(nodes))
    keep = root != np.arange(len(nodes))
    return nodes[keep], nodes[root[keep]]


def _contract(batches):
    """Replace the edges of a batch by a forest, so that repeated and chained links shrink early."""
    for batch in batches:
        src, dst = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``component``.

    ``component`` is the smallest node reachable.  Edges (``src``, ``dst``,
    both long and not null) may repeat, point either way or join a node to
    itself; an empty table gives an empty result.  Each round first points
    every neighbour of a node to the smallest one, then does the same among a
    node's smaller neighbours.  Chains halve from round to round, and a node
    with very many edges needs only a partial minimum from each task.
    """
    stars = persist_and_read(edges.select("src", "dst").mapInArrow(_contract, EDGES).where("src <> dst"), "components")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.union(stars.select("dst", "src"))
        low = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low"))
        large = both.where("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = large.where("src <> dst").distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
        stars = persist_and_read(small.where("src <> dst").distinct(), "components")
    roots = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
