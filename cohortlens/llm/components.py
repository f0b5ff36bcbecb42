"""Connected components of a link table, by alternating star contractions.

Every step is a minimum per node and a join, so no node's neighbours are ever
gathered in one place and no link leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of ``links`` that is not itself a root:
    ``root`` is the smallest node id reachable.  Links are undirected; self-links
    and links with a null end are ignored, repeated links do no harm.

    Each pass hangs a node's larger neighbours, then its smaller ones, under its
    smallest neighbour, which needs a number of passes that grows with the
    logarithm of the longest chain.  It ends when a pass changes nothing.
    """
    edges = stage(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        edges = stage(_small_star(_large_star(edges)), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.expr("coalesce(bit_xor(xxhash64(hi, lo)), 0)")).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    low = both.groupBy("hi").agg(F.min("lo").alias("low")).select(F.col("hi").alias("u"), F.least("hi", "low").alias("low"))
    up = edges.select(F.col("lo").alias("u"), "hi")
    return up.join(low, "u").select("hi", F.col("low").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(low, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.union(low.select("hi", F.col("low").alias("lo"))).distinct()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes under the links ``a``-``b``."""
    root = np.arange(n)
    while a.size:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    return root
