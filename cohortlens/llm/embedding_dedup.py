"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length are sorted by their grid cells on the leading principal
dimensions, with cells as wide as the largest distance that still links.  The
sequence is joined with itself interval by interval: two intervals whose
bounding boxes are farther apart than that distance are skipped, others are
halved until they are small enough to compare outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, local_roots
from cohortlens.llm.staging import stage

#: Leading principal dimensions that order the vectors and bound their distance.
DIMENSIONS = 4

#: Intervals up to this size are compared outright.
LEAF = 512

#: Rows that are dealt to block pairs in one go, at most (or those of one input batch).
DEALT = 16_384

#: Vectors that the principal dimensions are estimated from, at most.  Links do not
#: depend on them, only how much can be skipped.
SAMPLE = 10_000


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9,
                         block_rows: int = 8192) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other rows with cosine
    ``min_cosine`` or more), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether that is the row's own id).

    Null, empty and zero vectors, and those with a null or non-finite component,
    link with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once and counted as often as they occur.  Rows with a null id link and
    count like others and are kept, but never name a component unless all members
    lack an id.  Other columns are not read.  Rows find their class by a 128-bit hash
    of the vector, so that vectors themselves are shuffled only once.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.expr("size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x != 0)")
    distinct = rows.where(usable).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    classes = stage(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    found = classes.sparkSession.createDataFrame([], "node long, links long, root long")
    for size, _ in classes.groupBy(F.size("v")).count().collect():  # vector lengths: one, as a rule
        found = found.union(_links(classes.where(F.size("v") == size), min_cosine, block_rows))
    found = stage(found, "vector-links")
    roots = connected_components(found, "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    key = [F.xxhash64("v", F.lit(seed)).alias(f"key{seed}") for seed in (2, 3)]
    grouped = classes.select("node", "rep", "n", *key).join(counts, "node", "left").join(roots, "node", "left").select(
        "key2", "key3", "rep", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = stage(grouped.join(smallest, "root").select("key2", "key3", "n_links", "component_id"), "vector-components")
    component = F.coalesce("component_id", "id")
    return rows.select("id", *key).join(named, ["key2", "key3"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(classes: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """``(node, links, root)`` from every pair of blocks that may hold links: how many rows
    the class links to there, and a member that it hangs together with."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-9
    total = classes.count()
    drawn = F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(1, total)))
    sample = [r[0] for r in classes.where(drawn).select("v").collect()] or [classes.first()[0]]
    x = _unit(sample)
    axes = np.linalg.svd(x.T @ x)[0][:, :DIMENSIONS]

    def cells(x: np.ndarray) -> np.ndarray:
        return np.floor(x @ axes / reach).astype(np.int64)

    @F.pandas_udf("array<long>")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(cells(_unit(vectors)))) if len(vectors) else pd.Series([], dtype=object)

    # The cube of side 2 has few cells, however many vectors there are.
    placed = stage(classes.select("node", "n", "v", cell("v").alias("cell"), F.xxhash64("v", F.lit(1)).alias("share")), "vector-cells")
    blocks = Blocks(sorted((tuple(c), n) for c, n in placed.groupBy("cell").count().collect()), max(block_rows, int(total**0.5)), reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([blocks.block(tuple(c), share) for c, share in zip(batch.column("cell").to_pylist(), batch.column("share").to_pylist())], np.int64)
            for block in np.unique(own):
                rows, others = np.flatnonzero(own == block), blocks.near(block)
                step = max(1, DEALT // rows.size)
                for others in (others[i: i + step] for i in range(0, others.size, step)):
                    other, at = np.repeat(others, rows.size), pa.array(np.tile(rows, others.size))
                    pair = np.minimum(block, other) * blocks.count + np.maximum(block, other)
                    side = np.where(other == block, 2, other < block)  # side 2: joined with itself
                    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(side), *(batch.column(c).take(at) for c in ("node", "n", "v"))],
                                                     names=["pair", "side", "node", "n", "v"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        x = _unit(rows.v)
        order = np.lexsort((*cells(x).T[::-1], rows.side))
        x, nodes, n = x[order], rows.node.to_numpy()[order], rows.n.to_numpy()[order]
        second = None if (rows.side == 2).all() else int((rows.side == 0).sum())
        links, root = join_intervals(x, x @ axes, n, second, min_cosine, reach)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    dealt = placed.mapInArrow(deal, "pair long, side long, node long, n long, v array<double>")
    return dealt.groupBy("pair").applyInPandas(join, "node long, links long, root long")


class Blocks:
    """The sorted vectors cut into blocks of about ``size``.

    ``cells`` lists the grid cells in order with their numbers of vectors.  Small
    neighbours share a block; a crowded cell is dealt to several.  Only runs of cells
    are compared with one another, of which a grid has few however many vectors (and
    so blocks) there are; the block pairs follow from them where rows are dealt.
    """

    def __init__(self, cells: list[tuple[tuple[int, ...], int]], size: int, reach: float):
        self.run_of: dict[tuple[int, ...], int] = {}
        low, high, parts, filled = [], [], [], size
        for cell, n in cells:
            if filled + n > size:
                low.append(cell)
                high.append(cell)
                parts.append(-(-n // size))
                filled = 0
            filled += n
            low[-1], high[-1] = np.minimum(low[-1], cell), np.maximum(high[-1], cell)
            self.run_of[cell] = len(parts) - 1
        self.low, self.high, self.reach = np.array(low), np.array(high), reach
        self.parts = np.array(parts)
        self.first = np.cumsum(self.parts) - self.parts
        self.count = int(self.parts.sum())

    def block(self, cell: tuple[int, ...], share: int) -> int:
        """The block of a vector in ``cell``, dealt by the hash ``share``."""
        run = self.run_of[cell]
        return int(self.first[run] + share % self.parts[run])

    def near(self, block: int) -> np.ndarray:
        """Blocks, its own included, that may hold vectors within reach of those in ``block``."""
        run = np.searchsorted(self.first, block, "right") - 1
        gap = np.maximum(0, np.maximum(self.low[run] - self.high, self.low - self.high[run]) - 1) * self.reach
        runs = np.flatnonzero(np.sqrt((gap**2).sum(1)) <= self.reach)
        return np.concatenate([np.arange(self.first[r], self.first[r] + self.parts[r]) for r in runs])


def join_intervals(x: np.ndarray, led: np.ndarray, n: np.ndarray, second: int | None, min_cosine: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Join unit vectors ``x``, sorted in grid order within the interval before ``second`` and
    the one from there; either may be empty.  Without ``second`` all of ``x`` is joined with itself.

    Returns how many rows each vector links to (a vector counts ``n`` times) and the
    first vector it hangs together with.  ``led`` holds the leading dimensions.
    """
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    small = x.astype(np.float32)
    todo = [(0, second, second, len(x))] if second is not None else [(0, len(x), 0, len(x))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d:
            continue
        gap = np.maximum(0, np.maximum(led[a:b].min(0) - led[c:d].max(0), led[c:d].min(0) - led[a:b].max(0)))
        if np.sqrt((gap**2).sum()) > reach:
            continue
        if max(b - a, d - c) > LEAF:
            first = [(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF else [(a, b)]
            last = [(c, (c + d) // 2), ((c + d) // 2, d)] if d - c > LEAF else [(c, d)]
            todo += [(*p, *q) for p in first for q in last if (a, b) != (c, d) or p <= q]
            continue
        near = (small[a:b] @ small[c:d].T >= min_cosine - 1e-5).any(1)  # single precision only rules rows out
        at = a + np.flatnonzero(near)
        if not at.size:
            continue
        hit = x[at] @ x[c:d].T >= min_cosine
        if (a, b) == (c, d):
            hit[np.arange(at.size), at - a] = False
            links[at] += hit @ n[c:d]
        else:
            links[at] += hit @ n[c:d]
            links[c:d] += n[at] @ hit
        i, j = np.nonzero(hit)
        i, j = root[at[i]], root[c + j]
        new = i != j
        if new.any():
            root = local_roots(len(x), i[new], j[new])[root]
    return links, root
