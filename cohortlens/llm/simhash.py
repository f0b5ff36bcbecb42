"""Near-duplicate documents by SimHash, joined through vantage-point trees.

A tree over a sample of fingerprints deals all fingerprints to shards by their
Hamming distance to vantage points.  A fingerprint whose distance lies within
the search radius of a boundary goes to both sides, so by the triangle
inequality every close pair meets whole in at least one shard.  Each shard is
split further in the same way until its parts are small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components, local_roots
from cohortlens.llm.staging import stage

SEED = 42

#: Parts of a shard up to this size are compared outright.
LEAF = 256

#: Sampled fingerprints that stand for a full shard.
SAMPLE = 64

#: Shingles hashed at once, which bounds the memory that a long text takes.
CHUNK = 1 << 17


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's overlapping ``words``-word shingles.

    A-Z are lower-cased and words are split at ASCII white space.  Each shingle,
    repeats included, votes with its XXH64; a bit is set if over half of them
    set it.  A shorter text is one shingle; a text without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    total = max(1, len(tokens) - words + 1)
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, CHUNK):
        stop = min(total, start + CHUNK)
        shingles = zip(*(tokens[start + k: stop + k] for k in range(words))) if len(tokens) >= words else [tokens]
        hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                       max_bits: int = 2, shard_rows: int = 8192) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable through fingerprints that differ
    in at most ``max_bits`` bits.

    Whole texts are read; null counts as empty, and empty texts have fingerprint
    zero, which links like any other.  Rows with a null id come back with a
    fingerprint and their component, but never name one unless all members lack
    an id.  Repeated rows share a component.  Other columns are not read.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    rows = stage(docs.select(F.col(id_col).cast("long").alias("id"), prints(F.col(text_col)).alias("print")), "prints")
    classes = stage(rows.groupBy("print").agg(F.min("id").alias("rep")), "print-classes")
    links = stage(close_prints(classes.select("print"), max_bits, shard_rows), "print-links")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "print")
    grouped = classes.join(roots, "print", "left").select("print", "rep", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = stage(grouped.join(smallest, "root").select("print", "component_id"), "print-components")
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each SimHash component, the smallest id, and all rows
    that have no id.  All columns stay."""
    found = simhash_components(docs, id_col, text_col, **options)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")


def close_prints(prints: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints ``print`` exactly as all pairs
    at ``max_bits`` bits or fewer would: each shard returns a spanning forest."""
    total = prints.count()
    size = max(shard_rows, int(total**0.5))
    wanted = SAMPLE * -(-total // size)
    share = F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / max(1, total)))
    sample = np.array([r[0] for r in prints.where(share).collect()], np.int64).view(np.uint64)
    tree = Tree.fit(np.sort(sample), SAMPLE, max_bits)
    # A dense cluster cannot be split by distance.  Its shard is dealt as pairs of groups instead.
    groups = np.maximum(1, np.round(tree.shares * total / (2 * size))).astype(np.int64)
    most = int(groups.max())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).to_numpy()
            at, shard = tree.shards(x.view(np.uint64))
            parts = groups[shard]
            other = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)  # 0, 1 .. parts - 1 for each
            at, shard, parts = (np.repeat(v, parts) for v in (at, shard, parts))
            own = (x.view(np.uint64)[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts
            shard = (shard * most + np.minimum(own, other)) * most + np.maximum(own, other)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(x[at])], names=["shard", "print"])

    def join(shard: pd.DataFrame) -> pd.DataFrame:
        x = np.sort(shard["print"].to_numpy().view(np.uint64))
        a, b = close_pairs(x, max_bits)
        root = local_roots(x.size, a, b)
        linked = np.flatnonzero(root != np.arange(x.size))
        return pd.DataFrame({"a": x[linked].view(np.int64), "b": x[root[linked]].view(np.int64)})

    return prints.mapInArrow(deal, "shard long, print long").groupBy("shard").applyInPandas(join, "a long, b long")


def _distance(x: np.ndarray, y) -> np.ndarray:
    return np.bitwise_count(x ^ y)


def _boundary(distances: np.ndarray, radius: int) -> int | None:
    """The distance at which to split: few fingerprints near it for an even split.
    None if most would go to both sides, or nearly all to one, so that splitting
    gains nothing."""
    counts = np.bincount(distances, minlength=65) / distances.size
    inner = np.cumsum(counts)
    both = inner - np.r_[np.zeros(radius), inner[:-radius]] if radius else np.zeros(65)
    share = np.clip(inner, 1e-9, 1 - 1e-9)
    gain = -(share * np.log(share) + (1 - share) * np.log(1 - share))
    cost = np.where((inner - both >= 0.1) & (inner <= 0.9) & (both < 0.5), np.log1p(both) / gain, np.inf)
    best = int(np.argmin(cost))
    return best if np.isfinite(cost[best]) else None


@dataclass
class Tree:
    """Vantage points by node.  A node has the children ``near`` (distance at most its
    boundary) and ``near + 1`` (the rest), or is a shard if ``near`` is -1."""

    points: np.ndarray
    bounds: np.ndarray
    near: np.ndarray
    radius: int
    shares: np.ndarray  # of the sample, by node; 0 but for shards too dense to split by distance

    @classmethod
    def fit(cls, sample: np.ndarray, most: int, radius: int) -> Tree:
        """Split wherever more than ``most`` sampled fingerprints fall, counting those
        that go to both sides, so that crowded regions get deeper branches."""
        nodes, parts = [], [sample]
        while len(nodes) < len(parts):
            part, parts[len(nodes)] = parts[len(nodes)], sample[:0]
            if part.size <= most:
                nodes.append((0, 0, -1, 0.0))
                continue
            point = part[part.size // 2]
            distances = _distance(part, point)
            bound = _boundary(distances, radius)
            if bound is None:
                nodes.append((0, 0, -1, part.size / sample.size))
                continue
            nodes.append((point, bound, len(parts), 0.0))
            parts += [part[distances <= bound], part[distances.astype(int) > bound - radius]]
        points, bounds, near, shares = zip(*nodes)
        return cls(np.array(points, np.uint64), np.array(bounds), np.array(near), radius, np.array(shares))

    def shards(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``x`` and the shard that each goes to, one or more per position."""
        at, node, done = np.arange(x.size), np.zeros(x.size, np.int64), []
        while at.size:
            leaf = self.near[node] < 0
            done.append((at[leaf], node[leaf]))
            at, node = at[~leaf], node[~leaf]
            distance = _distance(x[at], self.points[node]).astype(np.int64)
            near, far = distance <= self.bounds[node], distance > self.bounds[node] - self.radius
            at, node = np.r_[at[near], at[far]], np.r_[self.near[node[near]], self.near[node[far]] + 1]
        return tuple(np.concatenate(d) for d in zip(*done)) if done else (at, node)


def close_pairs(x: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct fingerprints within ``radius`` bits, found by
    splitting at vantage points; a pair may come twice."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    parts = [np.arange(x.size)]
    while parts:
        part = parts.pop()
        if part.size > LEAF:
            distances = _distance(x[part], x[part[part.size // 2]])
            bound = _boundary(distances, radius)
            if bound is not None:
                parts += [part[distances <= bound], part[distances.astype(int) > bound - radius]]
                continue
        for start in range(0, part.size, LEAF):
            rows = part[start: start + LEAF]
            i, j = np.nonzero(_distance(x[rows][:, None], x[part[start:]][None, :]) <= radius)
            keep = i < j
            found.append((rows[i[keep]], part[start:][j[keep]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
