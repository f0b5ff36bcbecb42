"""Whitening of embeddings with an exact covariance from bit planes.

Components become whole numbers.  Each dimension's numbers are shifted to start at
zero and cut into bit planes, which are packed across rows into 64-bit words.  The
sum of products of two dimensions is then the number of bits that two planes share,
weighted by the planes' powers of two, over all pairs of planes.  These sums stay
whole numbers, so they do not depend on how rows are dealt to tasks, and centring
them loses no digit.  Only one dimension-by-dimension matrix per task leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage

#: Whole numbers saturate here, far beyond the components of any embedding.
LARGEST = float(1 << 62)
LIMB = 32


def whole_numbers(vectors: pa.Array, scale: int, offset: int) -> np.ndarray:
    """``floor(scale * c) + offset`` of each component, one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64) + offset


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    words = -(-len(y) // 64)
    planes = []
    for bit in range(int(y.max()).bit_length()):
        packed = np.zeros((y.shape[1], words * 8), np.uint8)
        bits = np.packbits(((y >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8).T, axis=1)
        packed[:, :bits.shape[1]] = bits
        planes.append(packed.view(np.uint64))
    total = np.zeros((y.shape[1],) * 2, object)
    for a, first in enumerate(planes):
        for b, second in enumerate(planes[a:], a):
            shared = np.bitwise_count(first[:, None] & second[None]).sum(axis=2, dtype=np.int64)
            total += (shared if a == b else shared + shared.T).astype(object) << (a + b)
    # Undo the shift: x = y + low.
    low, sums = low.astype(object), y.astype(object).sum(axis=0)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(y) * np.outer(low, low)


def _limbs(value: int) -> Iterator[int]:
    """A number as 32-bit digits, lowest first; the highest one carries the sign."""
    while not -(1 << LIMB) <= value < 1 << LIMB:
        yield value & ((1 << LIMB) - 1)
        value >>= LIMB
    yield value


def _scatters(scale: int, offset: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = whole_numbers(batch.column(0), scale, offset)
            if len(x) == 0:
                continue
            x = np.column_stack([np.ones(len(x), np.int64), x])  # the column of ones gives the count and the sums
            rows = 64 * max(1, min(64, (1 << 22) // x.shape[1] ** 2))  # keeps the words compared at once small
            for i in range(0, len(x), rows):
                part = scatter(x[i:i + rows])
                total = part if total is None else total + part
        if total is not None:
            found = [(i, j, k, digit) for i in range(len(total)) for j in range(i, len(total)) for k, digit in enumerate(_limbs(total[i, j]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.int64()))], ["i", "j", "limb", "digit"])
    return run


def _whitener(scale: int, offset: int, n: int, sums: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column("vector"), scale, offset)
            reach = max((abs(n * int(v) - int(s)) for end in (x.min(axis=0), x.max(axis=0)) for v, s in zip(end, sums)), default=0) if len(x) else 0
            exact = np.int64 if len(sums) * reach * reach < 1 << 63 and n * int(np.abs(x).max(initial=0)) < 1 << 63 else object
            centred = x.astype(exact) * n - sums.astype(exact)
            away = [v if v < 1 << 63 else None for v in (centred * centred).sum(axis=1).tolist()]
            white = (centred / n).astype(np.float64) @ axes
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(away, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], ["id", "deviation", "white"])
    return run


def usable(vector: Column | str) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024,
           offset: int = 100_000) -> DataFrame:
    """Every vector on the leading principal components, each scaled to variance 1.

    A component ``c`` counts as ``floor(scale * c) + offset``.  One row per vector and
    component, numbered from 1 by falling variance: the id, ``component``, ``n`` (number
    of vectors), ``deviation`` (exact sum of squares of ``n * x`` less the column sums;
    null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the result's measured covariance is from the
    identity, at most).

    Vectors that are null, empty or hold a null or non-finite component are left out;
    so are those of another length than most have (of tied lengths the longest
    counts).  Directions without variance are no components: a single vector, or
    copies of one, give no rows.  Ids may be null or repeat.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable("vector"))
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, white array<double>"
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    axes, n, share = np.zeros((0, 0)), 0, []
    if usual:
        rows = rows.where(F.size("vector") == usual.dims)
        digits = rows.select("vector").mapInArrow(_scatters(scale, offset), "i int, j int, limb int, digit long").groupBy("i", "j", "limb").agg(F.sum("digit").alias("digit"))
        exact = np.zeros((usual.dims + 1,) * 2, object)
        for r in digits.collect():  # the matrix: its size depends on the dimensions only
            exact[r.i, r.j] += r.digit << (LIMB * r.limb)
        n, sums = exact[0, 0], exact[0, 1:]
        products = np.triu(exact[1:, 1:]) + np.triu(exact[1:, 1:], 1).T
        covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
        values, directions = np.linalg.eigh(covariance)
        order = [i for i in np.argsort(-values)[:components] if values[i] > values[-1] * 1e-12]
        axes, share = directions[:, order] / np.sqrt(values[order]), (values[order] / np.trace(covariance)).tolist()
    if not share:
        white = spark.createDataFrame([], schema)
    else:
        white = stage(rows.mapInArrow(_whitener(scale, offset, n, sums, axes), schema), "whitened")
    pairs = [(i, j) for i in range(len(share)) for j in range(i, len(share))]
    measured = white.agg(F.lit(0.0), *[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs)), default=0.0)
    each = white.select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return each.select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.array(*[F.lit(s) for s in share]).cast("array<double>"), "at").alias("explained"), F.lit(float(error)).alias("identity_error"))
