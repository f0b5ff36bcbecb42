"""Models fitted by repeated aggregation.

Each round, tasks sum a model's value, slope and curvature over their rows, and one
step is taken from the totals.  What reaches the driver depends on the number of the
model's parameters only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Terms = tuple[float, np.ndarray, np.ndarray]


def summed(rows: DataFrame, terms: Callable[[pa.RecordBatch], Terms], size: int) -> Terms:
    """Totals over all rows of a model's value, its ``size`` slopes and their curvature;
    ``terms`` gives them for a batch of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            value, slope, curvature = terms(batch)
            total += np.concatenate([[value], slope, curvature.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "total"])

    found = np.zeros(1 + size + size * size)
    for r in rows.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        found[r.at] = r.total
    return float(found[0]), found[1:1 + size], found[1 + size:].reshape(size, size)


def lowest(evaluate: Callable[[np.ndarray], Terms], start: np.ndarray, tolerance: float = 1e-9, rounds: int = 50) -> np.ndarray:
    """Parameters with the lowest value, by Newton steps that are halved until they help.

    Directions in which the value does not change are left alone.
    """
    here, (value, slope, curvature) = start, evaluate(start)
    for _ in range(rounds):
        bends, axes = np.linalg.eigh(curvature)
        bends = np.abs(bends)
        used = bends > max(bends.max(), 1e-300) * 1e-12
        step = -(axes[:, used] / bends[used]) @ (axes[:, used].T @ slope)
        step /= max(1.0, np.abs(step).max() / 4)
        while np.abs(step).max() > tolerance:
            tried = evaluate(here + step)
            if tried[0] <= value + 1e-12 * abs(value):
                break
            step /= 2
        else:
            return here + step
        here, (value, slope, curvature) = here + step, tried
    return here


def gamma_terms(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithm of the gamma function and its first two derivatives, for ``x > 0``."""
    shift = [x + k for k in range(10)]
    y = x + 10
    log = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    first = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    second = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
    return log - sum(np.log(s) for s in shift), first - sum(1 / s for s in shift), second + sum(1 / s**2 for s in shift)


def gamma_prior(counts: DataFrame, seen: str, expected: str) -> tuple[float, float] | None:
    """Shape and rate of the gamma distribution of ratios that best explains counts which are
    Poisson with mean ``expected`` times such a ratio.  None if the counts do not
    scatter more than by chance alone, so that no finite distribution is best."""
    rows = counts.select(F.col(seen).cast("double"), F.col(expected).cast("double")).where(F.col(expected) > 0)
    scatter = rows.agg(F.sum(F.pow(F.col(seen) - F.col(expected), 2) - F.col(seen)), F.sum(F.pow(F.col(expected), 2))).first()
    if scatter[0] is None or scatter[0] <= 0:
        return None

    def evaluate(logs: np.ndarray) -> Terms:
        a, b = np.exp(logs)

        def terms(batch: pa.RecordBatch) -> Terms:
            n, e = (batch.column(i).to_numpy() for i in (0, 1))
            top, own = gamma_terms(n + a), gamma_terms(np.full_like(n, a))
            value = top[0] - own[0] + a * np.log(b) - (n + a) * np.log(b + e)
            by_a, by_b = a * (top[1] - own[1] + np.log(b) - np.log(b + e)), b * (a / b - (n + a) / (b + e))
            aa, bb = a * a * (top[2] - own[2]) + by_a, b * b * ((n + a) / (b + e) ** 2 - a / b**2) + by_b
            ab = a * b * (1 / b - 1 / (b + e))
            return -value.sum(), -np.array([by_a.sum(), by_b.sum()]), -np.array([[aa.sum(), ab.sum()], [ab.sum(), bb.sum()]])
        return summed(rows, terms, 2)

    shape = np.log(scatter[1] / scatter[0])  # the ratios' variance by moments is its inverse
    a, b = np.exp(lowest(evaluate, np.array([shape, shape])))
    return float(a), float(b)


def class_chances(rows: DataFrame, features: str, label: str, classes: int, penalty: float) -> Callable[[np.ndarray], np.ndarray]:
    """A multinomial logistic model as a function from features to the classes' chances.

    It minimises the mean negative log-likelihood plus ``penalty`` times the sum of
    squared coefficients.  ``features`` is an array of doubles whose first entry is 1, for
    the intercepts, which are not penalised; ``label`` numbers the classes from 0.
    """
    data = rows.select(features, F.col(label).cast("int"))
    first = data.first()
    width, n = len(first[0]), rows.count()
    weight = np.full((classes, width), 2 * penalty)
    weight[:, 0] = 0

    def chances(flat: np.ndarray, x: np.ndarray) -> np.ndarray:
        score = x @ flat.reshape(classes, width).T
        p = np.exp(score - score.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def evaluate(flat: np.ndarray) -> Terms:
        def terms(batch: pa.RecordBatch) -> Terms:
            x, y = batch.column(0).flatten().to_numpy().reshape(-1, width), batch.column(1).to_numpy()
            p = chances(flat, x)
            off = p - np.eye(classes)[y]
            each = (p[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            curvature = -(each.T @ each).reshape(classes, width, classes, width)
            for k in range(classes):
                curvature[k, :, k] += (x * p[:, [k]]).T @ x
            return -np.log(p[np.arange(len(y)), y]).sum(), (off.T @ x).ravel(), curvature.reshape(flat.size, flat.size)
        value, slope, curvature = summed(data, terms, flat.size)
        pull = weight.ravel()
        return value / n + (pull * flat * flat).sum() / 2, slope / n + pull * flat, curvature / n + np.diag(pull)

    fitted = lowest(evaluate, np.zeros(classes * width))
    return lambda x: chances(fitted, x)
