"""Quality scores learned from trusted good documents and unlabelled text.

Only positive labels are used: the rest of the sample is web text of unknown
quality.  The share of good documents in it (the class prior) is estimated
first; the classifier then minimises the non-negative unbiased risk, in which
the unlabelled loss minus the good documents' part of it stands for the loss on
bad ones and is kept from falling below zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.word_hashes import HashCache, mix

_SHAPES = ((re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(.)\1+"), r"\1"))


def word_shape(word: str) -> str:
    """How a word is written: letters become a or A and digits 0, each run once."""
    for pattern, to in _SHAPES:
        word = pattern.sub(to, word)
    return word


SHAPES = HashCache(of=word_shape)


@dataclass(frozen=True)
class PuOptions:
    """Training settings.  ``train_rows`` bounds the trusted rows and, separately, the
    unlabelled rows that are learned from (drawn by a hash of the id)."""

    bits: int = 10
    train_rows: int = 6_000
    steps: int = 700
    batch: int = 500
    rate: float = 0.05
    decay: float = 1e-4


def features(text: str | None, bits: int) -> np.ndarray:
    """A text's word shapes, pairs of shapes and repeated words, as square roots of their
    shares; a text without words has none."""
    words = (text or "").split()
    x = np.zeros((1 << bits) + 2, np.float32)
    x[-1] = 1.0
    if words:
        h = SHAPES.array(words)
        at = np.concatenate([mix(h, 1), mix(h[:-1], 2) + h[1:]])
        counts = np.bincount((mix(at, 3) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        x[:-2] = np.sqrt(counts / len(words))
        x[-2] = 1 - len(set(words)) / len(words)
    return x


def _sigmoid(s: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(s, -30, 30)))


def _descend(good: np.ndarray, mixed: np.ndarray, prior: float | None, opt: PuOptions) -> np.ndarray:
    """Weights by Adam.  With a prior: non-negative unbiased risk of the logistic loss.
    Without: good documents against the mixed ones, as if those were all bad."""
    rng = np.random.default_rng(0)
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    for t in range(1, opt.steps + 1):
        p, u = good[rng.integers(len(good), size=opt.batch)], mixed[rng.integers(len(mixed), size=opt.batch)]
        sp, su = p @ w, u @ w
        as_bad_p, as_bad_u = p.T @ _sigmoid(sp) / len(p), u.T @ _sigmoid(su) / len(u)
        as_good_p = p.T @ (_sigmoid(sp) - 1) / len(p)
        if prior is None:
            g = as_good_p + as_bad_u
        elif np.logaddexp(0, su).mean() - prior * np.logaddexp(0, sp).mean() >= 0:
            g = prior * as_good_p + as_bad_u - prior * as_bad_p
        else:  # the estimated loss on bad documents fell below zero: undo that
            g = prior * as_bad_p - as_bad_u
        g = g + opt.decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - opt.rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good documents among mixed ones, from scores that rank good ones higher:
    the smallest ratio of the two groups' shares above any threshold.  It stays within 0.05 and
    0.95, since at 0 or 1 one side of the risk would have no weight."""
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 45))
    ratios = [(mixed >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.95))


def fit(good: np.ndarray, mixed: np.ndarray, opt: PuOptions = PuOptions()) -> tuple[np.ndarray, float]:
    """Weights and the estimated prior.  Half of each sample ranks the other half for the
    estimate.  Without any trusted or unlabelled row the weights are zero."""
    if not len(good) or not len(mixed):
        return np.zeros((1 << opt.bits) + 2), 0.5
    first = _descend(good[::2], mixed[::2], None, opt)
    prior = estimate_prior(good[1::2] @ first, mixed[1::2] @ first) if len(good) > 1 and len(mixed) > 1 else 0.5
    return _descend(good, mixed, prior, opt), prior


def train(docs: DataFrame, trusted: DataFrame, usable: Column, opt: PuOptions = PuOptions()) -> pd.DataFrame:
    """Weights ``(feature, weight)`` from ``docs`` (``doc_id``, ``text``) that ``usable`` admits;
    ``trusted`` holds the ``doc_id`` of documents known to be good."""
    good = trusted.where(usable & F.col("doc_id").isNotNull()).select("doc_id")
    mixed = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id")

    def drawn(ids: DataFrame, seed: int) -> DataFrame:
        share = min(1.0, opt.train_rows / max(1, ids.count()))
        return ids.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "good": b.good, "x": [features(t, opt.bits) for t in b.text]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "good"], kind="stable")
        x = np.stack(rows.x.to_numpy())
        w, _ = fit(x[rows.good], x[~rows.good], opt)
        return pd.DataFrame({"feature": np.arange(w.size), "weight": w})

    # Both draws are bounded by train_rows, so they may be broadcast and learned in one task.
    sample = drawn(good, 1).withColumn("good", F.lit(True)).union(drawn(mixed, 2).withColumn("good", F.lit(False)))
    encoded = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(encode, "doc_id long, good boolean, x array<float>")
    return encoded.groupBy().applyInPandas(learn, "feature long, weight double").toPandas()


def scorer(weights: pd.DataFrame, bits: int = PuOptions.bits):
    """A column function that gives the chance (0 to 1) that a whole text is good.
    Null and empty texts get the same score."""
    w = np.zeros((1 << bits) + 2)
    w[weights.feature.to_numpy()] = weights.weight.to_numpy()

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(np.array([features(t, bits) @ w for t in texts], float)))

    return scored
