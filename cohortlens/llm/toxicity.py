"""Toxicity scores: logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and skip-grams (two words with one
between).  Each coordinate has its own learning rate, and the L1 term keeps most
weights at zero, so the trained model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.word_hashes import WORDS, mix, words


@dataclass(frozen=True)
class Ftrl:
    """Training settings.  ``train_rows`` bounds the labelled rows that are learned
    from (drawn by a hash of the id); scoring always covers every row."""

    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 1.0
    epochs: int = 3
    train_rows: int = 12_000


def features(text: str | None, bits: int) -> np.ndarray:
    """Feature numbers of a text, repeats included."""
    h = WORDS.array(words(text))
    grams = [h, mix(h[:-1], 1) + h[1:], mix(h[:-2], 2) + h[2:]]
    return (mix(np.concatenate(grams), 3) >> np.uint64(64 - bits)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, opt: Ftrl) -> tuple[np.ndarray, float]:
    """Weights over all ``2**bits`` features and the bias, from rows of distinct features."""
    z, n = np.zeros((1 << opt.bits) + 1), np.zeros((1 << opt.bits) + 1)
    bias = 1 << opt.bits

    def weights(z: np.ndarray, n: np.ndarray, l1) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((opt.beta + np.sqrt(n)) / opt.alpha + opt.l2))

    for _ in range(opt.epochs):
        for at, y in zip(rows, labels):
            at = np.append(at, bias)
            l1 = np.full(at.size, opt.l1)
            l1[-1] = 0.0
            w = weights(z[at], n[at], l1)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / opt.alpha * w
            n[at] += g * g
    return weights(z[:-1], n[:-1], opt.l1), float(weights(z[-1:], n[-1:], 0.0)[0])


def train(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, opt: Ftrl = Ftrl()) -> pd.DataFrame:
    """The non-zero weights as ``(feature, weight)``; feature -1 is the bias.

    Learns from at most about ``opt.train_rows`` rows of ``labels`` (``doc_id`` and
    ``label_col``, neither null) that ``usable`` admits.  Without usable rows only
    a bias of zero comes back, and every text scores one half.
    """
    known = labels.where(usable & F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label_col).cast("double").alias("y"))
    share = min(1.0, opt.train_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "y": b.y, "at": [np.unique(features(t, opt.bits)) for t in b.text]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(mix(rows.doc_id.to_numpy().view(np.uint64), 4), kind="stable")]
        w, bias = fit(list(rows["at"]), rows.y.to_numpy(), opt)
        at = np.flatnonzero(w)
        return pd.DataFrame({"feature": np.r_[-1, at], "weight": np.r_[bias, w[at]]})

    # The drawn rows are bounded by train_rows, so they may be broadcast and learned in one task.
    encoded = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInPandas(encode, "doc_id long, y double, at array<long>")
    return encoded.groupBy().applyInPandas(learn, "feature long, weight double").toPandas()


def scorer(weights: pd.DataFrame, bits: int = Ftrl.bits):
    """A column function that gives the score (0 to 1, higher is more toxic) of a whole
    text.  A null or empty text gets the bias alone."""
    known = weights[weights.feature >= 0]
    at_known, w_known = known.feature.to_numpy(), known.weight.to_numpy()
    bias = float(weights.weight[weights.feature < 0].sum())

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        w = np.zeros(1 << bits)
        w[at_known] = w_known
        sums = np.empty(len(texts))
        for i, text in enumerate(texts):
            at = features(text, bits)
            sums[i] = w[np.unique(at[w[at] != 0])].sum()
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return scored
