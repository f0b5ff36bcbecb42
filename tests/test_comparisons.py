"""Fitted models and pathways against brute force and direct search on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.config import SAFETY_FLAGS
from cohortlens.operators.fitting import class_chances, gamma_prior, gamma_terms
from cohortlens.operators.pathways import frequent_orders
from cohortlens.plans import comparisons

T0 = datetime(2016, 10, 1)


def test_gamma_terms_equal_the_standard_library():
    x = np.array([1e-3, 0.3, 1.0, 2.5, 40.0, 1e5])
    log, first, second = gamma_terms(x)
    assert np.allclose(log, [math.lgamma(v) for v in x], rtol=1e-12, atol=1e-12)
    h = 1e-4 * x
    assert np.allclose(first, [(math.lgamma(v + d) - math.lgamma(v - d)) / (2 * d) for v, d in zip(x, h)], rtol=1e-5)
    assert np.allclose(second, [(a - b) / (2 * d) for a, b, d in zip(gamma_terms(x + h)[1], gamma_terms(x - h)[1], h)], rtol=1e-5)


def likelihood(a, b, rows):
    return sum(math.lgamma(n + a) - math.lgamma(a) + a * math.log(b) - (n + a) * math.log(b + e) for n, e in rows)


@pytest.mark.parametrize("seed", range(3))
def test_gamma_prior_has_the_highest_likelihood(spark, seed):
    rng = np.random.default_rng(seed)
    expected = rng.uniform(0.1, 60, size=40)
    seen = rng.poisson(expected * rng.gamma(2.0, 0.5, size=40))
    expected *= seen.sum() / expected.sum()
    rows = [(int(n), float(e)) for n, e in zip(seen, expected)]
    a, b = gamma_prior(spark.createDataFrame(rows, "n long, e double"), "n", "e")
    best = likelihood(a, b, rows)
    for da, db in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.01, 1.01), (0.99, 0.99), (0.5, 0.5), (2, 2)):
        assert likelihood(a * da, b * db, rows) < best


def test_no_prior_for_counts_that_scatter_by_chance_only(spark):
    assert gamma_prior(spark.createDataFrame([(5, 5.0), (7, 7.5), (3, 2.5)], "n long, e double"), "n", "e") is None
    assert gamma_prior(spark.createDataFrame([], "n long, e double"), "n", "e") is None


def test_class_chances_leave_no_slope(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(400), rng.normal(size=(400, 2)), rng.integers(0, 2, 400)])
    y = (x[:, 1] + rng.normal(size=400) > 0).astype(int) + (rng.random(400) < 0.2)
    rows = spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y)], "x array<double>, y int").repartition(3)
    p = class_chances(rows, "x", "y", 3, 0.005)(x)
    slope = (p - np.eye(3)[y]).T @ x / 400  # of the likelihood; the penalty's must cancel it
    assert np.abs(slope[:, 0]).max() < 1e-8
    logs = np.log(p)
    weights = np.linalg.lstsq(x, logs - logs.mean(axis=1, keepdims=True), rcond=None)[0].T
    assert np.abs(slope[:, 1:] + 0.01 * weights[:, 1:]).max() < 1e-7


def test_frequent_orders_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice("abcde"), T0 + timedelta(minutes=rng.randint(0, 12))) for k in range(60) for _ in range(rng.randint(0, 14))]
    events = spark.createDataFrame(rows + rows[:5] + [(1, "a", None)], "k int, item string, ts timestamp_ntz")
    want = Counter()
    for k in range(60):
        times = {i: sorted({t for q, j, t in rows if (q, j) == (k, i)}) for i in "abcde"}
        for size in range(2, 6):
            for path in permutations("abcde", size):
                end = datetime.min
                for item in path:
                    end = next((t for t in times[item] if t > end), None)
                    if end is None:
                        break
                want[path] += end is not None
    got = {tuple(r.path): r.n for r in frequent_orders(events, "k", "item", "ts", 4).collect()}
    assert got == {p: n for p, n in want.items() if n >= 4} and max(map(len, got)) > 3
    assert frequent_orders(events, "k", "item", "ts", 1000).count() == 0


def test_doses_followed_by_reactions_at_window_edges(spark):
    rng = random.Random(6)
    at = lambda m: T0 + timedelta(minutes=m)
    doses = [(rng.choice("ab"), rng.randint(0, 3000), i) for i in range(300)]
    marks = {r: [(rng.choice("abc"), rng.randint(0, 3000)) for _ in range(12)] for r in ("low", "vent")}
    frames = {r: (spark.createDataFrame([(k, at(m)) for k, m in rows], "encounter_id string, at timestamp_ntz"), "at") for r, rows in marks.items()}
    df = spark.createDataFrame([(k, at(m), i) for k, m, i in doses], "encounter_id string, med_ts timestamp_ntz, seq int")
    got = {r.seq: (r.low, r.vent) for r in comparisons.doses_followed(df, frames, timedelta(hours=2)).collect()}
    assert got == {i: tuple(any(k == q and m <= t <= m + 120 for q, t in marks[r]) for r in ("low", "vent")) for k, m, i in doses}


def test_model_is_fitted_in_tasks_of_few_encounters(spark, monkeypatch):
    """The encounters take few bytes, so that Spark alone would give them all to one task."""
    seen = []
    monkeypatch.setattr(comparisons, "FIT_PER_TASK", 10, raising=False)
    monkeypatch.setattr(comparisons, "class_chances", lambda rows, *a: seen.append(rows.rdd.getNumPartitions()) or class_chances(rows, *a))
    ids = spark.range(45).select(F.col("id").cast("string").alias("encounter_id"), "id")
    patients = ids.select("encounter_id", (50.0 + F.col("id") % 7).alias("age"), F.lit(70.0).alias("weight"), F.lit("F").alias("gender"), F.lit("x").alias("race"))
    dosing = ids.select("encounter_id", F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("med"))
    safety = ids.select("encounter_id", *[(F.col("id") % 5 == 0).alias(f) for f in SAFETY_FLAGS])
    got = comparisons.adjusted_safety_rates(patients, dosing, ids.select("encounter_id", F.lit("here").alias("facility")), safety).collect()
    assert seen == [5]
    assert {(r.med, r.encounters) for r in got} == {("a", 15), ("b", 30)} and len(got) == 2 * len(SAFETY_FLAGS)
