"""Phrase mining, sharding and whitening against brute force, on small made-up tables
that hold nulls, repeated rows, ties and empty and long texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import collocations, queries, sharding, whitening

DOC = "doc_id long, text string, lang string, shard string, row int, key string"


def texts(seed: int = 0, n: int = 400):
    """Invented texts from few words, so that phrases repeat, with breaks of every kind."""
    rng = random.Random(seed)
    words = ["Ba", "ne", "ti x", "ÜS", "or", "to", "New", "York"]
    join = lambda: rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! ", " ; "])
    out = ["".join(rng.choice(words) + join() for _ in range(rng.randint(1, 60))) for _ in range(n)]
    return out + ["New York City hall"] * 60 + [None, None, "", " .\t", "x", "long word " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, t, rng.choice(["a", "a", "b", None]), "s", i, "k") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [(None, "no id", "a", "s", 1, "k"), rows[3], rows[3]], DOC).repartition(5).cache()


def expected_phrases(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[r.lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[r.lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(100 * b >= 80 * a for q, b in candidates.items() if inside(q)):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(4, 30, 2000), (3, 2, 15)])
def test_phrases_equal_brute_force(docs, longest, least, top):
    got = collocations.collocations(docs, longest=longest, least=least, top=top).collect()
    want = expected_phrases(docs.collect(), longest, least, top)
    assert want and sorted(map(tuple, got)) == want


def test_phrase_occurrences_in_small_chunks_and_batches(spark, docs, monkeypatch):
    """Neighbours are found inside a document only, however documents are read."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = collocations.collocations(docs, least=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == expected_phrases(docs.collect(), 4, 5, 2000)


@pytest.mark.parametrize("shards, options", [(8, {}), (3, {"piece_bytes": 500}), (1, {}), (2000, {"ranges_per_shard": 1})])
def test_shards_hold_every_row_and_near_equal_bytes(docs, shards, options):
    placed = sharding.shard_by_size(docs, shards=shards, **options)
    assert placed.columns == ["doc_id", "text", "lang", "row", "key", "shard", "slot"]
    rows = placed.collect()
    order = lambda rows: sorted((repr(r.doc_id), r.text or "", r.lang or "") for r in rows)
    assert order(rows) == order(docs.collect())
    size = lambda r: len((r.text or "").encode()) + 1
    slots, held = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += size(r)
    assert set(slots) <= set(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(abs(held[i] - sum(held.values()) / shards) for i in range(shards)) <= max(map(size, rows))


def test_one_text_that_fills_the_table_is_split(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    counts = [r["count"] for r in sharding.shard_by_size(rows, shards=6).groupBy("shard").count().collect()]
    assert len(counts) == 6 and max(counts) - min(counts) <= 1


def vectors(seed: int = 0):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 10
    rows = [(i, [float(c) for c in v.astype(np.float32)], "l") for i, v in enumerate(base)]
    bad = [(900, None, "l"), (901, [], "l"), (902, [None] + [1.0] * 11, "l"), (903, [math.nan] * 12, "l"), (904, [math.inf] + [0.0] * 11, "l"), (905, [1.0, 2.0], "l")]
    return rows + rows[:2] + [(None, [0.5] * 12, "l"), (906, [0.0] * 12, "l")] + bad


def exact_numbers(rows, dims=12):
    ok = [r for r in rows if r[1] and len(r[1]) == dims and all(c is not None and math.isfinite(c) for c in r[1])]
    return ok, [[math.floor(1024 * c) + 100_000 for c in r[1]] for r in ok]


@pytest.mark.parametrize("far", [[], [(907, [1e4] * 6 + [-1e4] * 6, "l")]])
def test_whitening_equals_exact_arithmetic(spark, far):
    rows = vectors() + far
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(4)).collect()
    ok, x = exact_numbers(rows)
    n, sums = len(x), [sum(c) for c in zip(*x)]
    covariance = np.array([[(n * sum(a * b for a, b in zip(p, q)) - sum(p) * sum(q)) / n**2 for q in zip(*x)] for p in zip(*x)])
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-7
    away = {r[0]: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for r, v in zip(ok, x)}
    assert {r.vec_id: r.deviation for r in got} == {i: d if d < 2**63 else None for i, d in away.items()}
    place = {r[0]: (np.array(v) - np.array(sums) / n) for r, v in zip(ok, x)}
    for k in range(1, 9):
        part = [r for r in got if r.component == k]
        want = np.array([place[r.vec_id] @ axes[:, -k] for r in part]) / np.sqrt(values[-k])
        seen = np.array([r.whitened for r in part])
        assert min(abs(seen - want).max(), abs(seen + want).max()) < 1e-6
        assert part[0].explained == pytest.approx(values[-k] / np.trace(covariance), rel=1e-6)


def test_bit_planes_give_exact_products():
    x = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, size=(130, 3))
    want = x.astype(object).T @ x.astype(object)
    assert (whitening.scatter(x) == want).all()
    assert [sum(d << (32 * k) for k, d in enumerate(whitening._limbs(v))) for v in (*want[0], 0, -1, 2**32, -(2**32))] == [*want[0], 0, -1, 2**32, -(2**32)]


def test_vectors_without_spread_and_empty_tables(spark, docs):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert sharding.shard_by_size(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_registered_results_on_given_tables(spark, sf001):
    assert queries.whitened_vectors(spark, sf001).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    placed = queries.sharded_documents(spark, sf001).groupBy("shard").agg(F.sum("size").alias("size"), F.max("size").alias("largest")).collect()
    assert len(placed) == 8 and max(r.size for r in placed) - min(r.size for r in placed) <= 2 * max(r.largest for r in placed)
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert sorted(map(tuple, queries.document_phrases(spark, sf001).collect())) == expected_phrases(rows, 4, 30, 2000)
