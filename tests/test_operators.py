"""Operators against brute-force versions and small hand-made cases."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import clean_number, order_key, recode_chain
from cohortlens.config import INDICATION_CODES
from cohortlens.operators.aggregates import describe_numeric, frequency_table, histogram, key_batches
from cohortlens.operators.episodes import infusion_runs, pair_episodes, summarize_runs
from cohortlens.operators.joins import during_any, events_during, events_in_window, lowest_around, pick_row
from cohortlens.operators.windows import rolling_change, top_n_with_ties

T0 = datetime(2016, 10, 1)


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r.n, r.missing) == (4, 1)
    assert r.mean == pytest.approx(4.25)
    assert r.sd == pytest.approx(4.031129, rel=1e-6)
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.5)


def test_describe_numeric_empty_gives_a_row(spark):
    df = spark.createDataFrame([], "x double")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r.n, r.mean, r.q1, r.missing) == (0, None, None, 0)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(50.0,), (100.0,), (150.0,), (151.0,), (400.0,), (None,)], "x double")
    rows = sorted((r.bin_center, r.n) for r in histogram(df, "x", 100).collect())
    assert rows == [(100.0, 3), (200.0, 1), (300.0, 0), (400.0, 1)]


def test_histogram_equals_brute_force(spark):
    rng = random.Random(7)
    vals = [round(rng.uniform(-500, 2000), 1) for _ in range(300)] + [-450.0, -450.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    w = 37.5
    origin = w / 2 + math.floor((min(vals) - w / 2) / w) * w
    bins = [max(math.ceil((v - origin) / w) - 1, 0) for v in vals]
    want = {origin + b * w + w / 2: bins.count(b) for b in range(max(bins) + 1)}
    got = {r.bin_center: r.n for r in histogram(df, "x", w).collect()}
    assert got == pytest.approx(want) and sum(got.values()) == len(vals)


def test_top_n_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame([("a", 9.0), ("a", 8.0), ("a", 8.0), ("a", None)], "g string, v double")
    assert sorted(r.v for r in top_n_with_ties(df, ["g"], "v", 2).collect()) == [8.0, 8.0, 9.0]
    assert top_n_with_ties(df, ["g"], "v", 5).count() == 3


def test_recode_chain_is_a_fold(spark):
    df = spark.createDataFrame([("1,3",), ("7",), (None,)], "c string")
    out = [r[0] for r in df.select(recode_chain("c", INDICATION_CODES)).collect()]
    assert out == ["esrd,bleed", "7", None]


def test_clean_number(spark):
    df = spark.createDataFrame([("7.5",), (" 12 ",), ("<5",), ("hemolyzed",), ("",), ("1e5",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_number("t")).collect()] == [7.5, 12.0, None, None, None, None, None]


def test_frequency_distinct_keys(spark):
    df = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k2", "a"), ("k2", "a"), ("k3", None)], "k string, c string")
    out = {r.label: (r.n, r.total) for r in frequency_table(df, F.col("c"), "label", key="k").collect()}
    assert out == {"a": (2, 3), "b": (1, 3), None: (1, 3)}


def test_key_batches_partition_the_keys(spark):
    keys = [(f"{i:012d}",) for i in range(200)] + [("000000000001",), (None,)]
    df = spark.createDataFrame(keys, "k string")
    rows = key_batches(df, "k", 7).collect()
    seen = [k for r in rows for k in r["keys"].split(";")]
    assert sorted(seen) == sorted({k for (k,) in keys if k})
    assert all(0 <= r.batch < 7 for r in rows)
    assert all(r["keys"].split(";") == sorted(r["keys"].split(";")) for r in rows)


def _random_events(n_keys, n, rng, hot="hot"):
    rows = []
    for i in range(n):
        key = hot if rng.random() < 0.4 else f"k{rng.randrange(n_keys)}"
        rows.append((key, T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 20)), float(rng.randrange(50)), i))
    return rows


def test_range_join_equals_brute_force(spark):
    rng = random.Random(11)
    events = _random_events(5, 400, rng)
    anchors = [(k, t, i) for k, t, _, i in _random_events(5, 80, rng)]
    # Put some events exactly on window edges.
    events += [(anchors[0][0], anchors[0][1] - timedelta(hours=12), 1.0, 10_000),
               (anchors[0][0], anchors[0][1] + timedelta(hours=6), 2.0, 10_001)]
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, v double, eid long")
    an = spark.createDataFrame(anchors, "k string, at timestamp_ntz, aid long")
    before, after = timedelta(hours=12), timedelta(hours=6)
    got = sorted((r.eid, r.aid) for r in events_in_window(ev, an, ["k"], "ts", "at", before, after,
                                                           timedelta(hours=5)).collect())
    want = sorted((e[3], a[2]) for e in events for a in anchors
                  if e[0] == a[0] and a[1] - before <= e[1] <= a[1] + after)
    assert got == want


def test_interval_join_equals_brute_force(spark):
    rng = random.Random(5)
    events = [(k, t, i) for k, t, _, i in _random_events(4, 300, rng)]
    spans = []
    for j in range(40):
        k = "hot" if j % 3 == 0 else f"k{j % 4}"
        s = T0 + timedelta(hours=rng.randrange(0, 400))
        spans.append((k, s, s + timedelta(hours=rng.randrange(0, 90)), j))
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, eid long")
    iv = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz, sid long")
    got = sorted((r.eid, r.sid) for r in events_during(ev, iv, ["k"], "ts", "s", "e").collect())
    want = sorted((e[2], s[3]) for e in events for s in spans if e[0] == s[0] and s[1] < e[1] < s[2])
    assert got == want


def test_lowest_around_equals_brute_force(spark):
    rng = random.Random(17)
    events = _random_events(5, 500, rng) + [("hot", None, 1.0, 0), ("hot", T0, None, 0)]
    anchors = [(k, t) for k, t, _, _ in _random_events(5, 80, rng)]
    before, after = timedelta(hours=12), timedelta(hours=6)
    events += [(anchors[0][0], anchors[0][1] - before, -2.0, 0), (anchors[0][0], anchors[0][1] + after, -1.0, 0),
               (anchors[1][0], anchors[1][1], -3.0, 0), (anchors[2][0], anchors[2][1] - before - timedelta(microseconds=1), -4.0, 0)]
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, v double, eid long")
    an = spark.createDataFrame([*anchors, *anchors[:5], ("hot", None), ("alone", T0)], "k string, at timestamp_ntz")
    got = lowest_around(ev, an, ["k"], "ts", "at", "v", {"low_before": (-before, timedelta(0)), "low_after": (timedelta(0), after)}, timedelta(hours=5))
    want = set()
    for k, t in anchors:
        near = [(ts, v) for key, ts, v, _ in events if key == k and ts is not None and v is not None and t - before <= ts <= t + after]
        if near:
            want.add((k, t, min((v for ts, v in near if ts <= t), default=None), min((v for ts, v in near if ts >= t), default=None)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_during_any_equals_brute_force(spark):
    rng = random.Random(6)
    events = [(k, t, i) for k, t, _, i in _random_events(4, 300, rng)]
    spans = [(rng.choice(["hot", "k0", "k1"]), T0 + timedelta(hours=rng.randrange(400)), rng.randrange(30)) for _ in range(60)]
    spans = [(k, start, start + timedelta(hours=hours)) for k, start, hours in spans]
    events += [(spans[0][0], spans[0][1], 1000), (spans[0][0], spans[0][2], 1001), ("hot", None, 1002)]
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, eid long")
    iv = spark.createDataFrame([*spans, ("hot", T0, None)], "k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted(r.eid for r in during_any(ev, iv, ["k"], "ts", "s", "e").collect())
    assert got == sorted(i for k, t, i in events if t is not None and any(k == key and start < t < stop for key, start, stop in spans))


@pytest.mark.parametrize("bucket_hours", [48, 7])
def test_rolling_change_equals_brute_force(spark, bucket_hours):
    rng = random.Random(3)
    rows = _random_events(3, 300, rng)
    rows += [rows[0]]  # an exact copy
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double, eid long")
    look = timedelta(hours=48)
    got = sorted((r.eid, r.change) for r in rolling_change(df, ["k"], "ts", "v", look,
                                                            bucket=timedelta(hours=bucket_hours)).collect())
    want = sorted((e[3], e[2] - max(o[2] for o in rows if o[0] == e[0] and e[1] - look <= o[1] <= e[1]))
                  for e in rows)
    assert got == want


def test_infusion_runs(spark):
    recs = [
        ("e", T0, 5.0, 1), ("e", T0 + timedelta(hours=2), 0.0, 2), ("e", T0 + timedelta(hours=3), 4.0, 3),
        ("e", T0 + timedelta(hours=30), None, 4), ("e", T0 + timedelta(hours=31), 2.0, 5),
    ]
    df = spark.createDataFrame(recs, "k string, ts timestamp_ntz, rate double, seq long")
    runs = summarize_runs(infusion_runs(df, ["k"], "ts", "seq", "rate", timedelta(hours=24)), ["k"], "ts")
    got = sorted((r.run_start, r.run_stop, r.num_records) for r in runs.collect())
    assert got == [(T0, T0 + timedelta(hours=2), 2), (T0 + timedelta(hours=3), T0 + timedelta(hours=3), 1),
                   (T0 + timedelta(hours=30), T0 + timedelta(hours=31), 2)]


def test_infusion_runs_with_copies(spark):
    recs = [("e", T0, 0.0, 1)] * 3 + [("e", T0 + timedelta(hours=1), 5.0, 2)] * 2 + [
        ("e", T0 + timedelta(hours=2), 4.0, 3), ("e", None, 0.0, 4),
    ]
    df = spark.createDataFrame(recs, "k string, ts timestamp_ntz, rate double, seq long")
    runs = infusion_runs(df, ["k"], "ts", "seq", "rate", timedelta(hours=24))
    assert runs.columns == ["k", "ts", "rate", "seq", "run_id"]
    got = sorted((r.seq, r.run_id) for r in runs.collect())
    # Each copy of the stopped record opens a run; copies of a running record share one.
    assert got == [(1, 1), (1, 2), (1, 3), (2, 4), (2, 4), (3, 4)]


def test_pair_episodes(spark):
    def h(n):
        return T0 + timedelta(hours=n)

    events = [("e", h(1), "stop", 1), ("e", h(2), "start", 2), ("e", h(3), "start", 3), ("e", h(4), "stop", 4),
              ("e", h(5), "start", 5), ("e", h(5), "start", 5)]
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, kind string, seq long")
    stays = spark.createDataFrame([("e", h(9))], "k string, close timestamp_ntz")
    got = sorted((r.episode_start, r.episode_stop) for r in
                 pair_episodes(ev, stays, ["k"], "ts", "seq", "kind", "close").collect())
    assert got == [(h(2), h(4)), (h(5), h(9))]


def _runs_brute(recs, gap):
    out = {}
    for key in {r[0] for r in recs}:
        seq = sorted((r for r in recs if r[0] == key), key=lambda r: (r[1], r[3]))
        run = 0
        for i, r in enumerate(seq):
            if i == 0 or seq[i - 1][2] == 0.0 or r[1] > seq[i - 1][1] + gap:
                run += 1
            out.setdefault((key, run), []).append(r[1])
    return sorted((k[0], min(v), max(v), len(v)) for k, v in out.items())


def _episodes_brute(events, close):
    out = []
    for key in {e[0] for e in events}:
        seq = sorted((e for e in events if e[0] == key), key=lambda e: (e[1], e[3]))
        kept = [e for i, e in enumerate(seq) if i == 0 or seq[i - 1][2] != e[2]]
        for i, e in enumerate(kept):
            if e[2] == "start":
                nxt = kept[i + 1] if i + 1 < len(kept) else None
                out.append((key, e[1], nxt[1] if nxt and nxt[2] == "stop" else close[key]))
    return sorted(out)


@pytest.mark.parametrize("bucket_hours", [24, 3])
def test_runs_and_episodes_equal_brute_force(spark, bucket_hours):
    rng = random.Random(bucket_hours)
    recs, events = [], []
    for i in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(4)}"
        t = T0 + timedelta(minutes=30 * rng.randrange(0, 2000))
        recs.append((key, t, rng.choice([0.0, 0.0, 2.5, 5.0, None]), i))
        events.append((key, t, rng.choice(["start", "stop"]), i))
    recs += recs[:5]
    events += events[:5]
    bucket = timedelta(hours=bucket_hours)
    df = spark.createDataFrame(recs, "k string, ts timestamp_ntz, rate double, seq long")
    runs = summarize_runs(infusion_runs(df, ["k"], "ts", "seq", "rate", timedelta(hours=24), bucket), ["k"], "ts")
    got = sorted((r.k, r.run_start, r.run_stop, r.num_records) for r in runs.collect())
    assert got == _runs_brute(recs, timedelta(hours=24))
    close = {k: T0 + timedelta(days=60) for k in {e[0] for e in events}}
    ev = spark.createDataFrame(events, "k string, ts timestamp_ntz, kind string, seq long")
    stays = spark.createDataFrame(list(close.items()), "k string, close timestamp_ntz")
    eps = pair_episodes(ev, stays, ["k"], "ts", "seq", "kind", "close", bucket=bucket)
    assert sorted(tuple(r) for r in eps.collect()) == _episodes_brute(events, close)


def test_lab_quantiles_within_rank_error(spark, sf001):
    from cohortlens.jobs.reports import lab_quantiles_approx
    from cohortlens.jobs.derivations import clean_lab_results

    values = {}
    for r in clean_lab_results(spark, sf001).where("lab_result is not null").collect():
        values.setdefault(r.lab, []).append(r.lab_result)
    for r in lab_quantiles_approx(spark, sf001).collect():
        xs = sorted(values[r.lab])
        n = len(xs)
        assert (r.n, r.min, r.max) == (n, xs[0], xs[-1])
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            exact_rank = p * (n - 1)
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("buckets", [4, 64])
def test_exact_quantiles_equal_percentile(spark, buckets):
    from cohortlens.operators.quantiles import exact_quantiles

    rng = random.Random(buckets)
    rows = [(g, float(rng.choice([rng.randrange(0, 40), rng.randrange(0, 4000) / 10])))
            for g in ("a", "b", "c") for _ in range(rng.randrange(1, 400))]
    rows += [("a", None), ("d", 5.0), ("e", 1.0), ("e", 1.0), ("e", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.75]
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "x", probs, buckets).collect()}
    want = {r.g: (r.n, *r.q) for r in df.groupBy("g").agg(F.count("x").alias("n"),
                                                           F.percentile("x", probs).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g, w in want.items():
        assert got[g][0] == w[0]
        assert got[g][1:] == pytest.approx(w[1:], rel=1e-12, abs=1e-12)


def _linear_quantile(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def test_describe_by_equals_brute_force(spark):
    from cohortlens.operators.aggregates import describe_by

    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 40)), rng.choice([None, 1.5, 2.5])) for _ in range(500)]
    rows += [("b", 3.0, None), ("b", 3.0, None), ("c", None, 9.0)]  # ties, all-null and one-value groups
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {(r.g, r.variable): r for r in describe_by(df, ["g"], ["x", "y"]).collect()}
    assert len(got) == 6
    for g in "abc":
        for c, i in (("x", 1), ("y", 2)):
            vals = [r[i] for r in rows if r[0] == g and r[i] is not None]
            out = got[(g, c)]
            assert out.n == len(vals) and out.missing == sum(1 for r in rows if r[0] == g) - len(vals)
            if not vals:
                assert out.mean is None and out.median is None
                continue
            assert out.min == min(vals) and out.max == max(vals)
            assert math.isclose(out.mean, sum(vals) / len(vals))
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                assert math.isclose(getattr(out, name), _linear_quantile(vals, p))


def test_order_key_sorts_like_a_struct(spark):
    rng = random.Random(7)
    times = [datetime(1, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 999999), T0, datetime(9999, 12, 31, 23, 59)]
    times += [T0 + timedelta(microseconds=rng.randrange(10**12)) for _ in range(40)]
    ties = [None, -(2**63), -1, 0, 1, 2**63 - 1] + [rng.randrange(-(2**40), 2**40) for _ in range(10)]
    rows = [(i, rng.choice(times), rng.choice(ties)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, tie long")
    by_struct = [r.id for r in df.orderBy(F.struct("ts", "tie"), "id").collect()]
    by_key = [r.id for r in df.orderBy(order_key("ts", "tie"), "id").collect()]
    assert by_key == by_struct


def test_pick_row_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [
        (f"k{rng.randrange(6)}", rng.choice(["a", "b"]), T0 + timedelta(hours=rng.randrange(30)),
         rng.choice([None, 1.0, 2.5, 7.0, float(i)]), i)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, cat string, ts timestamp_ntz, v double, seq long")
    for earliest, sign in ((True, 1), (False, 1), (False, -1)):
        tie = F.col("seq") * F.lit(sign)
        got = {(r.k, r.a, r.b) for r in pick_row(df, ["k"], "ts", "v", tie, "cat", ["a", "b"], earliest).collect()}
        want = set()
        for k in sorted({r[0] for r in rows}):
            picked = []
            for cat in ("a", "b"):
                group = [r for r in rows if r[0] == k and r[1] == cat]
                ordered = sorted(group, key=lambda r: (r[2], sign * r[4]))
                picked.append((ordered[0] if earliest else ordered[-1])[3] if group else None)
            want.add((k, *picked))
        assert got == want
