"""Outcome operators against brute force on made-up rows with ties, nulls and copies."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.coverage import covered_time
from cohortlens.operators.matching import grant_pairs, match_nearest
from cohortlens.operators.similar_names import nearest_names
from cohortlens.operators.survival import event_free_curve
from cohortlens.plans import outcomes

T0 = datetime(2016, 10, 1)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_event_free_curve_equals_the_product_by_hand(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 60), rng.random() < 0.4) for g in "ab" for _ in range(300)] + [("b", 90, True), ("c", 5, False), ("d", 7, True), ("d", 7, True)]
    got = event_free_curve(spark.createDataFrame(rows, "g string, t long, e boolean"), "g", "t", F.col("e"), 7).collect()
    want = []
    for g in "abcd":
        free, spread = 1.0, 0.0
        for t in sorted({t for h, t, e in rows if h == g and e}):
            n, d = sum(h == g and u >= t for h, u, _ in rows), sum(h == g and u == t and e for h, u, e in rows)
            free *= 1 - d / n
            spread += d / (n * (n - d)) if n > d else 0
            want.append((g, t, n, d, free, free * math.sqrt(spread) if free > 0 else None))
    assert len(got) == len(want) > 50
    for a, b in zip(sorted(map(tuple, got)), want):
        assert a[:4] == b[:4] and close(a[4], b[4]) and close(a[5], b[5])


def greedy(members):
    """All allowed pairs, sorted."""
    pairs = sorted((abs(a[3] - b[3]), a[1], b[1]) for a in members if a[2] for b in members if not b[2] and a[0] == b[0])
    taken, out = set(), {}
    for _, case, control in pairs:
        if case not in out and control not in taken:
            out[case] = control
            taken.add(control)
    return out


@pytest.mark.parametrize("seed", range(40))
def test_pairs_granted_in_a_bucket_are_those_of_the_whole(seed):
    rng = random.Random(seed)
    people = [("g", f"{i:03d}", rng.random() < rng.choice([0.2, 0.5, 0.8]), rng.randint(0, 60)) for i in range(rng.randint(1, 60))]
    want = greedy(people)
    for start, end in ((0, 61), (10, 40), (20, 30)):
        inside = [p for p in people if start <= p[3] < end]
        cases, controls = ([(p[3], p[1]) for p in inside if p[2] == flag] for flag in (True, False))
        whole = (start, end) == (0, 61)
        pairs = {cases[a][1]: controls[b][1] for a, b in (grant_pairs(cases, controls) if whole else grant_pairs(cases, controls, start, end))}
        assert pairs == want if whole else pairs.items() <= want.items()


@pytest.mark.parametrize("few", [0, 10**6])
def test_matching_equals_sorting_all_pairs(spark, few):
    rng = random.Random(5)
    members = [(rng.choice("xxxy"), f"{i:04d}", rng.random() < 0.3, rng.randint(0, 900)) for i in range(900)] + [("z", "c", True, 1), ("w", "d", False, 1)]
    rows = spark.createDataFrame(members, "group string, id string, is_case boolean, at long")
    widths = (timedelta(microseconds=20), timedelta(microseconds=100))
    assert {r.id: r.partner for r in match_nearest(rows, widths, few).collect()} == greedy(members)


def test_covered_time_equals_minute_by_minute_counting(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        for _ in range(25):
            start = rng.randint(0, 4000)
            rows.append((key, rng.choice(["p", "v"]), start, start + rng.choice([0, -5, 10, 60, 300, 1440])))
    rows += [("a", "p", 1440, 2880), ("d", "v", 0, 1440), ("d", "v", 1440, 1500), ("e", "p", 5, None), ("f", "p", 5, 5)] + rows[:3]
    at = lambda m: None if m is None else T0 + timedelta(minutes=m)
    df = spark.createDataFrame([(k, kind, at(a), at(b)) for k, kind, a, b in rows], "k string, kind string, a timestamp_ntz, b timestamp_ntz")
    got = {r.k: tuple(r)[1:] for r in covered_time(df, ["k"], "kind", ["p", "v"], "a", "b", timedelta(hours=12)).collect()}
    want = {}
    for key in "abcd":
        minutes = {kind: {m for k, t, a, b in rows if (k, t) == (key, kind) and b for m in range(a, b)} for kind in "pv"}
        either = minutes["p"] | minutes["v"]
        want[key] = (*[len(s) * 60_000_000 for s in (minutes["p"], minutes["v"], either, minutes["p"] & minutes["v"])], sum(m - 1 not in either for m in either))
    assert got == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("k", [0, 1, 2, 3])
def test_nearest_names_equal_all_distances(spark, k):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abü ") for _ in range(rng.randint(0, 7)))
    names, listed = [word() for _ in range(150)] + [None, "x" * 300, "norepinpehrine"], [word() for _ in range(60)] + [None, "x" * 299 + "y", "norepinephrine"]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = {tuple(r) for r in nearest_names(frame(names, "n"), frame(listed, "l"), "n", "l", k).collect()}
    want = set()
    for n in {n for n in names if n is not None}:
        near = {m: edits(n, m) for m in listed if m is not None}
        want |= {(n, m, d) for m, d in near.items() if d == min(near.values()) <= k}
    assert got == want


def test_misspelled_drugs_count_records_and_encounters(spark):
    meds = spark.createDataFrame([("1", " Dopamin"), ("1", "dopamin "), ("2", "DOPAMIN"), ("2", "dopamine"), ("3", "saline")], "encounter_id string, med string")
    classes = spark.createDataFrame([("pressors", "Dopamine"), ("pressors", "dopamine ")], "med_class string, med_name string")
    assert [tuple(r) for r in outcomes.misspelled_drugs(meds, classes).collect()] == [("dopamin", "dopamine", 1, 3, 2)]


def test_safety_rate_intervals_hold_the_allowed_share_of_redraws(spark):
    def point(n, total, share):  # smallest count whose cumulative binomial chance reaches the share
        p, below = n / total, 0.0
        for x in range(total + 1):
            below += math.comb(total, x) * p**x * (1 - p) ** (total - x)
            if below >= share:
                return x / total * 100
        return 100.0

    flags = "rash_med boolean, rescue_med boolean, sbp_drop boolean, intubated boolean, anaphylaxis boolean"
    rows = spark.createDataFrame([(i < 3, i < 40, i % 2 == 0, False, True) for i in range(200)], flags)
    for r in outcomes.safety_rate_intervals(rows).collect():
        if 0 < r.n < r.total:
            assert point(r.n, 200, 0.01) <= r.lower + 1e-9 and r.lower <= point(r.n, 200, 0.04) + 1e-9
            assert point(r.n, 200, 0.96) <= r.upper + 1e-9 and r.upper <= point(r.n, 200, 0.99) + 1e-9
        else:
            assert r.lower == r.upper == r.percent
    assert [tuple(r)[1:] for r in outcomes.safety_rate_intervals(rows.limit(0)).collect()] == [(0, 0, None, None, None)] * 5
