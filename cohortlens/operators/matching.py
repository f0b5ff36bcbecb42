"""Matching cases to controls by time, each control used once.

Pairs are granted from the smallest gap up, as if all pairs were sorted, but no list of
pairs is built.  Members at the same time are paired by rank.  The others are matched
inside time buckets, where a pair is granted only if nobody outside the bucket could have
changed it; who is left meets in wider buckets.  Controls too far from every open case
to be needed are dropped on the way, so the last round holds few rows per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import micros
from cohortlens.sources.files import checkpointed

MEMBERS = "group string, id string, is_case boolean, at long, partner string"

#: Up to this many open members in all are matched without buckets.
FEW = 200_000


def _next(jump: list[int], i: int) -> int:
    while jump[i] != i:
        jump[i] = jump[jump[i]]
        i = jump[i]
    return i


def grant_pairs(cases: list[tuple[int, str]], controls: list[tuple[int, str]], start: float = float("-inf"), end: float = float("inf")) -> list[tuple[int, int]]:
    """Indexes of paired cases and controls, given as ``(time, id)``, in a bucket ``[start, end)``.

    Pairs are taken by gap, then case id, then control id.  A pair that someone outside the
    bucket might have broken is left open, and so is every pair that depends on it.
    """
    n = len(controls)
    # Controls in the order in which a case meets them going later, and going earlier.
    later = sorted(range(n), key=lambda c: controls[c])
    earlier = sorted(sorted(range(n), key=lambda c: controls[c][1]), key=lambda c: -controls[c][0])
    place_later, place_earlier = ({c: i for i, c in enumerate(order)} for order in (later, earlier))
    jumps = list(range(n + 1)), list(range(n + 1))
    at = [[0, 0] for _ in cases]
    for side, (order, sign) in enumerate(((later, 1), (earlier, -1))):
        i = 0
        for case in sorted(range(len(cases)), key=lambda c: sign * cases[c][0]):
            while i < n and sign * (controls[order[i]][0] - cases[case][0]) < (0 if side == 0 else 1):
                i += 1
            at[case][side] = i
    edge = lambda time: min(time - start + 1, end - time)
    taken, unsure_case, unsure_control = [False] * n, [False] * len(cases), [False] * n
    heap: list[tuple[int, str, str, int, int]] = []

    def offer(case: int) -> None:
        found = []
        for side, order in enumerate((later, earlier)):
            at[case][side] = i = _next(jumps[side], at[case][side])
            if i < n:
                control = order[i]
                found.append((abs(controls[control][0] - cases[case][0]), cases[case][1], controls[control][1], case, control))
        if found:
            heappush(heap, min(found))

    for case in range(len(cases)):
        offer(case)
    pairs = []
    while heap:
        gap, _, _, case, control = heappop(heap)
        if taken[control]:
            offer(case)
            continue
        free = not unsure_control[control] and gap < edge(controls[control][0])
        if free and not unsure_case[case] and gap < edge(cases[case][0]):
            pairs.append((case, control))
            taken[control] = True
            jumps[0][place_later[control]] += 1
            jumps[1][place_earlier[control]] += 1
            continue
        unsure_case[case] = unsure_control[control] = True
        if not free:  # the case may still be looking for a control after this one
            side = 0 if controls[control][0] >= cases[case][0] else 1
            at[case][side] += 1
            offer(case)
    return pairs


def _match_bucket(width: int | None):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        partner = [None] * len(members)
        at, ids, is_case = members["at"].tolist(), members["id"].tolist(), members["is_case"].tolist()
        cases, controls = ([i for i in range(len(at)) if is_case[i] == flag] for flag in (True, False))
        start = at[0] // width * width if width else float("-inf")
        for a, b in grant_pairs([(at[i], ids[i]) for i in cases], [(at[i], ids[i]) for i in controls], start, start + width if width else float("inf")):
            partner[cases[a]], partner[controls[b]] = ids[controls[b]], ids[cases[a]]
        return members.assign(partner=partner)
    return run


def _needed(members: DataFrame, width: int) -> DataFrame:
    """Open cases and the controls that they might still get: of a bucket without open
    cases, only as many from either end as the group has open cases."""
    open_cases = members.where("is_case").groupBy("group").agg(F.count("*").alias("_open"))
    bucket = Window.partitionBy("group", "is_case", F.floor(F.col("at") / width))
    near = F.max("is_case").over(Window.partitionBy("group", F.floor(F.col("at") / width)))
    ranked = members.join(open_cases, "group").select(
        "*", near.alias("_near"), F.row_number().over(bucket.orderBy("at", "id")).alias("_up"), F.row_number().over(bucket.orderBy(F.desc("at"), "id")).alias("_down"))
    return ranked.where("_near or _up <= _open or _down <= _open").select(*members.columns)


def match_nearest(members: DataFrame, widths: tuple[timedelta, ...] = (timedelta(days=2), timedelta(days=16)), few: int = FEW) -> DataFrame:
    """Pairs ``id``, ``partner`` of a case and the control it got.

    ``members`` has ``group`` (only members of one group may pair), ``id`` (unique), ``is_case``
    and ``at``, a time as a long.  The result is that of sorting all allowed pairs by gap,
    case id and control id and skipping those with a member already taken.
    """
    kind, moment = Window.partitionBy("group", "at", "is_case").orderBy("id"), Window.partitionBy("group", "at")
    ranked = checkpointed(members.select("group", "id", "is_case", "at", F.row_number().over(kind).alias("_rank"),
                                         F.least(F.count_if("is_case").over(moment), F.count_if(~F.col("is_case")).over(moment)).alias("_pairs")))
    paired = ranked.where("_rank <= _pairs")
    found = [paired.where("is_case").join(paired.where("not is_case").select("group", "at", "_rank", F.col("id").alias("partner")), ["group", "at", "_rank"]).select("id", "partner")]
    members = ranked.where("_rank > _pairs").select("group", "id", "is_case", "at")
    for width in _rounds([micros(w) for w in widths]):
        if width is not None and members.count() <= few:
            continue
        buckets = ["group"] if width is None else ["group", F.floor(F.col("at") / width)]
        done = checkpointed(members.withColumn("partner", F.lit(None).cast("string")).groupBy(*buckets).applyInPandas(_match_bucket(width), MEMBERS))
        found.append(done.where("is_case and partner is not null").select("id", "partner"))
        if width is not None:
            members = checkpointed(_needed(done.where("partner is null").drop("partner"), width))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _rounds(widths: list[int]) -> Iterator[int | None]:
    yield from widths
    yield None
