"""Keyed and temporal joins.

Temporal joins are equi joins on the entity key plus a residual time
condition.  To keep one long stay (a hot key) from landing in a single task,
and to bound the pairs each task compares, both sides also carry a time bucket:
an event falls in exactly one bucket, an anchor (or interval) is repeated over
the few buckets its window touches, and the join key becomes ``keys + bucket``.
Each matching pair therefore meets exactly once.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import epoch_micros, micros, order_key, shift_time, time_bucket

_BUCKET = "_time_bucket"
_SHARE = "_key_share"
DEFAULT_BUCKET = timedelta(days=1)


def _repeated(lookup: DataFrame, column: str, values: Column) -> DataFrame:
    """The rows of a join's smaller side, each repeated for the values of an array column.

    The planner estimates a table's size from before the repeat and would broadcast one
    many times too large for the driver, so the join is told to shuffle instead."""
    return lookup.withColumn(column, F.explode(values)).hint("merge")


def _bucket_span(lo: Column, hi: Column, width: timedelta) -> Column:
    w = F.lit(float(micros(width)))
    return F.sequence(F.floor(epoch_micros(lo) / w), F.floor(epoch_micros(hi) / w))


def events_in_window(
    events: DataFrame,
    anchors: DataFrame,
    keys: list[str],
    event_ts: str,
    anchor_ts: str,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Pairs of an event and an anchor of the same key with
    ``anchor_ts - before <= event_ts <= anchor_ts + after`` (closed ends).

    One row per matching (event row, anchor row) pair, so repeated rows on
    either side give repeated pairs.  Rows with a null time never match.
    Column names other than ``keys`` must differ between the two sides.
    """
    ev = events.where(F.col(event_ts).isNotNull()).withColumn(_BUCKET, time_bucket(event_ts, bucket))
    an = _repeated(
        anchors.where(F.col(anchor_ts).isNotNull()),
        _BUCKET,
        _bucket_span(shift_time(anchor_ts, -before), shift_time(anchor_ts, after), bucket),
    )
    cond = (F.col(event_ts) >= shift_time(anchor_ts, -before)) & (
        F.col(event_ts) <= shift_time(anchor_ts, after)
    )
    return ev.join(an, on=[*keys, _BUCKET], how="inner").where(cond).drop(_BUCKET)


def events_after(events, anchors, keys, event_ts, anchor_ts, within, bucket=DEFAULT_BUCKET):
    """Forward range join: ``anchor_ts <= event_ts <= anchor_ts + within``."""
    return events_in_window(events, anchors, keys, event_ts, anchor_ts, timedelta(0), within, bucket)


def events_before(events, anchors, keys, event_ts, anchor_ts, within, bucket=DEFAULT_BUCKET):
    """Backward range join: ``anchor_ts - within <= event_ts <= anchor_ts``."""
    return events_in_window(events, anchors, keys, event_ts, anchor_ts, within, timedelta(0), bucket)


def events_during(
    events: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    event_ts: str,
    start: str,
    stop: str,
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Pairs of an event and an interval of the same key with
    ``start < event_ts < stop`` (both ends open).

    Each interval is repeated over the buckets it spans, so the cost of a long
    interval grows with its length over the bucket width, not with the data.
    """
    ev = events.where(F.col(event_ts).isNotNull()).withColumn(_BUCKET, time_bucket(event_ts, bucket))
    iv = _repeated(
        intervals.where(F.col(start).isNotNull() & F.col(stop).isNotNull()), _BUCKET, _bucket_span(F.col(start), F.col(stop), bucket)
    )
    cond = (F.col(event_ts) > F.col(start)) & (F.col(event_ts) < F.col(stop))
    return ev.join(iv, on=[*keys, _BUCKET], how="inner").where(cond).drop(_BUCKET)


def during_any(events: DataFrame, intervals: DataFrame, keys: list[str], event_ts: str, start: str, stop: str,
               bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Events that lie strictly inside at least one interval of the same key.

    In time order, an event is inside if an interval that started before it stops after
    it, so the latest stop so far decides.  No pairs are formed: the work grows with the
    rows, even for a key with many events and many intervals.
    """
    columns = [F.col(c) for c in events.columns]
    at = events.where(F.col(event_ts).isNotNull()).select(
        *keys, time_bucket(event_ts, bucket).alias(_BUCKET), F.col(event_ts).alias("_at"), F.lit(0).alias("_turn"), F.lit(None).cast("timestamp_ntz").alias("_stop"),
        F.struct(*columns).alias("_event"))
    opened = intervals.where(F.col(start) < F.col(stop)).select(
        *keys, F.explode(_bucket_span(F.col(start), F.col(stop), bucket)).alias(_BUCKET), F.col(start).alias("_at"), F.lit(1).alias("_turn"), F.col(stop).alias("_stop"))
    order = Window.partitionBy(*keys, _BUCKET).orderBy("_at", "_turn")  # an interval that starts with an event comes after it
    rows = at.unionByName(opened, allowMissingColumns=True).withColumn("_open_until", F.max("_stop").over(order))
    return rows.where("_turn = 0 and _open_until > _at").select("_event.*")


def lowest_around(events: DataFrame, anchors: DataFrame, keys: list[str], event_ts: str, anchor_ts: str, value: str,
                  windows: dict[str, tuple[timedelta, timedelta]], bucket: timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Per anchor, the lowest ``value`` of the key's events in windows around it.

    ``windows`` names each result column and gives its window as offsets from the anchor,
    both ends included.  Anchors without an event in any window are left out; repeated
    anchors give one row.

    Time is cut into blocks as long as the window, so a window is the end of one block and
    the start of the next, and running minima from both sides of each block answer it.  No
    pairs are formed: the work grows with the rows, even where many anchors' windows
    share many events.
    """
    width = {name: micros(hi - lo) for name, (lo, hi) in windows.items()}
    block = lambda at, name: at - F.pmod(at, F.lit(width[name]))
    point = lambda name, at, side: F.struct(F.lit(name).alias("_window"), block(at, name).alias("_block"), at.alias("_at"), F.lit(side).alias("_side"))

    starts, ends = [lo for lo, _ in windows.values()], [hi for _, hi in windows.values()]
    anchors = anchors.where(F.col(anchor_ts).isNotNull()).select(*keys, anchor_ts)
    reached = _repeated(anchors, _BUCKET, _bucket_span(shift_time(anchor_ts, min(starts)), shift_time(anchor_ts, max(ends)), bucket)).select(*keys, _BUCKET).distinct()
    near = events.where(F.col(event_ts).isNotNull() & F.col(value).isNotNull()).withColumn(_BUCKET, time_bucket(event_ts, bucket)).join(
        reached, [*keys, _BUCKET], "left_semi")

    at, t = epoch_micros(event_ts), epoch_micros(anchor_ts)
    found = near.select(*keys, F.col(value).alias("_value"), F.inline(F.array(*[point(name, at, "event") for name in windows])))
    asked = anchors.select(*keys, anchor_ts, F.inline(F.array(*[
        point(name, t + micros(offset), side) for name, (lo, hi) in windows.items() for offset, side in ((lo, "from"), (hi, "to"))])))
    place = Window.partitionBy(*keys, "_window", "_block")
    lowest = F.when(F.col("_side") == "to", F.min("_value").over(place.orderBy("_at"))).otherwise(F.min("_value").over(place.orderBy(F.desc("_at"))))
    answers = found.unionByName(asked, allowMissingColumns=True).withColumn("_lowest", lowest).where("_side != 'event' and _lowest is not null")
    return answers.groupBy(*keys, anchor_ts).agg(*[F.min(F.when(F.col("_window") == name, F.col("_lowest"))).alias(name) for name in windows])


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], by: str, how: str = "inner", shares: int = 16) -> DataFrame:
    """Join a table of many rows per key with one of few.

    The rows of a key are dealt to ``shares`` by their value of ``by``, and the
    lookup is repeated for each share, so that one key with very many rows is
    joined in several tasks whatever follows the join.
    """
    dealt = rows.withColumn(_SHARE, F.pmod(F.hash(by), F.lit(shares)))
    repeated = _repeated(lookup, _SHARE, F.sequence(F.lit(0), F.lit(shares - 1)))
    return dealt.join(repeated, on=[*keys, _SHARE], how=how).drop(_SHARE)


def latest_at_or_before(
    events: DataFrame,
    anchors: DataFrame,
    keys: list[str],
    event_ts: str,
    anchor_ts: str,
    value: str,
    tie: Column,
    by: str | None = None,
    values: list[str] | None = None,
    earliest: bool = False,
) -> DataFrame:
    """As-of lookup: per key, the value of the latest event at or before the
    anchor time (or the earliest event, with ``earliest=True``).

    ``tie`` orders rows that share a time; the row with the largest ``tie``
    wins for the latest event and the smallest for the earliest.  A null value
    of the winning row is kept.  With ``by`` and ``values`` the lookup is done
    per category in one aggregation and returned wide, one column per value.

    The anchors hold one row per key, so the join is a lookup, spread over
    several tasks for a key with many events; the aggregation is partial
    (map-side) and needs no sort.
    """
    joined = join_spread(events, anchors, keys, event_ts).where(F.col(event_ts) <= F.col(anchor_ts))
    return pick_row(joined, keys, event_ts, value, tie, by, values, earliest)


def pick_row(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    tie: Column,
    by: str | None = None,
    values: list[str] | None = None,
    earliest: bool = True,
) -> DataFrame:
    """Per key (and category), the value of the earliest or latest row.

    ``tie`` is a long column.  Uses ``min_by`` / ``max_by`` over one number
    that orders like ``(ts, tie)``, so the winner is found by a partial hash
    aggregation, with no window or sort.
    """
    pick = F.min_by if earliest else F.max_by
    order = order_key(ts, tie)
    df = df.where(F.col(ts).isNotNull())
    if by is None:
        return df.groupBy(*keys).agg(pick(F.col(value), order).alias(value))
    return df.groupBy(*keys).agg(
        *[pick(F.col(value), F.when(F.col(by) == F.lit(v), order)).alias(v) for v in values]
    )
