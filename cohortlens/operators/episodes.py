"""Episodes from charted event streams: infusion runs and paired start/stop events.

Both are built from :mod:`cohortlens.operators.sequences`, so a long stay is
processed in parallel time buckets rather than in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import shift_time, time_bucket
from cohortlens.operators.sequences import BUCKET, neighbors, running_sum

DEFAULT_BUCKET = timedelta(days=1)


def infusion_runs(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tie: str,
    rate: str,
    max_gap: timedelta,
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Number each record's run.

    Per key, records are ordered by ``ts`` then ``tie``.  A run starts at the
    first record, at a record that follows one with rate exactly 0, or at a
    record more than ``max_gap`` after the previous one.  A null rate is not
    zero.  Adds ``run_id`` (1-based within the key); records with a null
    ``ts`` are dropped.

    Exact copies share ``(ts, tie)``.  They are collapsed to one row with a
    count before ordering and expanded at the end: every copy after the first
    follows its twin, so it starts a run of its own exactly when the rate is
    0.  The order is then ``(ts, tie)`` alone, with no generated row id that
    a recomputed task could number differently.

    Rows are shuffled once on ``(keys, time bucket)``; collapsing copies, the
    bucket-local windows and the per-bucket summaries all reuse that layout.
    """
    columns = df.columns
    bucketed = df.where(F.col(ts).isNotNull()).withColumn(BUCKET, time_bucket(ts, bucket))
    distinct = (
        bucketed.repartition(*[F.col(k) for k in keys], F.col(BUCKET))
        .groupBy(*columns, BUCKET)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    near = neighbors(distinct, keys, ts, tie, [ts, rate], bucket, following=False)
    prev_ts, prev_rate = F.col(f"prev_{ts}"), F.col(f"prev_{rate}")
    stopped = F.coalesce(F.col(rate) == F.lit(0.0), F.lit(False)).cast("long")
    first_starts = (
        prev_ts.isNull()
        | F.coalesce(prev_rate == F.lit(0.0), F.lit(False))
        | (F.col(ts) > shift_time(prev_ts, max_gap))
    ).cast("long")
    flagged = near.withColumn("_starts", first_starts + (F.col("_copies") - 1) * stopped)
    numbered = running_sum(flagged, keys, ts, tie, "_starts", "_through", bucket)
    # The j-th of c copies (j = 1..c) ends (c - j) run starts before the last.
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_j")
    expanded = numbered.select(*columns, "_copies", "_through", stopped.alias("_stopped"), copy)
    run_id = F.col("_through") - (F.col("_copies") - F.col("_j")) * F.col("_stopped")
    return expanded.select(*columns, run_id.alias("run_id"))


def summarize_runs(runs: DataFrame, keys: list[str], ts: str) -> DataFrame:
    """One row per run: first and last record time and the record count."""
    return runs.groupBy(*keys, "run_id").agg(
        F.min(ts).alias("run_start"),
        F.max(ts).alias("run_stop"),
        F.count(F.lit(1)).alias("num_records"),
    )


def pair_episodes(
    events: DataFrame,
    stays: DataFrame,
    keys: list[str],
    ts: str,
    tie: str,
    kind: str,
    close: str,
    start_value: str = "start",
    stop_value: str = "stop",
    bucket: timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Pair start and stop events into episodes.

    Per key, ordered by ``ts`` then ``tie``: an event of the same kind as the
    one before it is dropped (repeats keep the first; copies vanish), a stop
    with no start before it is dropped, and each start pairs with the next
    stop, else with the stay's ``close`` time (null if unknown).
    """
    # The kind travels as a boolean: fixed-width values keep the per-bucket
    # summaries hash aggregations.  The time bucket is kept between the two
    # passes, so the second reuses the first one's partitioning.
    typed = events.where(F.col(kind).isin(start_value, stop_value)).select(
        *keys, ts, *_tie_columns(tie), (F.col(kind) == F.lit(start_value)).alias("_is_start")
    )
    first_pass = neighbors(typed, keys, ts, tie, ["_is_start"], bucket, following=False)
    kept = first_pass.where(
        F.col("prev__is_start").isNull() | (F.col("prev__is_start") != F.col("_is_start"))
    ).drop("prev__is_start")
    # Kinds now alternate, so each start's next event is its stop, if any; a
    # stop without a start can only come first and is never paired.
    paired = neighbors(kept, keys, ts, tie, ["_is_start", ts], bucket, previous=False).where(F.col("_is_start"))
    stop_next = F.col("next__is_start") == F.lit(False)
    return paired.join(stays.select(*keys, close), on=keys, how="left").select(
        *keys,
        F.col(ts).alias("episode_start"),
        F.when(stop_next, F.col(f"next_{ts}")).otherwise(F.col(close)).alias("episode_stop"),
    )


def _tie_columns(tie) -> list[str]:
    return [tie] if isinstance(tie, str) else list(tie)
