"""Ordered-sequence primitives that stay parallel on a hot key.

``lag``/``lead`` and running sums over ``partitionBy(keys).orderBy(ts, tie)``
would put all of one key's rows in one task.  Here rows are also split by time
bucket: the window runs per (key, bucket), and the few rows at bucket edges are
fixed up from a per-bucket summary (its first and last row, its total), which a
small window over the buckets of each key links together.  Results equal the
plain window's, and one key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import order_key, time_bucket

BUCKET = "_time_bucket"


def _ties(tie) -> list:
    return [F.col(t) for t in ([tie] if isinstance(tie, str) else tie)]


def _bucketed(df: DataFrame, ts: str, bucket: timedelta) -> DataFrame:
    df = df.where(F.col(ts).isNotNull())
    return df if BUCKET in df.columns else df.withColumn(BUCKET, time_bucket(ts, bucket))


def neighbors(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tie: str | list[str],
    columns: list[str],
    bucket: timedelta,
    previous: bool = True,
    following: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the columns of the row before and
    after in ``(ts, tie)`` order within the key (null at the ends).  ``tie``
    is one column or a list; it should make the order total.

    Rows with a null ``ts`` are dropped.  The bucket column is kept so a
    following call can reuse the same partitioning; drop ``BUCKET`` when done.
    """
    d = _bucketed(df, ts, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts), *_ties(tie))
    vals = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col(ts), *_ties(tie))
    d = d.withColumn("_lag", F.lag(vals).over(w)).withColumn("_lead", F.lead(vals).over(w))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    if isinstance(tie, str) or len(tie) == 1:
        # One tie column: pick each column by a scalar order key, which keeps
        # the per-bucket summary a hash aggregation.
        key = order_key(ts, _ties(tie)[0])
        picks = [F.struct(*[f(F.col(c), key).alias(c) for c in columns]).alias(n)
                 for f, n in ((F.max_by, "_last"), (F.min_by, "_first"))]
        summary = d.groupBy(*keys, BUCKET).agg(*picks)
    else:
        summary = d.groupBy(*keys, BUCKET).agg(
            F.max_by(vals, order).alias("_last"), F.min_by(vals, order).alias("_first")
        )
    edges = summary.select(
        *keys, BUCKET, F.lag("_last").over(wb).alias("_before"), F.lead("_first").over(wb).alias("_after")
    )
    j = d.join(edges, on=[*keys, BUCKET], how="inner")
    prev = F.coalesce(F.col("_lag"), F.col("_before"))
    nxt = F.coalesce(F.col("_lead"), F.col("_after"))
    added = {}
    if previous:
        added.update({f"prev_{c}": prev[c] for c in columns})
    if following:
        added.update({f"next_{c}": nxt[c] for c in columns})
    return j.withColumns(added).drop("_lag", "_lead", "_before", "_after")


def running_sum(df: DataFrame, keys: list[str], ts: str, tie: str | list[str], column: str, name: str,
                bucket: timedelta) -> DataFrame:
    """Add ``name``: the sum of ``column`` over the key's rows up to and
    including this one in ``(ts, tie)`` order."""
    d = _bucketed(df, ts, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts), *_ties(tie)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn("_in_bucket", F.sum(column).over(w))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy(*keys, BUCKET)
        .agg(F.sum(column).alias("_bucket_total"))
        .select(*keys, BUCKET, F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_offset"))
    )
    return (
        d.join(offsets, on=[*keys, BUCKET], how="inner")
        .withColumn(name, F.col("_offset") + F.col("_in_bucket"))
        .drop("_offset", "_in_bucket")
    )
