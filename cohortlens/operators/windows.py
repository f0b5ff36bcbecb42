"""Window operators: rolling changes, top-k with ties, shares and level orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import epoch_micros, micros

_HOME, _BUCKET, _MICROS = "_home_bucket", "_time_bucket", "_ts_micros"


def rolling_change(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    lookback: timedelta,
    agg=F.max,
    bucket: timedelta | None = None,
    name: str = "change",
) -> DataFrame:
    """``value`` minus ``agg(value)`` over rows of the same key with a time in
    ``[ts - lookback, ts]`` (closed; same-time rows included).

    Partitioning by key alone would put a long history in one task.  Instead
    rows are bucketed by time; a row is also copied into the later buckets
    whose rows can look back to it (a halo), each bucket is windowed on its own
    and only the rows at home are kept.  The result is exact and one key is
    spread over as many tasks as it has buckets.
    """
    width = micros(bucket or lookback)
    back = micros(lookback)
    m = epoch_micros(ts)
    home = F.floor(m / F.lit(float(width)))
    reach = F.floor((m + F.lit(back)) / F.lit(float(width)))
    spread = (
        df.where(F.col(ts).isNotNull())
        .withColumn(_MICROS, m)
        .withColumn(_HOME, home)
        .withColumn(_BUCKET, F.explode(F.sequence(home, reach)))
    )
    w = Window.partitionBy(*keys, _BUCKET).orderBy(_MICROS).rangeBetween(-back, 0)
    return (
        spread.withColumn(name, F.col(value) - agg(F.col(value)).over(w))
        .where(F.col(_BUCKET) == F.col(_HOME))
        .drop(_MICROS, _HOME, _BUCKET)
    )


def top_n_with_ties(df: DataFrame, keys: list[str], column: str, n: int) -> DataFrame:
    """Per group, rows whose count of strictly greater values is below ``n``.

    Null weights are dropped first; ``rank`` keeps ties at the cut, and Spark
    plans it with a per-group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(column).desc())
    return (
        df.where(F.col(column).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )
