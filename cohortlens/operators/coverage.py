"""Time covered by overlapping intervals, each moment counted once.

Intervals are cut at the edges of time buckets, so the intervals of a long stay are
swept in many tasks.  Lengths add up over buckets; a stretch that runs across an edge
is counted in both buckets and taken off once.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import epoch_micros, micros

_BUCKET = "_time_bucket"


def covered_time(intervals: DataFrame, keys: list[str], kind: str, kinds: list[str], start: str, stop: str,
                 bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Per key, the microseconds covered by at least one interval of each kind (a column
    named for the kind), of any kind (``any``) and of every kind at once (``every``), and
    ``periods``, the number of unbroken stretches under ``any``.

    Intervals that touch belong to one stretch.  Those with a null end, or an end not
    later than the start, are left out; a key without any others has no row.
    """
    width = micros(bucket)
    at = intervals.select(*keys, kind, epoch_micros(start).alias("_from"), epoch_micros(stop).alias("_to")).where("_to > _from")
    edge = F.col(_BUCKET) * width
    pieces = at.withColumn(_BUCKET, F.explode(F.sequence(F.floor(F.col("_from") / width), F.floor((F.col("_to") - 1) / width))))
    ends = F.array(F.struct(F.greatest("_from", edge).alias("at"), F.lit(1).alias("change")), F.struct(F.least("_to", edge + width).alias("at"), F.lit(-1).alias("change")))
    changes = pieces.select(*keys, _BUCKET, kind, F.inline(ends)).groupBy(*keys, _BUCKET, "at").agg(
        *[F.sum(F.when(F.col(kind) == k, F.col("change")).otherwise(0)).alias(f"_{k}") for k in kinds])

    order = Window.partitionBy(*keys, _BUCKET).orderBy("at")
    opened = changes.select(*keys, _BUCKET, "at", (F.lead("at").over(order) - F.col("at")).alias("_length"),
                            *[(F.sum(f"_{k}").over(order) > 0).alias(f"_{k}") for k in kinds])
    tests = {k: F.col(f"_{k}") for k in kinds}
    tests |= {"any": reduce(lambda a, b: a | b, tests.values()), "every": reduce(lambda a, b: a & b, tests.values())}
    begins = tests["any"] & ~F.coalesce(F.lag(tests["any"]).over(order), F.lit(False))
    per = opened.withColumn("_begins", begins).groupBy(*keys, _BUCKET).agg(
        *[F.coalesce(F.sum(F.when(test, F.col("_length"))), F.lit(0)).alias(name) for name, test in tests.items()],
        F.count_if("_begins").alias("periods"), F.min("at").alias("_first"), F.max("at").alias("_last"))

    buckets = Window.partitionBy(*keys).orderBy(_BUCKET)
    goes_on = (F.col("_first") == edge) & (F.lag("_last").over(buckets) == edge)
    names = list(tests)
    return per.select(*keys, *names, (F.col("periods") - F.coalesce(goes_on, F.lit(False)).cast("long")).alias("periods")).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in (*names, "periods")])
