"""Event-free share over time with censoring (the product-limit estimate).

Everyone still followed at a time is at risk then, so each time needs counts of all
later ones.  Times are split into buckets: sums and products run inside a bucket,
and one row per bucket links them, so no task holds a whole curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.files import checkpointed

_BUCKET = "_bucket"


def event_free_curve(followed: DataFrame, group: str, elapsed: str, event: Column, bucket: int) -> DataFrame:
    """One row per ``group`` and value of ``elapsed`` at which events occur.

    ``followed`` has one row per subject with the time it was followed (a long) and
    whether that time ended with the event.  ``at_risk`` counts the subjects followed at
    least that long.  ``event_free`` is the product of ``1 - events / at_risk`` up to
    this time, and ``std_error`` its standard error, null once nobody is left free.
    ``bucket`` is the width of the time buckets.
    """
    counts = checkpointed(followed.groupBy(group, elapsed).agg(F.count_if(event).alias("events"), F.count("*").alias("_leave")))
    counts = counts.withColumn(_BUCKET, F.floor(F.col(elapsed) / bucket))
    from_end = Window.partitionBy(group, _BUCKET).orderBy(F.desc(elapsed)).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(group).orderBy(F.desc(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    beyond = counts.groupBy(group, _BUCKET).agg(F.sum("_leave").alias("_leave")).select(
        group, _BUCKET, F.coalesce(F.sum("_leave").over(later), F.lit(0)).alias("_beyond"))
    risk = counts.withColumn("_here", F.sum("_leave").over(from_end)).join(beyond, [group, _BUCKET]).where("events > 0").select(
        group, elapsed, _BUCKET, "events", (F.col("_here") + F.col("_beyond")).alias("at_risk"))

    d, n = F.col("events").cast("double"), F.col("at_risk").cast("double")
    terms = risk.withColumns({"_free": (n - d) / n, "_spread": F.try_divide(d, n * (n - d))})
    so_far = Window.partitionBy(group, _BUCKET).orderBy(elapsed).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = terms.groupBy(group, _BUCKET).agg(F.product("_free").alias("_p"), F.sum("_spread").alias("_s")).select(
        group, _BUCKET, F.coalesce(F.product("_p").over(earlier), F.lit(1.0)).alias("_p0"), F.coalesce(F.sum("_s").over(earlier), F.lit(0.0)).alias("_s0"))
    free = F.col("_p0") * F.product("_free").over(so_far)
    spread = F.col("_s0") + F.coalesce(F.sum("_spread").over(so_far), F.lit(0.0))
    return terms.join(before, [group, _BUCKET]).select(group, elapsed, "at_risk", "events", free.alias("event_free"), spread.alias("_spread")).select(
        group, elapsed, "at_risk", "events", "event_free", F.when(F.col("event_free") > 0, F.col("event_free") * F.sqrt("_spread")).alias("std_error"))
