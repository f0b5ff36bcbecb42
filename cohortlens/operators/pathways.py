"""Frequent orders of items in event histories, one item longer per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_spread
from cohortlens.sources.files import checkpointed


def frequent_orders(events: DataFrame, key: str, item: str, ts: str, least: int) -> DataFrame:
    """Ordered lists of two or more different items (``path``) that at least ``least`` keys
    follow, and how many do (``n``).

    A key follows a path if it has an event of each item, every one strictly later than
    the one before.  Only the earliest time at which a key can complete a path is kept:
    any longer path can be built from it.  A path is extended only if it is frequent,
    since dropping an item never loses a follower.
    """
    events = events.where(F.col(ts).isNotNull()).select(key, item, ts).distinct()
    common = events.groupBy(item).agg(F.count_distinct(key).alias("_n")).where(F.col("_n") >= least)
    events = checkpointed(events.join(common, item, "left_semi"))
    reached = events.groupBy(key, F.array(item).alias("path")).agg(F.min(ts).alias("_end"))
    found = []
    while True:
        later = join_spread(events, reached, [key], ts).where((F.col(ts) > F.col("_end")) & ~F.array_contains("path", F.col(item)))
        longer = checkpointed(later.groupBy(key, F.array_append("path", F.col(item)).alias("path")).agg(F.min(ts).alias("_end")))
        counts = checkpointed(longer.groupBy("path").agg(F.count("*").alias("n")).where(F.col("n") >= least))
        if not found or not counts.isEmpty():
            found.append(counts)
        if counts.isEmpty():
            break
        reached = longer.join(counts, "path", "left_semi")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
