"""Exact quantiles without holding a group's values in one task.

Spark's exact ``percentile`` keeps one count per distinct value of a group in
a single aggregation buffer.  Here the values are first collapsed to distinct
values with counts, split into ``buckets`` ranges of distinct values by an
approximate sketch, and
only the few ranges that contain the wanted ranks are ordered, each in its own
task.  The result is the exact linear interpolation between order statistics
(the same as ``percentile``): for ``pos = p * (n - 1)`` it is
``x[floor(pos)] + (pos - floor(pos)) * (x[ceil(pos)] - x[floor(pos)])``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    by: list[str],
    value: str,
    probs: list[float],
    buckets: int = 64,
    accuracy: int = 10000,
) -> DataFrame:
    """One row per group with ``n`` and ``q0, q1, ...`` for ``probs``."""
    v = F.col(value)
    # The input is read once: everything below works on its distinct values.
    distinct = (
        df.where(v.isNotNull())
        .groupBy(*by, v.cast("double").alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Cut points split the distinct values (what the ordering step handles)
    # into ranges of roughly equal size.
    cuts = [i / buckets for i in range(1, buckets)]
    stats = distinct.groupBy(*by).agg(
        F.sum("_c").alias("_n"), F.array_distinct(F.percentile_approx("_x", cuts, accuracy)).alias("_cuts")
    )
    # Range of each distinct value: how many cut points lie below it.
    ranged = distinct.join(stats.select(*by, "_cuts"), on=by).select(
        *by, "_x", "_c", F.size(F.filter("_cuts", lambda s: s < F.col("_x"))).alias("_b")
    )
    per_range = ranged.groupBy(*by, "_b").agg(F.sum("_c").alias("_cb"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_start", F.coalesce(F.sum("_cb").over(before), F.lit(0)))
    # Wanted 0-based ranks: floor and ceiling of p * (n - 1) for each p.
    targets = stats.select(
        *by,
        "_n",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos")) for i, p in enumerate(probs)
        ])),
    ).select(*by, "_n", "_i", "_pos", F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_k"))
    located = targets.join(per_range, on=by).where(
        (F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_start") + F.col("_cb"))
    ).select(*by, "_n", "_i", "_pos", "_k", "_b", "_start")
    # Order only the ranges that hold a wanted rank.
    needed = ranged.join(located.select(*by, "_b").distinct(), on=[*by, "_b"], how="left_semi")
    within = Window.partitionBy(*by, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = needed.withColumn("_upto", F.sum("_c").over(within))
    hits = located.join(ordered, on=[*by, "_b"]).where(
        (F.col("_k") >= F.col("_start") + F.col("_upto") - F.col("_c"))
        & (F.col("_k") < F.col("_start") + F.col("_upto"))
    )
    per_p = hits.groupBy(*by, "_n", "_i", "_pos").agg(
        F.min_by("_x", "_k").alias("_lo"), F.max_by("_x", "_k").alias("_hi")
    ).withColumn("_q", F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
    wide = per_p.groupBy(*by, "_n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return wide.withColumnRenamed("_n", "n")
