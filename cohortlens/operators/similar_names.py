"""Nearest names by edit distance, without comparing every pair.

A name within ``k`` edits of another keeps at least one of ``k + 1`` equal pieces of it
unchanged, moved by at most ``k`` characters.  Only names that share such a piece are
compared, and the number of pieces looked up does not depend on a name's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_names(names: DataFrame, listed: DataFrame, name: str, listed_name: str, max_distance: int = 2) -> DataFrame:
    """For each distinct ``name`` the listed names at the smallest distance, if that is at most
    ``max_distance``: insertions, deletions and replacements of single characters.

    Ties give several rows.  Null names have none; an empty name is one without characters.
    """
    k = max_distance
    i, size = F.col("_piece"), F.col("_size")
    start, end = F.floor(i * size / (k + 1)), F.floor((i + 1) * size / (k + 1))
    pieces = F.explode(F.sequence(F.lit(0), F.lit(k)))
    right = (listed.select(F.col(listed_name)).where(F.col(listed_name).isNotNull()).distinct()
             .withColumn("_size", F.length(listed_name)).withColumn("_piece", pieces)
             .withColumn("_text", F.substring(listed_name, start.cast("int") + 1, (end - start).cast("int"))))
    moved = start + F.col("_shift")
    left = (names.select(F.col(name)).where(F.col(name).isNotNull()).distinct()
            .withColumn("_size", F.explode(F.sequence(F.greatest(F.length(name) - k, F.lit(0)), F.length(name) + k)))
            .withColumn("_piece", pieces).withColumn("_shift", F.explode(F.sequence(F.lit(-k), F.lit(k))))
            .where((moved >= 0) & (moved + end - start <= F.length(name)))
            .select(name, "_size", "_piece", F.substring(name, moved.cast("int") + 1, (end - start).cast("int")).alias("_text")))
    near = (left.join(right, ["_size", "_piece", "_text"]).select(name, listed_name).distinct()
            .withColumn("distance", F.levenshtein(name, listed_name)).where(F.col("distance") <= k))
    best = near.groupBy(name).agg(F.min("distance").alias("distance"))
    return near.join(best, [name, "distance"]).select(name, listed_name, "distance")
