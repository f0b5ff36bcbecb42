"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate.  The number comes from a hash of the
document, so a rerun draws the same corpus, and no source has to be counted out
or held together.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import stage

#: Poisson means above this are drawn as a sum of equal smaller draws, whose
#: distribution tables stay short and do not underflow.
STEP = 8.0

#: Entries of a distribution table: P(more | mean 8) is below 1e-16.
LONGEST = 48


def repetition_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text", weights: dict[str, float] | None = None,
                     temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Per source: its number of documents and characters, ``target`` (its share of
    the mixed corpus) and ``rate`` (how often each of its documents is to appear).

    ``weights`` gives sources their target weights; sources that it lacks get 0.
    Without it a source weighs its number of characters to the power
    ``temperature``: 1 keeps the natural mix, 0 makes sources equal.  The mixed
    corpus has ``epochs`` times as many characters as ``docs``.  Rows without a
    source form one source of their own.  A source without any text is not
    weighed and keeps each document once.
    """
    size = F.coalesce(F.length(text_col), F.lit(0)).cast("double")
    per = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("documents"), F.sum(size).alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(temperature))
    else:
        weight = F.coalesce(*[F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()], F.lit(0.0))
    per = stage(per.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0)), "source-sizes")
    all_chars, all_weight = per.agg(F.sum("chars"), F.sum("weight")).first()
    target = F.col("weight") / (all_weight or 1.0)
    return per.select("source", "documents", F.col("chars").cast("long").alias("chars"), target.alias("target"),
                      F.when(F.col("chars") > 0, target * (all_chars or 0.0) * epochs / F.col("chars")).otherwise(1.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) from a hash of ``parts``, with 52 random bits."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(1 << 52)


def _distribution(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0 .. LONGEST - 1."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST - 1)), first, step, lambda s: s["sums"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0,
                copy_col: str | None = None, **options) -> DataFrame:
    """``docs`` with each row repeated by its draw, in a global random order.

    A row drawn zero times is left out, which is how a source shrinks.  All
    columns stay; ``copy_col`` names one more that numbers a row's copies from 1 (an input
    column of that name is replaced).
    Draws depend on ``seed``, the id and the text, so rows that repeat an id with
    another text draw on their own and exact repeats draw alike.  ``options`` go
    to :func:`repetition_rates`.  An empty table stays empty.
    """
    # The rates are a small table of their own; its size on disk tells the planner whether it may be broadcast.
    draws = F.greatest(F.ceil(F.col("rate") / STEP), F.lit(1)).cast("int")
    rates = stage(repetition_rates(docs, source_col, text_col, **options).select(
        F.col("source").alias("rated"), draws.alias("draws"), _distribution(F.col("rate") / draws).alias("sums")), "source-rates")
    # A row travels as one struct, so its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"))

    def count(total: Column, k: Column) -> Column:
        u = _uniform(F.col("key"), k)
        return total + F.size(F.filter("sums", lambda s: s < u))

    drawn = (rows.join(rates, F.col("source").eqNullSafe(F.col("rated")))
             .withColumn("copies", F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), count)).where("copies > 0"))
    copies = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    spread = copies.withColumn("order", F.xxhash64("key", "copy")).repartition("order").sortWithinPartitions("order")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != (copy_col or "").lower()]
    return spread.select(*kept, *([F.col("copy").alias(copy_col)] if copy_col else []))
