"""Aggregations: strict sums, flag and frequency summaries, statistics,
histograms and key batches.

Totals that a row needs beside its group (a frequency's denominator, a global
mean) are scalar subqueries (``DataFrame.scalar``): Spark computes them once
with a partial aggregation and broadcasts the single value, so no join and no
single-partition window over raw rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import exact_quantiles


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_strict(c: Column | str) -> Column:
    """Sum that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def mean_strict(c: Column | str) -> Column:
    """Unweighted mean that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def percent(n: Column, total: Column) -> Column:
    """``n / total * 100``; null when the total is zero."""
    return F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)


def frequency_table(
    df: DataFrame,
    column: str | Column,
    label: str,
    key: str | None = None,
) -> DataFrame:
    """Count per level with the overall total and percent.

    With ``key`` the counts are distinct keys, and the total is the number of
    distinct keys overall (a key with two levels counts once in the total).
    Missing values form their own level.
    """
    measure = (lambda: F.count_distinct(F.col(key))) if key else (lambda: F.count(F.lit(1)))
    levelled = df.select(_col(column).alias(label), *([F.col(key)] if key else []))
    total = levelled.select(measure()).scalar()
    return (
        levelled.groupBy(label)
        .agg(measure().alias("n"))
        .select(label, "n", total.alias("total"))
        .withColumn("percent", percent(F.col("n"), F.col("total")))
    )


def flag_summary(df: DataFrame, flags: list[str], with_position: bool = False) -> DataFrame:
    """Per flag: true count, non-null total, missing count and percent of the
    non-null total, in one pass over the table."""
    aggs = []
    for f in flags:
        c = F.col(f)
        aggs += [
            F.count_if(c).alias(f"{f}__n"),
            F.count(c).alias(f"{f}__total"),
            F.count_if(c.isNull()).alias(f"{f}__missing"),
        ]
    wide = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("flag"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"{f}__n").alias("n"),
                    F.col(f"{f}__total").alias("total"),
                    F.col(f"{f}__missing").alias("missing"),
                )
                for i, f in enumerate(flags)
            ]
        )
    )
    out = wide.select(rows).withColumn("percent", percent(F.col("n"), F.col("total")))
    cols = ["flag", "position", "n", "total", "missing", "percent"]
    return out.select(*[c for c in cols if with_position or c != "position"])


def describe_numeric(
    df: DataFrame,
    columns: list[str],
    variable: str = "variable",
    method: str = "distributed",
    accuracy: int = 10000,
) -> DataFrame:
    """Non-missing n, mean, sample sd, min, quartiles, median, max and missing
    count of each column, one row per column (also when the table is empty).

    Quartiles interpolate linearly between order statistics.  ``method``:

    - ``"distributed"`` (default): exact, via :func:`exact_quantiles`, which
      never holds a column's values in one task.  The columns are unpivoted to
      ``(variable, value)`` and checkpointed once (to the session's checkpoint
      folder), so the statistics and the quantile steps do not recompute the
      input's plan;
    - ``"exact"``: Spark's ``percentile`` in one global aggregation (one buffer
      of distinct values per column; fine when distinct values are few);
    - ``"approx"``: ``percentile_approx``, a fixed-size sketch.
    """
    probs = [0.25, 0.5, 0.75]
    if method == "distributed":
        return _describe_distributed(df, columns, variable, probs)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        if method == "exact":
            q = F.percentile(v, probs)
        elif method == "approx":
            q = F.percentile_approx(v, probs, accuracy)
        else:
            raise ValueError(f"unknown method {method!r}")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            q.alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
            F.count_if(v.isNull()).alias(f"missing{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias(variable),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("sd"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("q1"),
            F.col(f"q{i}")[1].cast("double").alias("median"),
            F.col(f"q{i}")[2].cast("double").alias("q3"),
            F.col(f"max{i}").alias("max"),
            F.col(f"missing{i}").alias("missing"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _describe_distributed(df: DataFrame, columns: list[str], variable: str, probs) -> DataFrame:
    from cohortlens.sources.files import scratch_root

    spark = df.sparkSession
    scratch_root(spark)
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias(variable), F.col(c).cast("double").alias("value"))
                           for c in columns]))
    ).checkpoint()
    v = F.col("value")
    stats = long.groupBy(variable).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(v.isNull()).alias("missing"),
    )
    q = exact_quantiles(long, [variable], "value", probs).select(
        variable, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    names = spark.createDataFrame([(c,) for c in columns], f"{variable} string")
    zero = F.lit(0).cast("long")
    return names.join(stats, on=variable, how="left").join(q, on=variable, how="left").select(
        variable,
        F.coalesce("n", zero).alias("n"),
        "mean", "sd", "min", "q1", "median", "q3", "max",
        F.coalesce("missing", zero).alias("missing"),
    )


def describe_by(df: DataFrame, by: list[str], columns: list[str], variable: str = "variable") -> DataFrame:
    """:func:`describe_numeric` per group: one row per group and column with
    non-missing n, mean, sample sd, min, exact quartiles, max and missing count.

    The columns are unpivoted to ``(*by, variable, value)`` and checkpointed
    once; statistics are one grouped aggregation and the quartiles come from
    :func:`exact_quantiles`, so no group's values are held in one task.
    """
    from cohortlens.sources.files import scratch_root

    scratch_root(df.sparkSession)
    long = df.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(c).alias(variable), F.col(c).cast("double").alias("value"))
                           for c in columns])),
    ).checkpoint()
    keys = [*by, variable]
    v = F.col("value")
    stats = long.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count_if(v.isNull()).alias("missing"),
    )
    q = exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75]).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    return stats.join(q, on=keys, how="left").select(
        *keys, "n", "mean", "sd", "min", "q1", "median", "q3", "max", "missing"
    )


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Fixed-width bins centred on multiples of ``width``.

    With ``m`` the minimum, ``origin = w/2 + floor((m - w/2)/w) * w`` and a
    value falls in bin ``max(ceil((x - origin)/w) - 1, 0)``: bins are closed on
    the right and the lowest one on both sides.  Nulls are dropped; every bin
    from 0 to the highest used one is returned, empty ones with ``n = 0``.
    """
    w = float(width)
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    m = vals.select(F.min("x")).scalar()
    origin = F.lit(w / 2) + F.floor((m - F.lit(w / 2)) / F.lit(w)) * F.lit(w)
    binned = vals.select(
        F.greatest(F.ceil((F.col("x") - origin) / F.lit(w)) - 1, F.lit(0)).cast("long").alias("bin"),
        origin.alias("origin"),
    )
    counts = binned.groupBy("bin", "origin").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.max("bin").alias("hi"), F.first("origin").alias("origin")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("hi"))).alias("bin"), "origin"
    )
    low = F.col("origin") + F.col("bin") * F.lit(w)
    return (
        span.join(counts.drop("origin"), on="bin", how="left")
        .select(
            (low + F.lit(w / 2)).alias("bin_center"),
            low.alias("bin_low"),
            (low + F.lit(w)).alias("bin_high"),
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
        )
    )


def key_batches(df: DataFrame, key: str, n_batches: int, bucket: Column | None = None) -> DataFrame:
    """Split distinct keys into batches of ``;``-joined, sorted key lists.

    The batch of a key is ``pmod(xxhash64(key), n)`` unless the caller passes a
    bucket expression.  Each batch's list is built by one task, so a batch
    should stay a size that fits a follow-up extract's key list.
    """
    b = bucket if bucket is not None else F.pmod(F.xxhash64(F.col(key)), F.lit(n_batches))
    return (
        df.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
        .groupBy(b.cast("int").alias("batch"))
        .agg(F.array_join(F.sort_array(F.collect_list(F.col(key))), ";").alias("keys"))
    )


def baseline_table(df: DataFrame, continuous: list[str], categorical: list[str]) -> DataFrame:
    """Count, mean and sd per number, level counts and percents per category.

    Rows: ``n`` (all rows), one per continuous variable (non-null n, mean,
    sample sd) and one per non-null level of each categorical variable (n and
    percent of that variable's non-null count).
    """
    cont = df.agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count(F.col(c)).alias(f"{c}__n") for c in continuous],
        *[F.avg(F.col(c)).alias(f"{c}__mean") for c in continuous],
        *[F.stddev_samp(F.col(c)).alias(f"{c}__sd") for c in continuous],
    )
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = [F.struct(F.lit("n").alias("variable"), null_s.alias("level"), F.col("n_all").alias("n"),
                     null_d.alias("percent"), null_d.alias("mean"), null_d.alias("sd"))]
    rows += [
        F.struct(F.lit(c).alias("variable"), null_s.alias("level"), F.col(f"{c}__n").alias("n"),
                 null_d.alias("percent"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("sd"))
        for c in continuous
    ]
    head = cont.select(F.inline(F.array(*rows)))
    levels = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level"))
                           for c in categorical]))
    ).where(F.col("level").isNotNull())
    counted = levels.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the aggregated levels only (a few rows per variable).
    cat = counted.select(
        "variable",
        "level",
        "n",
        percent(F.col("n"), F.sum("n").over(Window.partitionBy("variable"))).alias("percent"),
        null_d.alias("mean"),
        null_d.alias("sd"),
    )
    return head.unionByName(cat)


def row_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row on how a table changed: ``rows_before``, ``rows_after``, and ``rows_added``
    and ``rows_removed``, the rows that only one state has.

    Of a row that is more frequent in one state the surplus counts.  Nulls are equal.
    Rows that differ only in doubles, by no more than ``tolerance`` of their size, are equal:
    a sum may come out differently when it is taken again.  That holds for tables whose
    other columns identify a row.
    """
    doubles = [f.name for f in before.schema.fields if f.dataType.typeName() == "double"]
    others = [c for c in before.columns if c not in doubles]
    states = before.select("*", F.lit(1).alias("_b"), F.lit(0).alias("_a")).union(after.select(*before.columns, F.lit(0), F.lit(1)))
    rows = states.groupBy(*before.columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))

    more = lambda x, y: F.greatest(x - y, F.lit(0))
    b, a = F.col("_b"), F.col("_a")
    near = F.lit(True)
    for c in doubles:
        changed = F.when(a != b, F.col(c))
        low, high = F.min(changed), F.max(changed)
        near = near & F.coalesce((low == high) | (high - low <= F.greatest(F.abs(low), F.abs(high)) * tolerance), F.lit(True))
    alike = rows.groupBy(*others, *[F.col(c).isNull().alias(f"_null_{c}") for c in doubles]).agg(
        F.sum("_b").alias("_b"), F.sum("_a").alias("_a"), F.sum(more(a, b)).alias("_added"), F.sum(more(b, a)).alias("_removed"),
        (near if doubles else F.first(near)).alias("_near"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    return alike.agg(
        total("_b", "rows_before"), total("_a", "rows_after"),
        total(F.when(F.col("_near"), more(a, b)).otherwise(F.col("_added")), "rows_added"),
        total(F.when(F.col("_near"), more(b, a)).otherwise(F.col("_removed")), "rows_removed"))
