"""Which drugs are followed by reactions, how products compare, and in which order
drugs are given."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, SAFETY_FLAGS, StudyConfig
from cohortlens.functions import shift_time, time_bucket
from cohortlens.operators.aggregates import percent
from cohortlens.operators.fitting import class_chances, gamma_prior
from cohortlens.operators.pathways import frequent_orders
from cohortlens.plans.study import KEY, class_members, index_drug_rows, name_col, restrict_to_cohort, restrict_to_drugs, single_rescue_doses
from cohortlens.sources.files import checkpointed

#: Encounters that a task goes through in each round of fitting a model.
FIT_PER_TASK = 20_000


def doses_followed(doses: DataFrame, reactions: dict[str, tuple[DataFrame, str]], within: timedelta) -> DataFrame:
    """``doses`` with a boolean per reaction: whether the encounter has one from ``med_ts`` to
    ``within`` later, both ends included.

    Time is cut into buckets as wide as the window.  A dose then needs only the last
    reaction in its own bucket and the first one in the next, however many there are.
    """
    bucket = "_time_bucket"
    rows = reduce(DataFrame.union, [df.select(KEY, F.lit(name).alias("_kind"), F.col(ts).alias("_ts"), time_bucket(ts, within).alias(bucket))
                                    for name, (df, ts) in reactions.items()])
    none = F.lit(None).cast("timestamp_ntz")
    sides = rows.select(KEY, bucket, "_kind", F.col("_ts").alias("_own"), none.alias("_next")).union(
        rows.select(KEY, F.col(bucket) - 1, "_kind", none, F.col("_ts")))
    marks = sides.groupBy(KEY, bucket).agg(
        *[F.max(F.when(F.col("_kind") == r, F.col("_own"))).alias(f"_last_{r}") for r in reactions],
        *[F.min(F.when(F.col("_kind") == r, F.col("_next"))).alias(f"_first_{r}") for r in reactions])
    joined = doses.withColumn(bucket, time_bucket("med_ts", within)).join(marks, [KEY, bucket], "left")
    no = F.lit(False)
    followed = [(F.coalesce(F.col(f"_last_{r}") >= F.col("med_ts"), no) | F.coalesce(F.col(f"_first_{r}") <= shift_time("med_ts", within), no)).alias(r) for r in reactions]
    return joined.select(*doses.columns, *followed)


def drug_reaction_signals(meds: DataFrame, reactions: dict[str, tuple[DataFrame, str]], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per drug and reaction, how many single doses are followed by it, against the number
    expected if all drugs were alike.  ``shrunken_ratio`` draws ratios of rare drugs
    towards 1, as far as the scatter of all drugs' ratios suggests; it is 1 if they do not
    scatter more than by chance."""
    doses = meds.where("event_tag is null").select(KEY, name_col("med", cfg).alias("med"), "med_ts", "seq").distinct()
    per = doses_followed(doses, reactions, cfg.rescue_window).groupBy("med").agg(F.count("*").alias("doses"), *[F.count_if(r).alias(r) for r in reactions])
    long = per.select("med", "doses", F.inline(F.array(*[F.struct(F.lit(r).alias("reaction"), F.col(r).alias("followed")) for r in reactions])))
    long = checkpointed(long)
    totals = long.groupBy("reaction").agg(F.sum("doses").alias("_doses"), F.sum("followed").alias("_followed"))
    counted = checkpointed(long.join(totals, "reaction").withColumn("expected", F.col("doses") * F.col("_followed") / F.col("_doses")))
    shrunken = F.lit(1.0)
    for r in reactions:
        if prior := gamma_prior(counted.where(F.col("reaction") == r), "followed", "expected"):
            a, b = prior
            shrunken = F.when(F.col("reaction") == r, (F.col("followed") + a) / (F.col("expected") + b)).otherwise(shrunken)
    known = F.col("expected") > 0
    return counted.select("med", "reaction", "doses", "followed", "expected", F.when(known, F.col("followed") / F.col("expected")).alias("ratio"),
                          F.when(known, shrunken).alias("shrunken_ratio"))


def _features(rows: DataFrame, numbers: list[str], levels: list[str]) -> DataFrame:
    """``rows`` with an array column ``x``: 1, the standardised numbers (the mean for nulls) and
    a 0/1 column per value of each text column, null being a value."""
    means = rows.agg(*[F.avg(c).alias(c) for c in numbers]).first()
    filled = {c: F.coalesce(F.col(c), F.lit(means[c])).cast("double") for c in numbers}
    spreads = rows.agg(*[F.stddev_samp(v).alias(c) for c, v in filled.items()]).first()
    parts = [F.lit(1.0)] + [(v - means[c]) / spreads[c] if spreads[c] else F.lit(0.0) for c, v in filled.items()]
    for c in levels:
        parts += [F.col(c).eqNullSafe(F.lit(r[0])).cast("double") for r in rows.select(c).distinct().orderBy(c).collect()]
    return rows.withColumn("x", F.array(*parts))


def adjusted_safety_rates(patients: DataFrame, dosing: DataFrame, stays: DataFrame, safety: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Safety rates per product among encounters given just one, as they are and after
    levelling out who got which product.

    A logistic model of age, weight, gender, race and facility gives each encounter's chance
    of each product.  An encounter counts in inverse proportion to its chance of the product
    it got, so that those given a product stand for all.
    """
    one = dosing.groupBy(KEY).agg(F.count("*").alias("_products"), F.min("med").alias("med")).where("_products = 1").select(KEY, "med")
    rows = checkpointed(patients.join(one, KEY).join(stays.select(KEY, "facility"), KEY).join(safety, KEY))
    products = [r.med for r in rows.select("med").distinct().orderBy("med").collect()]
    weighed = rows.withColumn("share", F.lit(1.0))
    if len(products) > 1:
        number = F.array_position(F.array(*map(F.lit, products)), F.col("med")).cast("int") - 1
        known = _features(rows, ["age", "weight"], ["gender", "race", "facility"]).select("med", number.alias("got"), "x", *SAFETY_FLAGS)
        # The rows have few bytes for the work they take, so their number sets that of the tasks.
        known = checkpointed(known.repartition(1 + rows.count() // FIT_PER_TASK))
        chances = class_chances(known, "x", "got", len(products), penalty)

        def shares(batches):
            for batch in batches:
                x = np.array(batch.column("x").to_pylist(), float).reshape(len(batch), -1)
                if len(batch):
                    share = 1 / chances(x)[np.arange(len(batch)), batch.column("got").to_numpy()]
                    yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("med", *SAFETY_FLAGS)] + [pa.array(share)], ["med", *SAFETY_FLAGS, "share"])

        weighed = known.mapInArrow(shares, ", ".join(["med string", *[f"{f} boolean" for f in SAFETY_FLAGS], "share double"]))
    flags = F.inline(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("_shown")) for f in SAFETY_FLAGS]))
    return weighed.select("med", "share", flags).groupBy("med", "flag").agg(
        F.count("*").alias("encounters"), percent(F.count_if("_shown"), F.count("*")).alias("percent"),
        percent(F.sum(F.when(F.col("_shown"), F.col("share")).otherwise(0.0)), F.sum("share")).alias("adjusted_percent"))


def treatment_pathways(meds: DataFrame, med_classes: DataFrame, cohort: DataFrame, min_percent: float = 1.0, min_encounters: int = 5,
                       cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Orders in which at least ``min_percent`` of the cohort, and ``min_encounters``, get
    different iron products and rescue drugs."""
    single = meds.where("event_tag is null")
    columns = [KEY, "med", "med_ts"]
    iron = index_drug_rows(single, cfg).withColumn("med", name_col("med", cfg)).select(*columns)
    oral = restrict_to_drugs(single, class_members(med_classes, cfg.oral_classes, cfg), cfg).select(*columns)
    doses = iron.union(oral).union(single_rescue_doses(meds, med_classes, cfg).select(*columns))
    total = cohort.count()
    least = max(min_encounters, int(-(-min_percent * total // 100)), 1)
    paths = frequent_orders(restrict_to_cohort(doses, cohort), KEY, "med", "med_ts", least)
    return paths.select(F.array_join("path", " > ").alias("pathway"), F.size("path").alias("length"), F.col("n").alias("encounters"),
                        percent(F.col("n"), F.lit(total)).alias("percent"))
