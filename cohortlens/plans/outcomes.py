"""Outcomes of the study that need more than counting: time to a reaction, controls
without the drug, hours of organ support, uncertainty of the safety rates."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, SAFETY_FLAGS, StudyConfig
from cohortlens.functions import epoch_micros, norm_name, order_key
from cohortlens.functions.time import MICROS_PER_HOUR, micros
from cohortlens.operators.coverage import covered_time
from cohortlens.operators.joins import join_spread
from cohortlens.operators.matching import match_nearest
from cohortlens.operators.similar_names import nearest_names
from cohortlens.operators.survival import event_free_curve
from cohortlens.plans.study import KEY, discharged_in_study, index_drug_rows, name_col


def time_to_reaction(stays: DataFrame, events: dict[str, tuple[DataFrame, str]], bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Share of encounters still free of each sign by time since the first IV iron dose.

    ``stays`` has ``iron_start`` and ``discharge_ts`` per encounter; ``events`` gives each
    signal's rows and their time column.  An encounter is followed until its first event
    at or after the dose, else until discharge; one discharged before the dose is left out.
    """
    known = stays.where(F.col("discharge_ts") >= F.col("iron_start")).select(KEY, "iron_start", "discharge_ts")
    rows = reduce(DataFrame.union, [df.select(KEY, F.lit(s).alias("signal"), F.col(ts).alias("_ts")) for s, (df, ts) in events.items()])
    firsts = join_spread(rows, known, [KEY], "_ts").where("_ts between iron_start and discharge_ts").groupBy(KEY, "signal").agg(F.min("_ts").alias("_first"))
    each = known.withColumn("signal", F.explode(F.array(*[F.lit(s) for s in events])))
    followed = each.join(firsts, [KEY, "signal"], "left").select(
        "signal", F.col("_first").isNotNull().alias("_event"), (epoch_micros(F.coalesce("_first", "discharge_ts")) - epoch_micros("iron_start")).alias("elapsed_us"))
    curve = event_free_curve(followed, "signal", "elapsed_us", F.col("_event"), micros(bucket))
    return curve.select("signal", "elapsed_us", (F.col("elapsed_us") / MICROS_PER_HOUR).alias("hours"), "at_risk", "events", "event_free", "std_error")


def matched_controls(cohort: DataFrame, patients: DataFrame, meds: DataFrame, demographics: DataFrame, clean_labs: DataFrame,
                     cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For each cohort encounter the encounter without IV iron that was admitted nearest in
    time, of the same facility, ten-year age band and whole-number haemoglobin.

    A control serves once; the nearest pairs are granted first.  Haemoglobin is the first
    numeric result of the stay.  An encounter without an age or haemoglobin gets no control.
    """
    untreated = patients.where(discharged_in_study(cfg)).join(index_drug_rows(meds, cfg).select(KEY).distinct(), KEY, "left_anti")
    ages = demographics.groupBy(KEY).agg(F.max("age").alias("age"))  # repeated rows are copies
    hgb = (clean_labs.where((F.col("lab") == cfg.hgb_lab) & F.col("lab_result").isNotNull())
           .groupBy(KEY).agg(F.min_by("lab_result", order_key("lab_ts", "seq")).alias("hgb")))
    stay = [KEY, "facility", "admit_ts"]
    both = cohort.select(*stay, F.lit(True).alias("is_case")).union(untreated.select(*stay, F.lit(False)))
    alike = F.concat_ws("|", norm_name("facility"), F.floor(F.col("age") / 10), F.floor("hgb"))
    members = both.join(ages, KEY).join(hgb, KEY).where("age is not null").select(
        alike.alias("group"), F.col(KEY).alias("id"), "is_case", epoch_micros("admit_ts").alias("at"))
    pairs = match_nearest(members).select(F.col("id").alias(KEY), F.col("partner").alias("control_id"))
    admitted = patients.select(F.col(KEY).alias("control_id"), F.col("admit_ts").alias("_control_ts"))
    gap = F.abs(epoch_micros("admit_ts") - epoch_micros("_control_ts")) / MICROS_PER_HOUR
    return cohort.select(KEY, "admit_ts").join(pairs.join(admitted, "control_id"), KEY, "left").select(KEY, "control_id", gap.alias("gap_hours"))


def hours_under_support(runs: DataFrame, episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hours per encounter on a pressor, on a ventilator, on either and on both, overlaps
    counted once, and the number of unbroken ``periods`` under support."""
    spans = runs.select(KEY, F.lit("pressor").alias("kind"), F.col("run_start").alias("start"), F.col("run_stop").alias("stop")).union(
        episodes.select(KEY, F.lit("ventilator"), "vent_start", "vent_stop"))
    covered = covered_time(spans, [KEY], "kind", ["pressor", "ventilator"], "start", "stop", cfg.time_bucket)
    names = {"pressor": "pressor_hours", "ventilator": "ventilator_hours", "any": "support_hours", "every": "both_hours"}
    return covered.select(KEY, *[(F.col(c) / MICROS_PER_HOUR).alias(name) for c, name in names.items()], "periods")


def misspelled_drugs(meds: DataFrame, med_classes: DataFrame, max_distance: int = 2, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Charted drug names that are not listed, with the nearest listed names within
    ``max_distance`` edits and the records and encounters affected."""
    listed = med_classes.select(name_col("med_name", cfg).alias("listed_name")).distinct()
    # An encounter's records are counted first, so that a common name meets few rows.
    per = meds.groupBy(name_col("med", cfg).alias("charted_name"), KEY).agg(F.count("*").alias("_rows"))
    charted = per.groupBy("charted_name").agg(F.sum("_rows").alias("num_rows"), F.count("*").alias("encounters"))
    unknown = charted.join(listed, F.col("charted_name") == F.col("listed_name"), "left_anti")
    near = nearest_names(unknown, listed, "charted_name", "listed_name", max_distance)
    return near.join(unknown, "charted_name").select("charted_name", "listed_name", "distance", "num_rows", "encounters")


def safety_rate_intervals(safety: DataFrame, redraws: int = 20_000, level: float = 0.95, seed: int = 1) -> DataFrame:
    """Safety rates with the interval that holds ``level`` of the rates found when the
    study's encounters are drawn again at random, with replacement.

    Encounters with the same flags are alike to a redraw, so Spark counts the few
    combinations of flags, and each redraw deals all its encounters to these.
    """
    combinations = safety.groupBy(*SAFETY_FLAGS).count().collect()
    counts = np.array([r["count"] for r in combinations], np.int64)
    total = int(counts.sum())
    draws = np.random.default_rng(seed).multinomial(total, counts / total, size=redraws) if total else None
    rows = []
    for flag in SAFETY_FLAGS:
        shown = np.array([bool(r[flag]) for r in combinations], bool)
        n = int(counts[shown].sum())
        if not total:
            rows.append((flag, n, total, None, None, None))
            continue
        tail = (1 - level) / 2
        low, high = np.quantile(draws[:, shown].sum(axis=1), [tail, 1 - tail], method="inverted_cdf")
        rows.append((flag, n, total, *[float(x) / total * 100 for x in (n, low, high)]))
    return safety.sparkSession.createDataFrame(rows, "flag string, n long, total long, percent double, lower double, upper double")
