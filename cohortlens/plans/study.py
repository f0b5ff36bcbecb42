"""The study's derivations, from raw extracts to the analysis tables.

Each function maps DataFrames to a DataFrame and builds a lazy plan; nothing
is collected, except how many rows the safety table has at match grain.  Names
compare trimmed and lower-cased.  ``t0`` (``iron_start``) is an encounter's
first IV iron dose of any product and ``t1`` (``iron_stop``) its last.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import (
    clean_number,
    hours_between,
    norm_name,
    ntz,
    order_key,
    ratio,
    recode_chain,
    shift_time,
)
from cohortlens.operators.aggregates import sum_strict
from cohortlens.operators.episodes import infusion_runs, pair_episodes, summarize_runs
from cohortlens.operators.joins import (
    during_any,
    events_after,
    events_before,
    join_spread,
    latest_at_or_before,
    lowest_around,
    pick_row,
)
from cohortlens.operators.windows import rolling_change
from cohortlens.sources.extracts import inline_table
from cohortlens.sources.files import checkpointed

KEY = "encounter_id"
#: Copies that a task makes of the safety table's rows at match grain.
FAN_PER_TASK = 20_000_000


def name_col(column: str, cfg: StudyConfig = DEFAULT):
    """A name column for comparison: as stored when the tables are conformed,
    else trimmed and lower-cased here."""
    return F.col(column) if cfg.conformed_names else norm_name(column)


def _names(df: DataFrame, names) -> DataFrame:
    """A one-column literal table of drug names (fixed size, from the config)."""
    return inline_table(df.sparkSession, med_name=[n.strip().lower() for n in names])


# -- code sets ---------------------------------------------------------------


def class_members(med_classes: DataFrame, classes, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct drug names (trimmed, lower case) in any of the given classes."""
    wanted = [c.strip().lower() for c in classes]
    return (
        med_classes.where(norm_name("med_class").isin(wanted))
        .select(name_col("med_name", cfg).alias("med_name"))
        .where(F.col("med_name").isNotNull())
        .distinct()
    )


def drug_set(med_classes: DataFrame, names, classes, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Named drugs plus the members of the given classes, each once."""
    return _names(med_classes, names).unionByName(class_members(med_classes, classes, cfg)).distinct()


def restrict_to_drugs(meds: DataFrame, drugs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Medication rows whose normalised name is in a drug table (a semi join
    against a small dimension, broadcast by the planner's size check)."""
    return meds.withColumn("med", name_col("med", cfg)).join(
        drugs.withColumnRenamed("med_name", "med"), on="med", how="left_semi"
    )


# -- cohort and exposure -----------------------------------------------------


def index_drug_rows(meds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return meds.where(name_col("med", cfg).isin(list(cfg.index_drugs)))


def discharged_in_study(cfg: StudyConfig = DEFAULT) -> Column:
    """Whether ``discharge_ts`` lies in the study window, which is closed at both ends.
    Its end is midnight, so later times on the last day are out unless
    ``whole_end_day`` is set."""
    at = F.col("discharge_ts")
    if cfg.whole_end_day:
        return (at >= ntz(cfg.discharge_start)) & (at < ntz(datetime.combine(cfg.discharge_end, time()) + timedelta(days=1)))
    return at.between(ntz(cfg.discharge_start), ntz(cfg.discharge_end))


def at_facility(facilities) -> Column:
    return norm_name("facility").isin([f.strip().lower() for f in facilities])


def admitted_within(dates) -> Column:
    return F.to_date("admit_ts").between(*map(F.lit, dates))


def select_cohort(patients: DataFrame, meds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Encounters discharged in the study window that received an index drug, at the
    configured facilities and admission dates if there are any.  A null discharge
    time is out.
    """
    treated = index_drug_rows(meds, cfg).select(KEY).distinct()
    wanted = discharged_in_study(cfg)
    if cfg.facilities is not None:
        wanted = wanted & at_facility(cfg.facilities)
    if cfg.admitted is not None:
        wanted = wanted & admitted_within(cfg.admitted)
    return (
        patients.where(wanted)
        .join(treated, on=KEY, how="left_semi")
        .select(KEY, "fin", "admit_ts", "discharge_ts", "facility")
    )


def restrict_to_cohort(table: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of a table whose encounter is in the cohort."""
    return table.join(cohort.select(KEY), on=KEY, how="left_semi")


def all_index_doses(meds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every administration of an index drug, to whatever encounter."""
    return index_drug_rows(meds, cfg).select(KEY, "med_ts", name_col("med", cfg).alias("med"), "med_dose", "seq")


def index_doses(meds: DataFrame, cohort: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every administration of an index drug to a cohort encounter, copies kept."""
    return join_spread(all_index_doses(meds, cfg), cohort.select(KEY), [KEY], "med_ts", "left_semi")


def exposure_span(doses: DataFrame) -> DataFrame:
    """First and last index dose time per encounter, across products."""
    return doses.groupBy(KEY).agg(
        F.min("med_ts").alias("iron_start"), F.max("med_ts").alias("iron_stop")
    )


def dose_summary(doses: DataFrame) -> DataFrame:
    """Per encounter and product: total dose (null if any dose is null), number
    of doses (all rows) and mean dose, in one aggregation."""
    return (
        doses.groupBy(KEY, "med")
        .agg(sum_strict("med_dose").alias("total_iv_dose"), F.count(F.lit(1)).alias("num_doses"))
        .withColumn("iv_mg_dose", F.col("total_iv_dose") / F.col("num_doses"))
    )


def dose_anchors(doses: DataFrame) -> DataFrame:
    """Index dose rows as anchors of temporal joins (``dose_ts``)."""
    return doses.select(KEY, F.col("med_ts").alias("dose_ts"))


# -- drug signals ------------------------------------------------------------


def oral_supplement_flags(
    meds: DataFrame,
    med_classes: DataFrame,
    cohort: DataFrame,
    spans: DataFrame,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """Oral iron before the first IV dose (``<= t0``) and after the last (``> t1``).

    Oral drugs are the class members minus the index drugs; route is not
    checked.  The oral rows are first reduced to their earliest and latest time
    per encounter, so only one row per encounter meets the span.
    """
    oral = class_members(med_classes, cfg.oral_classes, cfg).where(
        ~F.col("med_name").isin(list(cfg.index_drugs))
    )
    times = (
        restrict_to_drugs(meds, oral, cfg)
        .groupBy(KEY)
        .agg(F.min("med_ts").alias("first_oral"), F.max("med_ts").alias("last_oral"))
    )
    return (
        cohort.select(KEY)
        .join(spans, on=KEY, how="left")
        .join(times, on=KEY, how="left")
        .select(
            KEY,
            F.coalesce(F.col("first_oral") <= F.col("iron_start"), F.lit(False)).alias("po_prior_to_iv"),
            F.coalesce(F.col("last_oral") > F.col("iron_stop"), F.lit(False)).alias("po_after_iv"),
        )
    )


def single_rescue_doses(meds: DataFrame, med_classes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every single dose (no event tag) of a rescue drug, to whatever encounter."""
    names, classes = cfg.rescue_spec
    single = meds.where(F.col("event_tag").isNull() & F.col("med_ts").isNotNull())
    return restrict_to_drugs(single, drug_set(med_classes, names, classes, cfg), cfg)


def antihistamine_doses(doses: DataFrame, med_classes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Those of some doses whose drug (``med``) is an antihistamine."""
    names, classes = cfg.antihistamine_spec
    return restrict_to_drugs(doses, drug_set(med_classes, names, classes, cfg), cfg)


def first_rescue_doses(
    meds: DataFrame, med_classes: DataFrame, cohort: DataFrame, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """First single dose (no event tag) of each rescue drug per encounter, over
    the whole stay; ties go to the smallest ``seq``.  An earlier dose hides
    later ones, unless ``first_rescue_only`` is off: then every dose is returned."""
    rows = single_rescue_doses(meds, med_classes, cfg)
    if not cfg.first_rescue_only:
        every = rows.select(KEY, "med", F.col("med_ts").alias("rescue_ts"), "med_dose")
        return join_spread(every, cohort.select(KEY), [KEY], "rescue_ts", "left_semi")
    first = order_key("med_ts", "seq")
    firsts = rows.groupBy(KEY, "med").agg(
        F.min("med_ts").alias("rescue_ts"), F.min_by("med_dose", first).alias("med_dose")
    )
    return restrict_to_cohort(firsts, cohort)


def _rescue_after_dose(rescue: DataFrame, doses: DataFrame, within, cfg: StudyConfig, once: bool = False) -> DataFrame:
    if once:
        instant = timedelta(microseconds=1)  # the window's ends count, those of an interval do not
        soon = dose_anchors(doses).distinct().select(
            KEY, shift_time("dose_ts", -instant).alias("_from"), shift_time("dose_ts", within + instant).alias("_to"))
        return during_any(rescue, soon, [KEY], "rescue_ts", "_from", "_to", cfg.time_bucket)
    pairs = events_after(
        rescue, dose_anchors(doses), [KEY], "rescue_ts", "dose_ts", within, cfg.time_bucket
    )
    return pairs.select(KEY, "dose_ts", "med", "med_dose", hours_between("dose_ts", "rescue_ts").alias("hours"))


def rash_signal(
    rescue: DataFrame, doses: DataFrame, med_classes: DataFrame, cfg: StudyConfig = DEFAULT, once: bool = False
) -> DataFrame:
    """First antihistamine doses within ``rash_window`` after an index dose.

    One row per (rescue row, dose row) pair, so repeated dose rows repeat.  With ``once``,
    each rescue row comes once, as it is, however many doses it follows."""
    return _rescue_after_dose(antihistamine_doses(rescue, med_classes, cfg), doses, cfg.rash_window, cfg, once)


def rescue_signal(rescue: DataFrame, doses: DataFrame, cfg: StudyConfig = DEFAULT, once: bool = False) -> DataFrame:
    """First rescue-drug doses within ``rescue_window`` after an index dose; with ``once``,
    each rescue row comes once, as it is."""
    return _rescue_after_dose(rescue, doses, cfg.rescue_window, cfg, once)


# -- pressure signal ---------------------------------------------------------


def pressor_records(meds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Charted pressor infusion records (non-null event tag), all encounters."""
    return meds.where(
        name_col("med", cfg).isin(list(cfg.pressors)) & F.col("event_tag").isNotNull() & F.col("med_ts").isNotNull()
    ).select(KEY, name_col("med", cfg).alias("med"), "med_ts", "rate", "seq")


def pressor_runs(meds: DataFrame, cfg: StudyConfig = DEFAULT, records: DataFrame | None = None) -> DataFrame:
    """Charted pressor infusion records split into continuous runs.

    Only infusion records (non-null event tag) count.  A run starts at the
    first record, after a record with rate exactly 0, or after a gap over
    ``pressor_max_gap``.  All encounters, not only the cohort.  ``records``
    may pass :func:`pressor_records` already computed (the run operator reads
    its input several times).
    """
    if records is None:
        records = pressor_records(meds, cfg)
    runs = infusion_runs(records, [KEY, "med"], "med_ts", "seq", "rate", cfg.pressor_max_gap, cfg.time_bucket)
    return summarize_runs(runs, [KEY, "med"], "med_ts").select(
        KEY, "med", "run_start", "run_stop", "num_records"
    )


def doses_on_pressor(doses: DataFrame, runs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct dose times strictly inside a pressor run of the same encounter."""
    return during_any(dose_anchors(doses).distinct(), runs, [KEY], "dose_ts", "run_start", "run_stop", cfg.time_bucket)


def systolic_readings(vitals: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Systolic pressures above the artefact cut-off."""
    return vitals.where(
        (F.col("vital") if cfg.conformed_names else F.lower(F.col("vital"))).contains("systolic")
        & (F.col("vital_result") > F.lit(cfg.sbp_artefact_max))
    ).select(KEY, "vital_ts", "vital_result")


def low_pressures(vitals: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Systolic readings below the pressure that counts as a fall."""
    return systolic_readings(vitals, cfg).where(F.col("vital_result") < F.lit(cfg.sbp_after_below))


def sbp_around_dose(vitals: DataFrame, doses: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Lowest systolic pressure before (``[t-12h, t]``) and after (``[t, t+6h]``)
    each distinct dose time.  A reading at the dose time counts on both sides."""
    at_dose = timedelta(0)
    return lowest_around(
        systolic_readings(vitals, cfg), dose_anchors(doses).distinct(), [KEY], "vital_ts", "dose_ts", "vital_result",
        {"sbp_before": (-cfg.sbp_lookback, at_dose), "sbp_after": (at_dose, cfg.sbp_lookahead)}, cfg.time_bucket)


def sbp_drop_signal(sbp: DataFrame, on_pressor: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Doses followed by a fall in pressure, except that dose while on a pressor."""
    return sbp.where(
        (F.col("sbp_before") >= F.lit(cfg.sbp_before_min)) & (F.col("sbp_after") < F.lit(cfg.sbp_after_below))
    ).join(on_pressor, on=[KEY, "dose_ts"], how="left_anti")


# -- baselines ---------------------------------------------------------------


def baseline_weight(measures: DataFrame, spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Last weight in kg at or before ``t0``; of tied rows the smallest ``seq``.
    Other units are ignored, not converted."""
    weights = measures.where(
        (name_col("measure", cfg) == "weight") & (norm_name("measure_units") == "kg")
    ).select(KEY, "measure_ts", "measure_result", "seq")
    picked = latest_at_or_before(
        weights, spans.select(KEY, "iron_start"), [KEY], "measure_ts", "iron_start",
        "measure_result", -F.col("seq"),
    )
    return picked.withColumnRenamed("measure_result", "weight")


def clean_lab_results(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Text lab results as numbers with censoring flags, one row per lab row.

    A result that is wholly a decimal number after trimming is its value; a
    leading ``<`` or ``>`` sets ``censored_low`` / ``censored_high`` and leaves
    the value null; anything else is null with both flags false.
    """
    t = F.trim(F.col("lab_result"))
    return labs.select(
        KEY,
        "lab_ts",
        name_col("lab", cfg).alias("lab"),
        clean_number(t).alias("lab_result"),
        F.coalesce(t.startswith("<"), F.lit(False)).alias("censored_low"),
        F.coalesce(t.startswith(">"), F.lit(False)).alias("censored_high"),
        "seq",
    )


def _reported(clean: DataFrame, cfg: StudyConfig) -> DataFrame:
    return clean.where(F.col("lab").isin([name for name, _ in cfg.reported_labs]))


def _wide_labs(picked: DataFrame, prefix: str, cfg: StudyConfig) -> DataFrame:
    cols = [F.col(name).alias(f"{prefix}_{suffix}") for name, suffix in cfg.reported_labs]
    return picked.select(KEY, *cols).withColumn(
        f"{prefix}_transferrin_sat", ratio(f"{prefix}_iron", f"{prefix}_tibc", 100.0)
    )


def admission_labs(clean: DataFrame, cohort: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """First result of each reported lab in the stay (even after ``t0``), wide,
    with transferrin saturation; ties go to the smallest ``seq``."""
    names = [name for name, _ in cfg.reported_labs]
    picked = pick_row(_reported(clean, cfg), [KEY], "lab_ts", "lab_result", F.col("seq"), "lab", names, earliest=True)
    return _wide_labs(restrict_to_cohort(picked, cohort), "lab_admit", cfg)


def baseline_labs(clean: DataFrame, spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Last result of each reported lab at or before ``t0``, wide, with
    transferrin saturation; ties go to the largest ``seq``."""
    names = [name for name, _ in cfg.reported_labs]
    picked = latest_at_or_before(
        _reported(clean, cfg), spans.select(KEY, "iron_start"), [KEY], "lab_ts", "iron_start",
        "lab_result", F.col("seq"), by="lab", values=names,
    )
    return _wide_labs(picked, "lab_baseline", cfg)


def rolling_lab_change(clean: DataFrame, cfg: StudyConfig = DEFAULT, lookback=None) -> DataFrame:
    """Each numeric result minus the highest result of the same encounter and
    test in the preceding ``lookback`` (closed, same-time rows included)."""
    rows = clean.where(F.col("lab_result").isNotNull()).select(KEY, "lab", "lab_ts", "seq", "lab_result")
    return rolling_change(rows, [KEY, "lab"], "lab_ts", "lab_result", lookback or cfg.hgb_lookback)


def hgb_drop(clean: DataFrame, cohort: DataFrame, spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Haemoglobin drop of ``hgb_drop_threshold`` or more within ``hgb_lookback``.

    Results are cut to ``[t0 - hgb_period, t0]`` first, then each kept result is
    compared with the highest kept result in the look-back.  One row per cohort
    encounter; false and null when no result qualifies.
    """
    hgb = clean.where((F.col("lab") == cfg.hgb_lab) & F.col("lab_result").isNotNull()).select(
        KEY, "lab_ts", "lab_result", "seq"
    )
    kept = events_before(
        hgb, spans.select(KEY, "iron_start"), [KEY], "lab_ts", "iron_start", cfg.hgb_period, cfg.time_bucket
    )
    changes = rolling_change(kept, [KEY], "lab_ts", "lab_result", cfg.hgb_lookback)
    drop = F.col("change") <= F.lit(cfg.hgb_drop_threshold)
    per = changes.groupBy(KEY).agg(
        F.bool_or(drop).alias("hgb_drop"), F.min(F.when(drop, F.col("change"))).alias("hgb_change")
    )
    return cohort.select(KEY).join(per, on=KEY, how="left").select(
        KEY, F.coalesce(F.col("hgb_drop"), F.lit(False)).alias("hgb_drop"), "hgb_change"
    )


def prior_transfusions(blood: DataFrame, spans: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Red-cell records in ``[t0 - transfusion_window, t0]``; encounters with
    none are absent."""
    prbc = blood.where(name_col("blood_prod", cfg) == cfg.transfusion_product).select(KEY, "blood_ts")
    pairs = events_before(
        prbc, spans.select(KEY, "iron_start"), [KEY], "blood_ts", "iron_start",
        cfg.transfusion_window, cfg.time_bucket,
    )
    return pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("num_prbc"))


# -- ventilation -------------------------------------------------------------


def ventilator_episodes(vent: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Start/stop events paired into episodes, open ones closed at discharge."""
    events = vent.select(KEY, "vent_ts", name_col("vent_event", cfg).alias("vent_event"), "seq")
    eps = pair_episodes(events, patients, [KEY], "vent_ts", "seq", "vent_event", "discharge_ts",
                        bucket=cfg.time_bucket)
    return eps.select(KEY, F.col("episode_start").alias("vent_start"), F.col("episode_stop").alias("vent_stop"))


def intubation_signal(episodes: DataFrame, doses: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Ventilator episodes starting within ``intubation_window`` after a dose."""
    pairs = events_after(
        episodes.select(KEY, "vent_start"), dose_anchors(doses), [KEY], "vent_start", "dose_ts",
        cfg.intubation_window, cfg.time_bucket,
    )
    return pairs.select(KEY, "dose_ts", "vent_start", hours_between("dose_ts", "vent_start").alias("hours"))


# -- outputs -----------------------------------------------------------------


def review_list(cohort: DataFrame, spans: DataFrame) -> DataFrame:
    """Account number with first and last dose time, for chart review."""
    return cohort.select(KEY, "fin").join(spans, on=KEY, how="left").select("fin", "iron_start", "iron_stop")


def merge_annotations(annotations: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Decode review-sheet indication codes and link lines to encounters by account
    number.  Encounters may share one: a line then appears once for each of them.  A
    line whose account number matches no encounter has a null ``encounter_id``.
    """
    accounts = patients.where(F.col("fin").isNotNull()).select("fin", KEY)
    lines = annotations.select(
        F.trim(F.col("fin")).alias("fin"),
        recode_chain(F.trim(F.col("indication")), cfg.indication_codes).alias("indication"),
        "comments",
    )
    return lines.join(accounts, on="fin", how="left").select(KEY, "indication", "comments")


def patients_table(demographics: DataFrame, cohort: DataFrame, weight: DataFrame) -> DataFrame:
    """The spine: one row per cohort encounter with demographics, plus weight."""
    demo = restrict_to_cohort(demographics, cohort).dropDuplicates([KEY]).drop("visit_type", "facility")
    return demo.join(weight, on=KEY, how="left").select(
        KEY, "age", "length_stay", "gender", "race", "disposition", "weight"
    )


LAB_COLUMNS = [
    f"lab_{timing}_{test}"
    for timing in ("admit", "baseline")
    for test in ("ferritin", "hgb", "iron", "tibc", "transferrin", "uibc", "transferrin_sat")
]


def labs_table(spine: DataFrame, admit: DataFrame, baseline: DataFrame, hgb: DataFrame) -> DataFrame:
    """Admission and baseline labs plus haemoglobin drop, one row per spine encounter."""
    out = (
        spine.select(KEY)
        .join(admit, on=KEY, how="left")
        .join(baseline, on=KEY, how="left")
        .join(hgb, on=KEY, how="left")
    )
    return out.select(
        KEY, *LAB_COLUMNS, F.coalesce(F.col("hgb_drop"), F.lit(False)).alias("hgb_drop"), "hgb_change"
    )


def therapy_table(spine: DataFrame, prbc: DataFrame, oral: DataFrame) -> DataFrame:
    """Prior transfusions (null, not 0, when none) and oral iron flags."""
    return (
        spine.select(KEY)
        .join(prbc, on=KEY, how="left")
        .join(oral, on=KEY, how="left")
        .select(
            KEY,
            "num_prbc",
            F.coalesce(F.col("po_prior_to_iv"), F.lit(False)).alias("po_prior_to_iv"),
            F.coalesce(F.col("po_after_iv"), F.lit(False)).alias("po_after_iv"),
        )
    )


def signal_counts(rash: DataFrame, rescue: DataFrame, sbp: DataFrame, intubation: DataFrame) -> DataFrame:
    """Per encounter, the number of rows of each safety signal, from one union
    and one aggregation (rather than four joins)."""
    tagged = (
        rash.select(KEY, F.lit(1).alias("k"))
        .unionByName(rescue.select(KEY, F.lit(2).alias("k")))
        .unionByName(sbp.select(KEY, F.lit(3).alias("k")))
        .unionByName(intubation.select(KEY, F.lit(4).alias("k")))
    )
    return tagged.groupBy(KEY).agg(
        *[F.count_if(F.col("k") == i).alias(n) for i, n in
          ((1, "n_rash"), (2, "n_rescue"), (3, "n_sbp"), (4, "n_intubation"))]
    )


def safety_table(
    spine: DataFrame, counts: DataFrame, grain: str = "encounter", fan_chunk: int = 100_000
) -> DataFrame:
    """Safety flags per spine encounter; ``anaphylaxis`` is rescue drug OR
    pressure drop OR intubation (rash is not part of it).

    ``grain="match"`` repeats each encounter's row ``a*b*c*d`` times, the
    numbers of its rash, rescue, pressure and intubation rows (0 counted as
    1): the row fan-out of joining the four signal tables in turn.
    """
    j = spine.select(KEY).join(counts, on=KEY, how="left")
    n = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("n_rash", "n_rescue", "n_sbp", "n_intubation")}
    flags = j.select(
        KEY,
        (n["n_rash"] > 0).alias("rash_med"),
        (n["n_rescue"] > 0).alias("rescue_med"),
        (n["n_sbp"] > 0).alias("sbp_drop"),
        (n["n_intubation"] > 0).alias("intubated"),
        ((n["n_rescue"] > 0) | (n["n_sbp"] > 0) | (n["n_intubation"] > 0)).alias("anaphylaxis"),
        *[F.greatest(v, F.lit(1).cast("long")).alias(f"_{k}") for k, v in n.items()],
    )
    cols = [KEY, "rash_med", "rescue_med", "sbp_drop", "intubated", "anaphylaxis"]
    if grain == "encounter":
        return flags.select(*cols)
    if grain != "match":
        raise ValueError(f"unknown grain {grain!r}")
    fan = F.col("_n_rash") * F.col("_n_rescue") * F.col("_n_sbp") * F.col("_n_intubation")
    # Expand in two steps so one encounter's large product is spread over
    # tasks: first into chunks of at most ``fan_chunk`` copies, redistributed,
    # then each chunk into its copies.  The chunks are small before they are
    # expanded, so the number of tasks is set by the copies, not by the bytes.
    fanned = checkpointed(flags.withColumn("_fan", fan))
    copies = fanned.agg(F.sum(F.col("_fan").cast("double"))).first()[0] or 0
    chunks = fanned.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_fan") - 1) / F.lit(fan_chunk))))
    )
    size = F.least(F.lit(fan_chunk).cast("long"), F.col("_fan") - F.col("_chunk") * F.lit(fan_chunk))
    return (
        chunks.repartition(1 + int(copies // FAN_PER_TASK), KEY, "_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        .select(*cols)
    )


def analysis_table(patients: DataFrame, labs: DataFrame, therapy: DataFrame, safety: DataFrame) -> DataFrame:
    """The four analysis tables side by side, one row per study patient."""
    return patients.join(labs, KEY).join(therapy, KEY).join(safety, KEY)
