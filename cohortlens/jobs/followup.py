"""Jobs returning one table of the follow-up questions."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.jobs.publish import publish_table, published_or_default
from cohortlens.plans import committee, followup, reports
from cohortlens.plans import study as d
from cohortlens.plans.runner import Study
from cohortlens.sources import files
from cohortlens.sources.files import checkpointed
from cohortlens.sources.sinks import write_csv


def product_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters given several IV iron products, in order, with the hours between."""
    return followup.product_switches(Study(spark, source_dir).doses)


def doses_per_hospital_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """IV iron doses per encounter, product and day of the stay."""
    study = Study(spark, source_dir, staged=True)
    return followup.doses_per_hospital_day(study.doses, study.cohort)


def hgb_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in haemoglobin after IV iron."""
    study = Study(spark, source_dir, staged=True)
    return followup.hgb_response(study.clean_labs, study.doses, study.spans, study.raw("blood"))


def cohort_attrition(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Admissions that each study criterion removes; those that pass all of them are
    written as a new published version of the cohort table."""
    study = Study(spark, source_dir)
    tested, names = followup.criteria(study.raw("patients"), study.raw("meds"), study.raw("demographics"))
    passed = tested.where(reduce(and_, [F.col(n) for n in names])).drop(*names)
    publish_table(spark, passed, published_or_default(spark, output_dir, "cohort", source_dir), "cohort")
    return followup.cohort_attrition(tested, names)


def review_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of the chart review per account number."""
    study = Study(spark, source_dir)
    return followup.review_reconciliation(study.cohort, study.raw("annotations"), study.raw("patients"))


def committee_figures(spark: SparkSession, source_dir: str, display_names: dict[str, str] | None = None) -> DataFrame:
    """Bars of the committee report's figures, in chart order."""
    study = Study(spark, source_dir)
    return followup.committee_figures(
        reports.peer_utilization(study.raw("peer_totals")), reports.peer_duration(study.raw("peer_totals")),
        reports.peer_top5_lines(study.raw("peer_service")), reports.regrouped_indications(study.indications), display_names)


def committee_tables(spark: SparkSession, source_dir: str, display_names: dict[str, str] | None = None) -> DataFrame:
    """Tables of the committee report, lines sorted and figures rounded as printed."""
    study = Study(spark, source_dir, staged=True)
    for name in ("patients", "labs", "therapy"):  # several tables each are made from these
        study.replace(name, checkpointed(getattr(study, name)))
    return committee.committee_tables({
        "demographics_baseline": reports.demographics_baseline(study.patients), "demographics_continuous": reports.demographics_continuous(study.patients),
        "deficiency_rates": reports.deficiency_rates(study.labs),
        "transfusion_rate_by_indication": reports.transfusion_rate_by_indication(study.indications, study.therapy),
        "product_share": reports.product_share(study.dosing), "dosing_statistics": reports.dosing_statistics(study.dosing, study.patients),
        "oral_supplement_rates": reports.oral_supplement_rates(study.therapy), "safety_rates": reports.safety_rates(study.safety)}, display_names)


def iron_use_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """IV iron use per facility and month of discharge, with subtotals."""
    study = Study(spark, source_dir)
    return followup.iron_use_by_month(study.raw("patients"), study.raw("meds"))


def reaction_timelines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Everything charted around the IV iron doses of encounters with possible anaphylaxis;
    also written as CSV with a header, for reviewers."""
    study = Study(spark, source_dir, staged=True)
    kept = {"meds": ("med_ts", "med", "med_dose", "event_tag"), "vitals": ("vital_ts", "vital", "vital_result", None), "labs": ("lab_ts", "lab", None, "lab_result"),
            "blood": ("blood_ts", "blood_prod", None, None), "vent": ("vent_ts", "vent_event", None, None)}
    column = lambda name, kind: F.col(name) if name else F.lit(None).cast(kind)
    events = {table: study.raw(table).select(
        d.KEY, "seq", F.col(ts).alias("event_ts"), d.name_col(name).alias("name"), column(number, "double").alias("number"), column(text, "string").alias("text"))
        for table, (ts, name, number, text) in kept.items()}
    flagged = checkpointed(study.safety.where("anaphylaxis").select(d.KEY))
    timelines = checkpointed(followup.reaction_timelines(flagged, study.doses, events))
    out = output_dir or files.default_output(spark, "reaction_timelines", source_dir)
    write_csv(timelines, f"{out}/versions/{files.new_version_name()}/reaction_timelines.csv")
    return timelines


def safety_sensitivity(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Safety rates with and without discharges later on the study's last day, and after
    the first or after every dose of a rescue drug."""
    study = Study(spark, source_dir, replace(cfg, whole_end_day=True), staged=True)
    every = d.first_rescue_doses(study.raw("meds"), study.raw("med_classes"), study.cohort, replace(study.cfg, first_rescue_only=False))
    usual = study.cohort.select(d.KEY, d.discharged_in_study(cfg).alias("usual"))
    return followup.safety_sensitivity(usual.join(study.raw("demographics"), d.KEY, "left_semi"), {
        "rash_med": study.rash, "rescue_med": study.rescue, "sbp_drop": study.sbp_drop, "intubated": study.intubation,
        "rash_med_every": d.rash_signal(every, study.doses, study.raw("med_classes"), study.cfg, once=True),
        "rescue_med_every": d.rescue_signal(every, study.doses, study.cfg, once=True)})


def signals_before_and_after(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Encounters with reaction signs just before and just after the first IV iron dose."""
    study = Study(spark, source_dir, cfg, staged=True)
    widths = {"antihistamine": cfg.rash_window, "rescue": cfg.rescue_window, "low_pressure": cfg.rescue_window, "ventilation": cfg.intubation_window}
    signs = {name: (*found, widths[name]) for name, found in study.reaction_signs.items()}
    return followup.signals_before_and_after(study.cohort.join(study.spans, d.KEY), signs, cfg)
