"""Jobs returning one derived table of the study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.jobs.publish import publish_table, published_or_default
from cohortlens.operators.aggregates import key_batches
from cohortlens.plans import study as d
from cohortlens.plans.runner import Study


def select_cohort(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Encounters discharged in the study window that received IV iron."""
    return Study(spark, source_dir, cfg).cohort


def cohort_key_batches(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The cohort's encounter ids as ``n`` batches of ``;``-joined key lists."""
    return key_batches(Study(spark, source_dir).cohort, d.KEY, n)


def class_members(spark: SparkSession, source_dir: str, classes=("iron products",)) -> DataFrame:
    """Drug names in any of the given classes."""
    return d.class_members(Study(spark, source_dir).raw("med_classes"), classes)


def clean_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results as numbers with censoring flags."""
    return Study(spark, source_dir).clean_labs


def index_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every administration of an index drug to a cohort encounter, copies kept."""
    return Study(spark, source_dir).doses


def exposure_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last index dose time per encounter, across products."""
    return Study(spark, source_dir).spans


def dose_summary(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dosing table (per encounter and product: total, count and
    mean dose) as a new published version and return it."""
    out = published_or_default(spark, output_dir, "dosing", source_dir)
    return publish_table(spark, Study(spark, source_dir).dosing, out, "dosing")


def oral_supplement_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oral iron before the first IV dose (``<= t0``) and after the last (``> t1``)."""
    return Study(spark, source_dir, staged=True).oral_flags


def first_rescue_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """First single dose (no event tag) of each rescue drug per encounter, over the whole stay; ties
    go to the smallest ``seq``. An earlier dose hides later ones."""
    return Study(spark, source_dir).rescue_doses


def rash_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """First antihistamine doses within ``rash_window`` after an index dose."""
    return Study(spark, source_dir, staged=True).rash


def rescue_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """First rescue-drug doses within ``rescue_window`` after an index dose."""
    return Study(spark, source_dir, staged=True).rescue


def pressor_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charted pressor infusion records split into continuous runs."""
    return Study(spark, source_dir, staged=True).pressor_runs


def doses_on_pressor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct dose times strictly inside a pressor run of the same encounter."""
    return Study(spark, source_dir, staged=True).on_pressor


def sbp_around_dose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest systolic pressure before (``[t-12h, t]``) and after (``[t, t+6h]``) each distinct dose
    time, from one range join over ``[t-12h, t+6h]``. A reading at the dose time counts on both
    sides."""
    return Study(spark, source_dir).sbp


def sbp_drop_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses followed by a fall in pressure, except that dose while on a pressor."""
    return Study(spark, source_dir, staged=True).sbp_drop


def baseline_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last weight in kg at or before ``t0``; of tied rows the smallest ``seq``. Other units are
    ignored, not converted."""
    return Study(spark, source_dir).weight


def hgb_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Haemoglobin drop of ``hgb_drop_threshold`` or more within ``hgb_lookback``."""
    return Study(spark, source_dir, staged=True).hgb


def rolling_lab_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numeric lab result's change from the 48-hour running maximum."""
    return d.rolling_lab_change(Study(spark, source_dir).clean_labs)


def admission_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """First result of each reported lab in the stay (even after ``t0``), wide, with transferrin
    saturation; ties go to the smallest ``seq``."""
    return Study(spark, source_dir).admit_labs


def baseline_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last result of each reported lab at or before ``t0``, wide, with transferrin saturation; ties
    go to the largest ``seq``."""
    return Study(spark, source_dir).baseline_labs


def prior_transfusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red-cell records in ``[t0 - transfusion_window, t0]``; encounters with none are absent."""
    return Study(spark, source_dir).prbc


def ventilator_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start/stop events paired into episodes, open ones closed at discharge."""
    return Study(spark, source_dir).vent_episodes


def intubation_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ventilator episodes starting within ``intubation_window`` after a dose."""
    return Study(spark, source_dir).intubation


def merge_annotations(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the indications table (decoded review lines linked to
    encounters) as a new published version and return it."""
    out = published_or_default(spark, output_dir, "indications", source_dir)
    return publish_table(spark, Study(spark, source_dir).indications, out, "indications")


def patients_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the patients table (the study spine) as a new published version
    and return it."""
    out = published_or_default(spark, output_dir, "patients", source_dir)
    return publish_table(spark, Study(spark, source_dir, staged=True).patients, out, "patients")


def labs_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the labs table as a new published version and return it."""
    out = published_or_default(spark, output_dir, "labs", source_dir)
    return publish_table(spark, Study(spark, source_dir, staged=True).labs, out, "labs")


def therapy_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the therapy table as a new published version and return it."""
    out = published_or_default(spark, output_dir, "therapy", source_dir)
    return publish_table(spark, Study(spark, source_dir, staged=True).therapy, out, "therapy")


def safety_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the safety table as a new published version and return it."""
    out = published_or_default(spark, output_dir, "safety", source_dir)
    return publish_table(spark, Study(spark, source_dir, staged=True).safety, out, "safety")


def safety_table_match_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The safety table repeated at the row grain of joining the four signal tables in turn (the
    product of the signal counts, each at least 1)."""
    return Study(spark, source_dir, staged=True).safety_match
