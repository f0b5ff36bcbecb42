"""Jobs returning one table of the study's outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans import comparisons, outcomes
from cohortlens.plans import study as d
from cohortlens.plans.runner import Study


def time_to_reaction(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Share of study encounters still free of each reaction sign, by time since IV iron."""
    study = Study(spark, source_dir, cfg, staged=True)
    return outcomes.time_to_reaction(study.cohort.join(study.spans, d.KEY), study.reaction_signs)


def matched_controls(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The most alike encounter without IV iron for each study encounter."""
    study = Study(spark, source_dir, cfg, staged=True)
    return outcomes.matched_controls(study.cohort, study.raw("patients"), study.raw("meds"), study.raw("demographics"), study.clean_labs, cfg)


def hours_under_support(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hours per encounter on pressors and ventilators."""
    study = Study(spark, source_dir, cfg, staged=True)
    return outcomes.hours_under_support(study.pressor_runs, study.vent_episodes, cfg)


def misspelled_drugs(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Charted drug names that no list knows, with the names they probably stand for."""
    study = Study(spark, source_dir)
    return outcomes.misspelled_drugs(study.raw("meds"), study.raw("med_classes"), max_distance)


def safety_rate_intervals(spark: SparkSession, source_dir: str, redraws: int = 20_000) -> DataFrame:
    """95% confidence intervals of the safety rates."""
    return outcomes.safety_rate_intervals(Study(spark, source_dir, staged=True).safety, redraws)


def drug_reaction_signals(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Drugs that are followed by a reaction more often than expected."""
    study = Study(spark, source_dir, cfg)
    reactions = {name: study.reaction_signs[name] for name in ("low_pressure", "ventilation")}
    return comparisons.drug_reaction_signals(study.raw("meds"), reactions, cfg)


def adjusted_safety_rates(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Safety rates per product after levelling out differences between their patients."""
    study = Study(spark, source_dir, cfg, staged=True)
    return comparisons.adjusted_safety_rates(study.patients, study.dosing, study.cohort, study.safety)


def treatment_pathways(spark: SparkSession, source_dir: str, min_percent: float = 1.0, min_encounters: int = 5, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Frequent orders of iron products and rescue drugs within a stay."""
    study = Study(spark, source_dir, cfg, staged=True)
    return comparisons.treatment_pathways(study.raw("meds"), study.raw("med_classes"), study.cohort, min_percent, min_encounters, cfg)
