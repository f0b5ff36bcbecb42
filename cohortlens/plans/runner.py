"""Wiring of the study: which derivation feeds which.

:class:`Study` holds a table catalog and a configuration and builds each
derived DataFrame once (as a lazy plan), so report queries and the full build
share one definition of the cohort, the doses and every signal.  Building a
property runs nothing; Spark executes when a result is written or collected.

A query that combines several derivations meets the cohort, its index doses
and their exposure spans many times, each with different column pruning, so
Spark cannot reuse one exchange for them and would scan the medication extract
once per use; the pressor-run operator likewise reads its infusion records
several times.  ``Study(..., staged=True)`` computes those shared tables once,
on first use, and cuts their lineage with a reliable checkpoint to the
session's checkpoint folder; everything after reads the checkpointed rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans import study as d
from cohortlens.sources.catalog import Catalog
from cohortlens.sources.files import checkpointed


class Study:
    """All derived tables of one study over one folder of extracts."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                 catalog: Catalog | None = None, staged: bool = False):
        self.spark = spark
        self.cfg = cfg
        self.catalog = catalog or Catalog(spark, source_dir)
        self.staged = staged

    def raw(self, name: str) -> DataFrame:
        return self.catalog.table(name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for instance a written and re-read table) for a derived
        table; later derivations build on it instead of recomputing it."""
        self.__dict__[name] = df

    def _shared(self, df: DataFrame) -> DataFrame:
        """A table many derivations read: checkpointed once when staged."""
        return checkpointed(df) if self.staged else df

    def _per_encounter(self, summary) -> DataFrame:
        """A summary of the index doses per encounter.  Unless the cohort's doses are
        there already, all doses are reduced first and then meet the cohort, so a
        long stay's many doses are never joined."""
        if self.staged or "doses" in self.__dict__:
            return summary(self.doses)
        return d.restrict_to_cohort(summary(d.all_index_doses(self.raw("meds"), self.cfg)), self.cohort)

    # -- cohort and exposure
    @cached_property
    def cohort(self) -> DataFrame:
        return self._shared(d.select_cohort(self.raw("patients"), self.raw("meds"), self.cfg))

    @cached_property
    def doses(self) -> DataFrame:
        return self._shared(d.index_doses(self.raw("meds"), self.cohort, self.cfg))

    @cached_property
    def spans(self) -> DataFrame:
        return self._shared(self._per_encounter(d.exposure_span))

    @cached_property
    def dosing(self) -> DataFrame:
        return self._per_encounter(d.dose_summary)

    # -- drug signals
    @cached_property
    def oral_flags(self) -> DataFrame:
        return d.oral_supplement_flags(self.raw("meds"), self.raw("med_classes"), self.cohort, self.spans, self.cfg)

    @cached_property
    def rescue_doses(self) -> DataFrame:
        return d.first_rescue_doses(self.raw("meds"), self.raw("med_classes"), self.cohort, self.cfg)

    @cached_property
    def rash(self) -> DataFrame:
        return d.rash_signal(self.rescue_doses, self.doses, self.raw("med_classes"), self.cfg)

    @cached_property
    def rescue(self) -> DataFrame:
        return d.rescue_signal(self.rescue_doses, self.doses, self.cfg)

    # -- pressure
    @cached_property
    def pressor_records(self) -> DataFrame:
        return self._shared(d.pressor_records(self.raw("meds"), self.cfg))

    @cached_property
    def pressor_runs(self) -> DataFrame:
        return d.pressor_runs(self.raw("meds"), self.cfg, records=self.pressor_records)

    @cached_property
    def on_pressor(self) -> DataFrame:
        return d.doses_on_pressor(self.doses, self.pressor_runs, self.cfg)

    @cached_property
    def sbp(self) -> DataFrame:
        return d.sbp_around_dose(self.raw("vitals"), self.doses, self.cfg)

    @cached_property
    def sbp_drop(self) -> DataFrame:
        return d.sbp_drop_signal(self.sbp, self.on_pressor, self.cfg)

    # -- baselines
    @cached_property
    def weight(self) -> DataFrame:
        return d.baseline_weight(self.raw("body_measures"), self.spans, self.cfg)

    @cached_property
    def clean_labs(self) -> DataFrame:
        return d.clean_lab_results(self.raw("labs"), self.cfg)

    @cached_property
    def admit_labs(self) -> DataFrame:
        return d.admission_labs(self.clean_labs, self.cohort, self.cfg)

    @cached_property
    def baseline_labs(self) -> DataFrame:
        return d.baseline_labs(self.clean_labs, self.spans, self.cfg)

    @cached_property
    def hgb(self) -> DataFrame:
        return d.hgb_drop(self.clean_labs, self.cohort, self.spans, self.cfg)

    @cached_property
    def prbc(self) -> DataFrame:
        return d.prior_transfusions(self.raw("blood"), self.spans, self.cfg)

    # -- ventilation
    @cached_property
    def vent_episodes(self) -> DataFrame:
        return d.ventilator_episodes(self.raw("vent"), self.raw("patients"), self.cfg)

    @cached_property
    def intubation(self) -> DataFrame:
        return d.intubation_signal(self.vent_episodes, self.doses, self.cfg)

    @cached_property
    def reaction_signs(self) -> dict[str, tuple[DataFrame, str]]:
        """Rows and time column of every event that may be a sign of a reaction, whatever
        the encounter and however often it occurs."""
        rescue = d.single_rescue_doses(self.raw("meds"), self.raw("med_classes"), self.cfg)
        return {
            "antihistamine": (d.antihistamine_doses(rescue, self.raw("med_classes"), self.cfg), "med_ts"),
            "rescue": (rescue, "med_ts"),
            "low_pressure": (d.low_pressures(self.raw("vitals"), self.cfg), "vital_ts"),
            "ventilation": (self.vent_episodes, "vent_start"),
        }

    # -- outputs
    @cached_property
    def review_list(self) -> DataFrame:
        return d.review_list(self.cohort, self.spans)

    @cached_property
    def indications(self) -> DataFrame:
        return d.merge_annotations(self.raw("annotations"), self.raw("patients"), self.cfg)

    @cached_property
    def patients(self) -> DataFrame:
        return d.patients_table(self.raw("demographics"), self.cohort, self.weight)

    @cached_property
    def labs(self) -> DataFrame:
        return d.labs_table(self.patients, self.admit_labs, self.baseline_labs, self.hgb)

    @cached_property
    def therapy(self) -> DataFrame:
        return d.therapy_table(self.patients, self.prbc, self.oral_flags)

    @cached_property
    def signal_counts(self) -> DataFrame:
        return d.signal_counts(self.rash, self.rescue, self.sbp_drop, self.intubation)

    @cached_property
    def safety(self) -> DataFrame:
        return d.safety_table(self.patients, self.signal_counts)

    @cached_property
    def analysis(self) -> DataFrame:
        self.replace("patients", self._shared(self.patients))  # the other three are built on it
        return d.analysis_table(self.patients, self.labs, self.therapy, self.safety)

    @cached_property
    def safety_match(self) -> DataFrame:
        return d.safety_table(self.patients, self.signal_counts, grain="match")
