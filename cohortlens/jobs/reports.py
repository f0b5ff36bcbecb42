"""Jobs returning one report table of the study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans import reports as r
from cohortlens.plans.runner import Study


def indication_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct encounters per relabelled indication, with percent."""
    return r.indication_frequency(Study(spark, source_dir).indications)


def other_anemia_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within indication 'other': comments that mention anemia versus the rest."""
    return r.other_anemia_split(Study(spark, source_dir).indications)


def regrouped_indications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bleed and anemia-related other merged as 'Bleed/Anemia'; 'None' flagged."""
    return r.regrouped_indications(Study(spark, source_dir).indications)


def demographics_continuous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of age and length of stay."""
    return r.demographics_continuous(Study(spark, source_dir, staged=True).patients)


def gender_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters per gender, with total and percent."""
    return r.gender_frequency(Study(spark, source_dir, staged=True).patients)


def race_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race with missing shown as 'Unknown'."""
    return r.race_frequency(Study(spark, source_dir, staged=True).patients)


def disposition_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters per discharge disposition as stored on the spine, with total and percent."""
    return r.disposition_frequency(Study(spark, source_dir, staged=True).patients)


def disposition_grouped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters per disposition group (Home, Transferred, Death/Hospice; other text passes
    through), with total and percent."""
    return r.disposition_grouped(Study(spark, source_dir, staged=True).patients)


def demographics_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient count, age and stay (mean, sd) and level counts of gender, race and grouped
    disposition, in one table."""
    return r.demographics_baseline(Study(spark, source_dir, staged=True).patients)


def iron_study_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters with and without a baseline iron result."""
    return r.iron_study_rate(Study(spark, source_dir, staged=True).labs)


def lab_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of each admission and baseline lab column (14 of them)."""
    return r.lab_statistics(Study(spark, source_dir, staged=True).labs)


def deficiency_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low ferritin, low TSAT and both, from the baseline value or else the admission value; each
    flag has its own non-null denominator."""
    return r.deficiency_rates(Study(spark, source_dir, staged=True).labs)


def hgb_drop_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters with and without a haemoglobin drop, with percent."""
    return r.hgb_drop_rate(Study(spark, source_dir, staged=True).labs)


def hgb_drop_in_anemia(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop counts over anemia-related 'other' lines matched to the labs table."""
    s = Study(spark, source_dir, staged=True)
    return r.hgb_drop_in_anemia(s.indications, s.labs)


def indications_without_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded indications of encounters with no baseline iron result."""
    s = Study(spark, source_dir, staged=True)
    return r.indications_without_study(s.labs, s.indications)


def anemia_without_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The anemia split of 'other' for encounters without baseline iron studies."""
    s = Study(spark, source_dir, staged=True)
    return r.anemia_without_study(s.labs, s.indications)


def transfusion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters with and without a red-cell transfusion before the first dose, with percent."""
    return r.transfusion_rate(Study(spark, source_dir, staged=True).therapy)


def transfused_by_indication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfused spine encounters per review indication."""
    s = Study(spark, source_dir, staged=True)
    return r.transfused_by_indication(s.therapy, s.indications)


def transfusion_rate_by_indication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of review lines transfused within each relabelled indication; unmatched lines count
    as not transfused."""
    s = Study(spark, source_dir, staged=True)
    return r.transfusion_rate_by_indication(s.indications, s.therapy)


def oral_supplement_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total, missing and percent of oral iron before and after IV iron."""
    return r.oral_supplement_rates(Study(spark, source_dir, staged=True).therapy)


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spine encounters per product."""
    s = Study(spark, source_dir, staged=True)
    return r.product_counts(s.dosing, s.patients)


def product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of all encounter-product rows per product (no spine restriction)."""
    return r.product_share(Study(spark, source_dir).dosing)


def dosing_statistics(spark: SparkSession, source_dir: str, product: str = "iron sucrose") -> DataFrame:
    """For one product (iron sucrose by default): n, mean, sd, min, exact quartiles, max and missing
    count of total dose, dose count and mean dose over spine encounters."""
    s = Study(spark, source_dir, staged=True)
    return r.dosing_statistics(s.dosing, s.patients, product)


def total_dose_histogram(spark: SparkSession, source_dir: str, product: str = "iron sucrose") -> DataFrame:
    """Histogram of total dose per encounter for one product (100 mg bins)."""
    return r.dose_histogram(Study(spark, source_dir).dosing, "total_iv_dose", 100.0, product)


def mean_dose_histogram(spark: SparkSession, source_dir: str, product: str = "iron sucrose") -> DataFrame:
    """Histogram of mean dose per encounter for one product (100 mg bins)."""
    return r.dose_histogram(Study(spark, source_dir).dosing, "iv_mg_dose", 100.0, product)


def dose_count_histogram(spark: SparkSession, source_dir: str, product: str = "iron sucrose") -> DataFrame:
    """Histogram of the number of doses per encounter for one product (bins of 1)."""
    return r.dose_histogram(Study(spark, source_dir).dosing, "num_doses", 1.0, product)


def safety_rates(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Count and percent per safety flag, in report order."""
    return r.safety_rates(Study(spark, source_dir, cfg, staged=True).safety)


def safety_rates_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safety flag counts among spine encounters given each product."""
    s = Study(spark, source_dir, staged=True)
    return r.safety_rates_by_product(s.dosing, s.safety)


def lab_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact n, min and max and approximate quartiles of every numeric lab test."""
    return r.lab_quantiles_approx(Study(spark, source_dir).clean_labs)


def peer_utilization(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hospitals ranked by percent of cases given IV iron, with the peer mean."""
    return r.peer_utilization(Study(spark, source_dir).raw("peer_totals"), cfg)


def peer_duration(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hospitals ranked by mean days of therapy, with the peer mean."""
    return r.peer_duration(Study(spark, source_dir).raw("peer_totals"), cfg)


def peer_top5_share(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Focal rows among each service line's top five, over service lines."""
    return r.peer_top5_share(Study(spark, source_dir).raw("peer_service"), cfg)


def peer_top5_lines(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Service lines where the focal hospital is in the top five."""
    return r.peer_top5_lines(Study(spark, source_dir).raw("peer_service"), cfg)


def weight_based_dosing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and mean IV iron dose per kilogram of baseline weight, for spine encounters with a
    known, positive weight."""
    s = Study(spark, source_dir, staged=True)
    return r.weight_based_dosing(s.dosing, s.patients)


def dosing_by_weight_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of mg/kg dosing per IV iron product."""
    s = Study(spark, source_dir, staged=True)
    return r.dosing_by_weight_statistics(r.weight_based_dosing(s.dosing, s.patients))


def time_to_first_dose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from admission to the first IV iron dose per cohort encounter."""
    s = Study(spark, source_dir, staged=True)
    return r.time_to_first_dose(s.cohort, s.spans)


def safety_signal_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every safety signal row in one long table for chart review: which signal, after which dose,
    the drug given, the pressures, and the hours from the dose to the event."""
    s = Study(spark, source_dir, staged=True)
    return r.safety_signal_details(s.rash, s.rescue, s.sbp_drop, s.intubation)
