"""Study configuration: drug lists, time windows and thresholds.

Every derivation takes a :class:`StudyConfig`; the defaults describe the IV iron
medication-use evaluation (cohort discharged 2016-10-01 to 2016-12-31).  All
values are plain Python literals that become Spark literals, so a different
study is a different config, not different code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

# The five intravenous iron products that define the index exposure.
INDEX_DRUGS = (
    "iron sucrose",
    "sodium ferric gluconate complex",
    "ferumoxytol",
    "iron dextran",
    "ferric carboxymaltose",
)

# Antihistamines named directly; both spellings of diphenhydramine occur in
# charted data and are kept as separate drugs.
ANTIHISTAMINE_NAMES = ("diphenhydramine", "diphenydramine", "hydroxyzine")

# Pressor infusions; the misspelling "norepinpehrine" occurs in charted data.
PRESSORS = (
    "epinephrine",
    "norepinephrine",
    "norepinpehrine",
    "dopamine",
    "phenylephrine",
    "vasopressin",
)

# Reported iron-study labs: charted test name -> output column suffix.
REPORTED_LABS = (
    ("ferritin lvl", "ferritin"),
    ("hgb", "hgb"),
    ("iron", "iron"),
    ("tibc", "tibc"),
    ("transferrin", "transferrin"),
    ("uibc", "uibc"),
)

# Indication codes used on the chart-review sheet, decoded digit by digit.
INDICATION_CODES = (
    ("1", "esrd"),
    ("2", "transplant"),
    ("3", "bleed"),
    ("4", "jehovah"),
    ("5", "other"),
    ("6", "none"),
)

# Display labels for decoded indications, applied as in-order substring
# replacements.
INDICATION_LABELS = (
    ("other", "Other"),
    ("bleed", "Bleed"),
    ("none", "None Documented"),
    ("esrd", "ESRD"),
    ("transplant", "Transplant"),
    ("jehovah", "Jehovah's Witness"),
)

# Labels for the regrouped indication report (bleed and anemia-related other
# are merged before these apply).
REGROUPED_INDICATION_LABELS = (
    ("other", "Other"),
    ("none", "None"),
    ("esrd", "ESRD"),
    ("transplant", "Transplant"),
    ("jehovah", "Jehovah's Witness"),
)

# Discharge dispositions folded into three groups, as in-order, case-sensitive
# substring replacements.
DISPOSITION_GROUPS = (
    ("Home or Self Care", "Home"),
    ("Home Care with Home Health", "Home"),
    ("Skilled Nursing Facility", "Transferred"),
    ("DC/DISC TO REHAB", "Transferred"),
    ("Deceased", "Death/Hospice"),
    ("Left Against Medical Advise", "Home"),
    ("Long Term Care", "Transferred"),
    ("Acute Care", "Transferred"),
    ("Hospice-Home", "Death/Hospice"),
)

# Safety flags in report order.
SAFETY_FLAGS = ("rash_med", "rescue_med", "sbp_drop", "intubated", "anaphylaxis")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one index-event cohort study."""

    # Cohort: discharge time within [start, end], both ends inclusive.  The end
    # is midnight, so later times on the last day are out.
    discharge_start: datetime = datetime(2016, 10, 1)
    discharge_end: datetime = datetime(2016, 12, 31)
    # True takes discharges at any time of the last day.
    whole_end_day: bool = False
    # Only these facilities, and only admissions on these dates (both included).
    facilities: tuple[str, ...] | None = None
    admitted: tuple[date, date] | None = None

    index_drugs: tuple[str, ...] = INDEX_DRUGS
    oral_classes: tuple[str, ...] = ("iron products",)
    antihistamine_names: tuple[str, ...] = ANTIHISTAMINE_NAMES
    antihistamine_classes: tuple[str, ...] = ("H2 antagonists",)
    rescue_names: tuple[str, ...] = ("epinephrine",)
    rescue_classes: tuple[str, ...] = ("glucocorticoids",)
    # False follows every single dose of a rescue drug, not just the first of the stay.
    first_rescue_only: bool = True
    pressors: tuple[str, ...] = PRESSORS

    rash_window: timedelta = timedelta(hours=24)
    rescue_window: timedelta = timedelta(hours=6)
    intubation_window: timedelta = timedelta(hours=6)

    sbp_lookback: timedelta = timedelta(hours=12)
    sbp_lookahead: timedelta = timedelta(hours=6)
    sbp_artefact_max: float = 30.0
    sbp_before_min: float = 100.0
    sbp_after_below: float = 90.0

    hgb_lab: str = "hgb"
    hgb_period: timedelta = timedelta(days=5)
    hgb_lookback: timedelta = timedelta(hours=48)
    hgb_drop_threshold: float = -2.0

    reported_labs: tuple[tuple[str, str], ...] = REPORTED_LABS

    transfusion_product: str = "prbc"
    transfusion_window: timedelta = timedelta(days=2)

    pressor_max_gap: timedelta = timedelta(hours=24)

    ferritin_low: float = 150.0
    tsat_low: float = 20.0

    indication_codes: tuple[tuple[str, str], ...] = INDICATION_CODES
    disposition_groups: tuple[tuple[str, str], ...] = DISPOSITION_GROUPS

    focal_hospital: str = "RIVERBEND_MEDICAL"
    top_n: int = 5

    # Width of the time buckets that range joins and rolling windows use as a
    # second partition key, so one long stay is spread over many tasks.
    time_bucket: timedelta = timedelta(days=1)

    # True when the tables come from ingest, whose name columns are already
    # trimmed and lower-cased: names are then compared as stored, so filters
    # on them reach the Parquet scan.
    conformed_names: bool = False

    @property
    def antihistamine_spec(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        return self.antihistamine_names, self.antihistamine_classes

    @property
    def rescue_spec(self) -> tuple[tuple[str, ...], tuple[str, ...]]:
        names = tuple(dict.fromkeys(self.rescue_names + self.antihistamine_names))
        classes = tuple(dict.fromkeys(self.rescue_classes + self.antihistamine_classes))
        return names, classes


DEFAULT = StudyConfig()
