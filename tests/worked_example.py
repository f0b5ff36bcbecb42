"""A small hand-made study (made up for the tests) whose events sit exactly on
the window edges: three cohort encounters e1-e3 and one outside, e9, which shares e3's
account number."""

from __future__ import annotations

from datetime import datetime

from cohortlens.plans.runner import Study
from cohortlens.sources.schemas import SCHEMAS


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


DISCHARGE = ts("2016-10-10 12:00:00")

MEDS = [
    # encounter, time, drug, dose, event tag, rate
    ("e1", "2016-10-05 08:00:00", "iron sucrose", 100.0, None, None),
    ("e1", "2016-10-05 12:00:00", "Iron Sucrose ", 200.0, None, None),
    ("e1", "2016-10-05 08:00:00", "ferrous sulfate", 325.0, None, None),
    ("e1", "2016-10-05 12:00:00", "ferrous sulfate", 325.0, None, None),
    ("e1", "2016-10-05 14:00:00", "famotidine", 20.0, None, None),
    ("e2", "2016-10-05 08:00:00", "iron dextran", 50.0, None, None),
    ("e2", "2016-10-04 08:00:00", "famotidine", 20.0, None, None),
    ("e2", "2016-10-05 09:00:00", "famotidine", 20.0, None, None),
    ("e2", "2016-10-06 08:00:00", "ferrous sulfate", 325.0, None, None),
    ("e2", "2016-10-05 06:00:00", "dopamine", None, "begin", 5.0),
    ("e2", "2016-10-05 10:00:00", "dopamine", None, "change", 0.0),
    ("e3", "2016-10-05 08:00:00", "iron sucrose", 100.0, None, None),
    ("e3", "2016-10-06 08:00:00", "iron sucrose", None, None, None),
    ("e9", "2016-10-05 08:00:00", "iron sucrose", 100.0, None, None),
]
VITALS = [
    ("e1", "2016-10-04 20:00:00", "systolic blood pressure", 100.0),
    ("e1", "2016-10-05 07:00:00", "systolic blood pressure", 30.0),
    ("e1", "2016-10-05 09:00:00", "arterial systolic bp", 89.0),
    ("e2", "2016-10-05 07:00:00", "systolic blood pressure", 120.0),
    ("e2", "2016-10-05 09:00:00", "systolic blood pressure", 80.0),
    ("e3", "2016-10-05 07:00:00", "systolic blood pressure", 120.0),
    ("e3", "2016-10-05 09:00:00", "systolic blood pressure", 90.0),
    ("e3", "2016-10-05 09:00:00", "diastolic blood pressure", 50.0),
]
LABS = [
    ("e1", "2016-10-02 08:00:00", "hgb", "11"),
    ("e1", "2016-10-04 08:00:00", "hgb", "9"),
    ("e1", "2016-10-06 08:00:00", "hgb", "6"),
    ("e1", "2016-10-04 08:00:00", "iron", "30"),
    ("e1", "2016-10-04 08:00:00", "tibc", "300"),
    ("e1", "2016-10-04 08:00:00", "ferritin lvl", "100"),
    ("e1", "2016-10-04 08:00:00", "ferritin lvl", "110"),
    ("e2", "2016-10-01 08:00:00", "hgb", "12"),
    ("e2", "2016-10-04 08:00:00", "hgb", "9"),
    ("e2", "2016-10-06 08:00:00", "ferritin lvl", "150"),
]
MEASURES = [
    ("e1", "2016-10-04 08:00:00", "weight", 70.0, "kg"),
    ("e1", "2016-10-05 08:00:00", "weight", 71.0, "kg"),
    ("e1", "2016-10-05 08:00:00", "weight", 72.0, "kg"),
    ("e1", "2016-10-06 08:00:00", "weight", 73.0, "kg"),
    ("e2", "2016-10-04 08:00:00", "weight", 150.0, "lb"),
]
BLOOD = [
    ("e1", "2016-10-03 07:59:59", "prbc"),
    ("e1", "2016-10-03 08:00:00", "PRBC"),
    ("e2", "2016-10-04 08:00:00", "ffp"),
]
VENT = [
    ("e3", "2016-10-05 14:00:00", "start"),
    ("e3", "2016-10-07 08:00:00", "stop"),
]
CLASSES = [
    ("iron products", "ferrous sulfate"),
    ("iron products", "iron sucrose"),
    ("H2 antagonists", "famotidine"),
    ("glucocorticoids", "prednisone"),
]
ANNOTATIONS = [
    ("F1", "1,3", "bleeding noted"),
    (" F2", "5", "Anemia of chronic disease"),
    ("F3", "5", None),
    ("F3", "5", None),
    ("F404", "7", "no match"),
]


class FrameCatalog:
    """Catalog over in-memory DataFrames."""

    def __init__(self, frames):
        self.frames = frames

    def table(self, name):
        return self.frames[name]


def frames(spark):
    s = SCHEMAS
    patients = [
        ("e1", "F1", ts("2016-10-01 00:00:00"), DISCHARGE, "A"),
        ("e2", "F2", ts("2016-10-01 00:00:00"), DISCHARGE, "A"),
        ("e3", "F3", ts("2016-10-01 00:00:00"), DISCHARGE, "B"),
        ("e9", "F3", ts("2016-10-01 00:00:00"), ts("2017-01-05 00:00:00"), "B"),
    ]
    demographics = [
        ("e1", 70.0, 5.0, "Female", "White", "Home or Self Care", "Inpatient", "A"),
        ("e2", 60.0, 7.0, "Male", None, "Deceased", "Inpatient", "A"),
        ("e3", 50.0, None, "Male", "Black", "Skilled Nursing Facility", "Inpatient", "B"),
        ("e3", 50.0, None, "Male", "Black", "Skilled Nursing Facility", "Inpatient", "B"),
    ]
    meds = [(e, i + 1, ts(t), m, d, None, "ward", tag, r, i + 1) for i, (e, t, m, d, tag, r) in enumerate(MEDS)]
    return {
        "patients": spark.createDataFrame(patients, s["patients"]),
        "demographics": spark.createDataFrame(demographics, s["demographics"]),
        "meds": spark.createDataFrame(meds, s["meds"]),
        "med_classes": spark.createDataFrame(CLASSES, s["med_classes"]),
        "vitals": spark.createDataFrame([(e, ts(t), v, r, i + 1) for i, (e, t, v, r) in enumerate(VITALS)],
                                        s["vitals"]),
        "labs": spark.createDataFrame([(e, ts(t), lab, r, i + 1) for i, (e, t, lab, r) in enumerate(LABS)],
                                      s["labs"]),
        "body_measures": spark.createDataFrame(
            [(e, ts(t), m, r, u, i + 1) for i, (e, t, m, r, u) in enumerate(MEASURES)], s["body_measures"]),
        "blood": spark.createDataFrame([(e, ts(t), p, i + 1) for i, (e, t, p) in enumerate(BLOOD)], s["blood"]),
        "vent": spark.createDataFrame([(e, ts(t), k, i + 1) for i, (e, t, k) in enumerate(VENT)], s["vent"]),
        "annotations": spark.createDataFrame([(f, None, None, i, c) for f, i, c in ANNOTATIONS], s["annotations"]),
    }


def study(spark) -> Study:
    return Study(spark, "", catalog=FrameCatalog(frames(spark)))
