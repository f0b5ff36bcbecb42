"""Declared schemas of the raw extracts and peer sheets.

Reading with a declared schema fixes names and types up front (identifiers stay
strings so leading zeros survive; times are zone-free timestamps) and prunes
the scan to the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("encounter_id", S), ("fin", S), ("admit_ts", TS), ("discharge_ts", TS), ("facility", S)
    ),
    "demographics": _schema(
        ("encounter_id", S), ("age", D), ("length_stay", D), ("gender", S), ("race", S),
        ("disposition", S), ("visit_type", S), ("facility", S),
    ),
    "meds": _schema(
        ("encounter_id", S), ("event_id", L), ("med_ts", TS), ("med", S), ("med_dose", D),
        ("route", S), ("med_location", S), ("event_tag", S), ("rate", D), ("seq", L),
    ),
    "med_classes": _schema(("med_class", S), ("med_name", S)),
    "vitals": _schema(
        ("encounter_id", S), ("vital_ts", TS), ("vital", S), ("vital_result", D), ("seq", L)
    ),
    "labs": _schema(
        ("encounter_id", S), ("lab_ts", TS), ("lab", S), ("lab_result", S), ("seq", L)
    ),
    "body_measures": _schema(
        ("encounter_id", S), ("measure_ts", TS), ("measure", S), ("measure_result", D),
        ("measure_units", S), ("seq", L),
    ),
    "blood": _schema(("encounter_id", S), ("blood_ts", TS), ("blood_prod", S), ("seq", L)),
    "vent": _schema(("encounter_id", S), ("vent_ts", TS), ("vent_event", S), ("seq", L)),
    "annotations": _schema(
        ("fin", S), ("iron_start", TS), ("iron_stop", TS), ("indication", S), ("comments", S)
    ),
    "peer_totals": _schema(
        ("hospital", S), ("percent_cases", D), ("duration", D), ("cases", L), ("patients", L),
        ("doses", L), ("cost", D),
    ),
    "peer_service": _schema(
        ("hospital", S), ("service_line", S), ("percent_cases", D), ("cases", L),
        ("iv_iron_cases", L), ("doses", L), ("duration", D), ("cost", D),
    ),
}

# What identifies a row of each extract and when it happened; ingest rejects
# rows whose key is blank or, for event tables, whose time is missing.
KEYS: dict[str, tuple[str, str | None]] = {
    "patients": ("encounter_id", None),
    "demographics": ("encounter_id", None),
    "meds": ("encounter_id", "med_ts"),
    "vitals": ("encounter_id", "vital_ts"),
    "labs": ("encounter_id", "lab_ts"),
    "body_measures": ("encounter_id", "measure_ts"),
    "blood": ("encounter_id", "blood_ts"),
    "vent": ("encounter_id", "vent_ts"),
    "annotations": ("fin", None),
    "med_classes": ("med_name", None),
    "peer_totals": ("hospital", None),
    "peer_service": ("hospital", None),
}

# Event, drug, lab, measure, blood product and ventilator event names: the
# columns that ingest stores trimmed and lower-cased.
NAME_COLUMNS: dict[str, tuple[str, ...]] = {
    "meds": ("med",),
    "med_classes": ("med_name",),
    "vitals": ("vital",),
    "labs": ("lab",),
    "body_measures": ("measure",),
    "blood": ("blood_prod",),
    "vent": ("vent_event",),
}
