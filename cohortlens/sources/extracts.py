"""Raw extracts delivered as CSV files, and small literal tables.

An extract is every CSV file in a folder, with a header row in the delivering
system's own names.  :data:`HEADERS` maps them to the study's columns; the types
come from the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.time import parse_mdy
from cohortlens.sources.catalog import Catalog, table_path
from cohortlens.sources.schemas import SCHEMAS

#: Delivered header of each column, per extract.
HEADERS: dict[str, dict[str, str]] = {
    "patients": {"encounter_id": "Encounter Identifier", "fin": "Account Number", "admit_ts": "Admit Date/Time",
                 "discharge_ts": "Discharge Date/Time", "facility": "Facility"},
    "demographics": {"encounter_id": "Encounter Identifier", "age": "Age (Years)", "length_stay": "Length of Stay (Days)",
                     "gender": "Gender", "race": "Race", "disposition": "Discharge Disposition", "visit_type": "Encounter Type",
                     "facility": "Facility"},
    "meds": {"encounter_id": "Encounter Identifier", "event_id": "Event Identifier", "med_ts": "Administration Date/Time",
             "med": "Medication", "med_dose": "Admin Dosage", "route": "Admin Route", "med_location": "Nurse Unit",
             "event_tag": "Infusion Event", "rate": "Infusion Rate", "seq": "Row"},
    "med_classes": {"med_class": "Drug Class", "med_name": "Drug Name"},
    "vitals": {"encounter_id": "Encounter Identifier", "vital_ts": "Charted Date/Time", "vital": "Vital Sign",
               "vital_result": "Vital Result", "seq": "Row"},
    "labs": {"encounter_id": "Encounter Identifier", "lab_ts": "Collected Date/Time", "lab": "Lab Test",
             "lab_result": "Lab Result", "seq": "Row"},
    "body_measures": {"encounter_id": "Encounter Identifier", "measure_ts": "Charted Date/Time", "measure": "Measure",
                      "measure_result": "Measure Result", "measure_units": "Units", "seq": "Row"},
    "blood": {"encounter_id": "Encounter Identifier", "blood_ts": "Transfusion Date/Time", "blood_prod": "Blood Product", "seq": "Row"},
    "vent": {"encounter_id": "Encounter Identifier", "vent_ts": "Charted Date/Time", "vent_event": "Ventilator Event", "seq": "Row"},
}

#: A private character that stands for a quoted empty text while a file is read,
#: which tells it from a missing value.
_EMPTY = "\ue000"


def read_extract(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    header_map: dict[str, str] | None = None,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read ``folder/<files matching pattern>`` as one typed table.

    ``header_map`` gives the delivered header of a column where it differs from
    its name.  Columns are found by header, in whatever order they stand; files
    of one extract must agree on it.  A number or time that cannot be read is
    null.  ``timestamp_format`` is needed for times that are not in ISO order; dates
    such as ``10/1/2016`` are read without it.

    An extract that brings no ``seq`` gets one from each row's content, so it does
    not depend on how rows are spread over files; equal rows share it.  Cells
    may hold line breaks, so a file is read by one task: deliver large extracts
    as many files.
    """
    header_map = header_map or {}
    text = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("pathGlobFilter", pattern)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .csv(folder)
    )
    delivered = {f.name: header_map.get(f.name, f.name) for f in schema.fields}
    content = [F.col(f"`{h}`") for n, h in delivered.items() if n != "seq"]
    cols = []
    for f in schema.fields:
        if f.name == "seq" and delivered["seq"] not in text.columns:
            cols.append(F.xxhash64(*content).alias("seq"))
            continue
        cell = F.col(f"`{delivered[f.name]}`")
        if isinstance(f.dataType, T.StringType):
            value = F.when(cell == _EMPTY, "").otherwise(cell)
        elif isinstance(f.dataType, T.TimestampNTZType) and timestamp_format:
            value = F.try_to_timestamp(F.trim(cell), F.lit(timestamp_format)).cast("timestamp_ntz")
        elif isinstance(f.dataType, T.TimestampNTZType):
            value = F.coalesce(F.trim(cell).try_cast("timestamp_ntz"), parse_mdy(F.trim(cell)).cast("timestamp_ntz"))
        else:
            value = F.trim(cell).try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return text.select(*cols)


class CsvExtracts(Catalog):
    """The study's tables as delivered: ``<root>/<name>/*.csv`` with the headers of
    :data:`HEADERS`."""

    def __init__(self, spark: SparkSession, root: str, headers: dict[str, dict[str, str]] = HEADERS,
                 timestamp_format: str | None = None):
        super().__init__(spark, root, layout="{root}/{name}")
        self.headers = headers
        self.timestamp_format = timestamp_format

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, table_path(self.root, name, self.layout), "*.csv", SCHEMAS[name],
                            self.headers.get(name), self.timestamp_format)


def inline_table(spark: SparkSession, **columns) -> DataFrame:
    """A small literal table: list values give the rows, scalars repeat.

    ``inline_table(spark, name=["a", "b"], type="med")`` has two rows.  Meant for
    fixed lookup lists from a configuration, which the planner can broadcast.
    """
    lengths = {len(v) for v in columns.values() if isinstance(v, (list, tuple))}
    if len(lengths) > 1:
        raise ValueError("list columns must have equal lengths")
    n = lengths.pop() if lengths else 1
    rows = [tuple(v[i] if isinstance(v, (list, tuple)) else v for v in columns.values()) for i in range(n)]
    return spark.createDataFrame(rows, list(columns))
