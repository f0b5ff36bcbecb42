"""The full study build: raw extracts to the analysis tables and review list.

Every build writes a new *version* folder under the output folder:

    <output>/versions/<version>/_BUILD.json        what was asked for
    <output>/versions/<version>/_stage/<name>      what several tables are derived from
    <output>/versions/<version>/<table>.parquet    the analysis tables
    <output>/versions/<version>/review_list.csv    the chart-review export
    <output>/versions/<version>/_MANIFEST.json     written last: the tables

Nothing is deleted or overwritten.  A version is published once its manifest
exists; :func:`current_tables` reads the newest published version, so a rerun
replaces what readers see without appending to it.  A stopped build leaves a
version without a manifest; :func:`build_study_tables` with ``resume=True``
reuses the tables of that version that were committed (their folder holds
``_SUCCESS``), writes the rest into a new version and publishes it.

The shared intermediate tables (cohort, index doses, exposure spans, pressor
records) are
written and read back before the outputs are built.  That cuts the lineage
(the outputs no longer recompute them, and a lost executor only repeats the
step it was in) and lets a resumed build start from them.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.jobs.parallel import run_all
from cohortlens.plans.runner import Study
from cohortlens.sources import files
from cohortlens.sources.catalog import Catalog, table_path
from cohortlens.sources.sinks import write_csv, write_table

STAGES = ("cohort", "doses", "spans", "pressor_records")
# Output table -> Study attribute that defines it.
OUTPUTS = (
    ("patients", "patients"),
    ("labs", "labs"),
    ("therapy", "therapy"),
    ("dosing", "dosing"),
    ("safety", "safety"),
    ("indications", "indications"),
)
REVIEW_LIST = "review_list"
REVIEW_SCHEMA = "fin string, iron_start timestamp_ntz, iron_stop timestamp_ntz"


#: The extracts that the study reads.
INPUTS = ("patients", "demographics", "meds", "med_classes", "vitals", "labs", "body_measures", "blood", "vent", "annotations")


def _fingerprint(spark: SparkSession, catalog: Catalog, cfg: StudyConfig) -> str:
    """Identifies a build's configuration and the very files it reads."""
    inputs = {t: files.state(spark, table_path(catalog.root, t, catalog.layout)) for t in INPUTS}
    return hashlib.sha1(json.dumps([inputs, repr(cfg)]).encode("utf-8")).hexdigest()


def _chain(spark: SparkSession, output_dir: str, version: str | None) -> list[str]:
    """A stopped version and those that it resumed itself, newest first."""
    found = []
    while version:
        found.append(f"{output_dir}/versions/{version}")
        version = files.read_json(spark, f"{found[-1]}/_BUILD.json").get("resumes")
    return found


def _versions(spark: SparkSession, output_dir: str) -> list[str]:
    return files.list_dirs(spark, f"{output_dir}/versions")


def published_version(spark: SparkSession, output_dir: str) -> str | None:
    """The newest version folder with a manifest, or None."""
    for v in reversed(_versions(spark, output_dir)):
        if files.exists(spark, f"{output_dir}/versions/{v}/_MANIFEST.json"):
            return v
    return None


def current_manifest(spark: SparkSession, output_dir: str) -> dict:
    """What the published build says of itself: paths of its tables and stages."""
    v = published_version(spark, output_dir)
    if v is None:
        raise FileNotFoundError(f"no published build under {output_dir}")
    return files.read_json(spark, f"{output_dir}/versions/{v}/_MANIFEST.json")


def current_tables(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Table name -> path of the published build."""
    return current_manifest(spark, output_dir)["tables"]


def _stopped_version(spark: SparkSession, output_dir: str, fingerprint: str) -> str | None:
    """The newest unpublished version of the same inputs, if it is newer than
    the published one."""
    published = published_version(spark, output_dir)
    for v in reversed(_versions(spark, output_dir)):
        if published is not None and v <= published:
            return None
        base = f"{output_dir}/versions/{v}"
        if files.exists(spark, f"{base}/_MANIFEST.json") or not files.exists(spark, f"{base}/_BUILD.json"):
            continue
        if files.read_json(spark, f"{base}/_BUILD.json").get("fingerprint") == fingerprint:
            return v
    return None


def build_study_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cfg: StudyConfig = DEFAULT,
    resume: bool = False,
    max_jobs: int = 4,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Build the study and return ``(table_name, rows)`` per written output.

    ``catalog`` reads the inputs from elsewhere than ``source_dir``, for
    instance ingest's conformed tables (with ``cfg.conformed_names``).

    ``rows`` are counted from the written tables, so the result also checks
    what a reader of the published version gets.
    """
    output_dir = output_dir or files.default_output(spark, "study", source_dir)
    catalog = catalog or Catalog(spark, source_dir)
    fingerprint = _fingerprint(spark, catalog, cfg)
    published = published_version(spark, output_dir) if resume else None
    previous = _stopped_version(spark, output_dir, fingerprint) if resume else None
    if published and not previous:
        about = f"{output_dir}/versions/{published}/_BUILD.json"
        if files.exists(spark, about) and files.read_json(spark, about).get("fingerprint") == fingerprint:
            return table_counts(spark, current_tables(spark, output_dir))  # nothing was stopped and nothing has changed
    version = files.new_version_name()
    base = f"{output_dir}/versions/{version}"
    files.write_json(spark, f"{base}/_BUILD.json",
                     {"fingerprint": fingerprint, "source_dir": source_dir, "resumes": previous})
    earlier = _chain(spark, output_dir, previous)
    paths: dict[str, str] = {}
    actions: dict[str, str] = {}

    def reuse_or_write(name: str, path_name: str, write) -> str:
        for old in earlier:
            if files.is_complete(spark, f"{old}/{path_name}"):
                actions[name] = "kept"
                return f"{old}/{path_name}"
        write(f"{base}/{path_name}")
        actions[name] = "written"
        return f"{base}/{path_name}"

    study = Study(spark, source_dir, cfg, catalog=catalog)
    stages: dict[str, str] = {}
    for stage in STAGES:
        p = stages[stage] = reuse_or_write(f"_stage/{stage}", f"_stage/{stage}",
                                           lambda target, s=stage: write_table(getattr(study, s), target))
        study.replace(stage, spark.read.parquet(p))

    # Build every output plan first (plain Python), then write them as
    # concurrent Spark jobs: the outputs only share the staged tables.
    plans = {name: getattr(study, attr) for name, attr in OUTPUTS}
    review = study.review_list
    tasks = {
        name: (lambda n=name: reuse_or_write(n, f"{n}.parquet", lambda target: write_table(plans[n], target)))
        for name in plans
    }
    tasks[REVIEW_LIST] = lambda: reuse_or_write(REVIEW_LIST, f"{REVIEW_LIST}.csv",
                                                lambda target: write_csv(review, target))
    paths.update(run_all(tasks, max_jobs))

    files.write_json(spark, f"{base}/_MANIFEST.json", {"tables": paths, "stages": stages, "actions": actions})
    return table_counts(spark, paths)


def read_output(spark: SparkSession, name: str, path: str) -> DataFrame:
    if name == REVIEW_LIST:
        return spark.read.schema(REVIEW_SCHEMA).option("header", True).csv(path)
    return spark.read.parquet(path)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table with its row count, 0 for an empty one."""
    return reduce(DataFrame.union, [
        read_output(spark, name, path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in paths.items()
    ])


def restart_study_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, cfg: StudyConfig = DEFAULT,
    catalog: Catalog | None = None,
) -> DataFrame:
    """Resume a stopped build of the same inputs, keeping its finished tables.  If the
    last build is complete and its inputs are unchanged, nothing is redone."""
    return build_study_tables(spark, source_dir, output_dir, cfg, resume=True, catalog=catalog)


def review_list(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the chart-review list as one CSV file set with a header, into a new
    version folder, and return the list."""
    output_dir = output_dir or files.default_output(spark, "review_list", source_dir)
    study = Study(spark, source_dir)
    target = f"{output_dir}/versions/{files.new_version_name()}/review_list.csv"
    write_csv(study.review_list, target)
    return study.review_list


def published_study(spark: SparkSession, source_dir: str, output_dir: str, cfg: StudyConfig = DEFAULT) -> Study:
    """A :class:`Study` whose analysis tables are read from the published
    build, so report queries read six small tables instead of recomputing the
    study from the raw extracts."""
    tables = current_tables(spark, output_dir)
    study = Study(spark, source_dir, cfg)
    for name, attr in OUTPUTS:
        study.replace(attr, spark.read.parquet(tables[name]))
    return study
