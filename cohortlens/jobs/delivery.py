"""The study on extracts as they are delivered: CSV files, and late event rows.

Delivered files are first landed as typed Parquet, since a study reads most
extracts several times.  A late delivery changes only the encounters it has
rows for; their part of every output is derived anew and the rest is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.jobs.build import OUTPUTS, REVIEW_LIST, current_manifest, published_version, read_output
from cohortlens.jobs.parallel import run_all
from cohortlens.operators.aggregates import row_changes
from cohortlens.operators.joins import join_spread
from cohortlens.plans.runner import Study
from cohortlens.plans.study import KEY, review_list
from cohortlens.sources import files
from cohortlens.sources.catalog import Catalog, table_path
from cohortlens.sources.extracts import HEADERS, CsvExtracts
from cohortlens.sources.schemas import KEYS, SCHEMAS
from cohortlens.sources.sinks import write_csv, write_table

#: Extracts of which a late delivery may bring more rows.
EVENTS = ("meds", "vitals", "labs", "body_measures", "blood", "vent")


def land_extracts(spark: SparkSession, extracts: CsvExtracts, output_dir: str, tables=tuple(HEADERS), max_jobs: int = 4) -> Catalog:
    """Write delivered CSV extracts as typed Parquet tables of a new version, every row
    and column as it came, and return their catalog."""
    base = f"{output_dir}/versions/{files.new_version_name()}"
    run_all({t: (lambda t=t: write_table(extracts.table(t), table_path(base, t))) for t in tables}, max_jobs)
    return Catalog(spark, base)


def study_from_csv_extracts(spark: SparkSession, extract_dir: str, output_dir: str | None = None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Run the study on ``<extract_dir>/<extract>/*.csv``: one row per study patient with
    demographics, labs, therapy and safety flags."""
    output_dir = output_dir or files.default_output(spark, "landed", extract_dir)
    landed = land_extracts(spark, CsvExtracts(spark, extract_dir), output_dir)
    return Study(spark, landed.root, cfg, catalog=landed, staged=True).analysis


class Deliveries(Catalog):
    """Tables that arrived in several folders, each read as one table."""

    def __init__(self, spark: SparkSession, roots: list[str]):
        super().__init__(spark, roots[0])
        self.roots = roots

    def table(self, name: str) -> DataFrame:
        paths = [table_path(root, name) for root in self.roots]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*[p for p in paths if files.exists(self.spark, p)])


class OfEncounters(Catalog):
    """The rows that another catalog's tables have for some encounters."""

    def __init__(self, catalog: Catalog, encounters: DataFrame):
        super().__init__(catalog.spark, catalog.root)
        self.whole = catalog
        self.encounters = encounters

    def table(self, name: str) -> DataFrame:
        df = self.whole.table(name)
        if KEY not in df.columns:
            return df
        if name in EVENTS:
            return join_spread(df, self.encounters, [KEY], KEYS[name][1], "left_semi")
        return df.join(self.encounters, KEY, "left_semi")


def refresh_study_tables(spark: SparkSession, delivered: list[str], late_dir: str, output_dir: str,
                         cfg: StudyConfig = DEFAULT, max_jobs: int = 4) -> DataFrame:
    """Bring the published study under ``output_dir`` up to date with late event rows.

    ``delivered`` are the folders it was built from and ``late_dir`` has more rows of
    any of :data:`EVENTS`.  Publishes a new version and returns, per output, its rows
    before and after, and the rows that only one of both has.  A refresh that was
    stopped publishes nothing and may simply run again.
    """
    version, manifest = published_version(spark, output_dir), current_manifest(spark, output_dir)
    base = f"{output_dir}/versions/{files.new_version_name()}"
    files.write_json(spark, f"{base}/_BUILD.json", {"refreshes": version, "late_dir": late_dir})

    late = Deliveries(spark, [late_dir])
    came = [late.table(t).select(KEY) for t in EVENTS if files.exists(spark, table_path(late_dir, t))]
    write_table(reduce(DataFrame.union, came).distinct(), f"{base}/_stage/changed")
    changed = spark.read.schema(f"{KEY} string").parquet(f"{base}/_stage/changed")
    part = Study(spark, late_dir, cfg, catalog=OfEncounters(Deliveries(spark, [*delivered, late_dir]), changed), staged=True)

    def merged(old_path: str, new: DataFrame, target: str) -> str:
        kept = spark.read.parquet(old_path).join(changed, KEY, "left_anti")
        write_table(kept.unionByName(new), target)
        return target

    stages = {s: merged(manifest["stages"][s], getattr(part, s), f"{base}/_stage/{s}") for s in ("cohort", "spans")}
    # Review lines are linked by account number alone, so event rows do not change them.
    plans = {name: getattr(part, attr) for name, attr in OUTPUTS if name != "indications"}
    paths = {"indications": manifest["tables"]["indications"]}
    paths |= run_all({n: (lambda n=n: merged(manifest["tables"][n], plans[n], f"{base}/{n}.parquet")) for n in plans}, max_jobs)
    paths[REVIEW_LIST] = f"{base}/{REVIEW_LIST}.csv"
    write_csv(review_list(*[spark.read.parquet(stages[s]) for s in ("cohort", "spans")]), paths[REVIEW_LIST])
    files.write_json(spark, f"{base}/_MANIFEST.json", {"tables": paths, "stages": stages})

    return reduce(DataFrame.union, [
        row_changes(read_output(spark, name, manifest["tables"][name]), read_output(spark, name, path)).select(
            F.lit(name).alias("table_name"), "*") for name, path in paths.items()])
