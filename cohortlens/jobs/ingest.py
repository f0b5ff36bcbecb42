"""Ingest raw extracts: declared schemas, validation, quarantine and
conformed tables.

Each extract is read with its declared schema.  Rows without a key or time go to
a quarantine table that also says why; the others go to the conformed table,
which has the declared columns and types only.  Both tables are always written,
even without rows.  Name columns are trimmed and lower-cased; nothing is
deduplicated.

Outputs go to a new version folder; a manifest written last publishes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions import norm_name
from cohortlens.jobs.parallel import run_all
from cohortlens.sources import files
from cohortlens.sources.catalog import CONFORMED_LAYOUT, Catalog, table_path
from cohortlens.sources.schemas import KEYS, NAME_COLUMNS, SCHEMAS
from cohortlens.sources.sinks import write_table

EXTRACTS = (
    "patients", "demographics", "meds", "vitals", "labs", "body_measures", "blood", "vent",
    "annotations", "med_classes", "peer_totals", "peer_service",
)


def validate(df: DataFrame, name: str) -> DataFrame:
    """Add ``reject_reason``: blank key, or missing event time; null if kept."""
    key, ts = KEYS[name]
    blank = F.col(key).isNull() | (F.trim(F.col(key)) == "")
    reason = F.when(blank, F.lit(f"blank {key}"))
    if ts is not None:
        reason = reason.when(F.col(ts).isNull(), F.lit(f"missing {ts}"))
    return df.withColumn("reject_reason", reason)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Declared columns and types, with name columns trimmed and lower-cased."""
    cols = NAME_COLUMNS.get(name, ())
    return df.select(*[norm_name(f.name).alias(f.name) if f.name in cols else F.col(f.name)
                       for f in SCHEMAS[name].fields])


def ingest_extracts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    tables=EXTRACTS, max_jobs: int = 4, catalog: Catalog | None = None) -> DataFrame:
    """Ingest every extract; return per table rows read, written and quarantined.
    ``catalog`` reads them from elsewhere, for instance from delivered CSV files."""
    output_dir = output_dir or files.default_output(spark, "ingest", source_dir)
    base = f"{output_dir}/versions/{files.new_version_name()}"
    cat = catalog or Catalog(spark, source_dir)

    kept = {t: table_path(base, t, CONFORMED_LAYOUT) for t in tables}
    rejected = {t: f"{base}/{t}.parquet/ingest_status=quarantined" for t in tables}

    def ingest_one(name: str):
        checked = validate(conform(cat.table(name), name), name)
        write_table(checked.where("reject_reason is null").drop("reject_reason"), kept[name])
        write_table(checked.where("reject_reason is not null"), rejected[name])

    run_all({name: (lambda n=name: ingest_one(n)) for name in tables}, max_jobs)
    files.write_json(spark, f"{base}/_MANIFEST.json", {"conformed": kept, "quarantine": rejected})

    def counted(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(column).alias("part"), "n")

    reason = StructField("reject_reason", StringType())
    counts = [c for t in tables for c in (
        counted(cat.table(t), t, "rows_read"), counted(spark.read.schema(SCHEMAS[t]).parquet(kept[t]), t, "rows_written"),
        counted(spark.read.schema(StructType([*SCHEMAS[t].fields, reason])).parquet(rejected[t]), t, "rows_quarantined"))]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        *[F.sum(F.when(F.col("part") == c, F.col("n")).otherwise(0)).alias(c) for c in ("rows_read", "rows_written", "rows_quarantined")])


def conformed_table(spark: SparkSession, version_dir: str, name: str) -> DataFrame:
    """A conformed table of an ingest version, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{version_dir}/{name}.parquet/ingest_status=kept")
