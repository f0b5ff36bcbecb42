"""Named tables in a folder: ``<root>/<name>.parquet``.

A :class:`Catalog` reads each table lazily with its declared schema; Catalyst
then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import SCHEMAS


RAW_LAYOUT = "{root}/{name}.parquet"
# Where ingest puts the rows it kept (see ``cohortlens.jobs.ingest``).
CONFORMED_LAYOUT = "{root}/{name}.parquet/ingest_status=kept"


def table_path(root: str, name: str, layout: str = RAW_LAYOUT) -> str:
    return layout.format(root=root.rstrip("/"), name=name)


class Catalog:
    """Lazy access to the study's tables stored under one folder."""

    def __init__(self, spark: SparkSession, root: str, declared: bool = True, layout: str = RAW_LAYOUT):
        self.spark = spark
        self.root = root
        self.declared = declared
        self.layout = layout

    @classmethod
    def conformed(cls, spark: SparkSession, ingest_version_dir: str) -> Catalog:
        """The conformed tables of one ingest version."""
        return cls(spark, ingest_version_dir, layout=CONFORMED_LAYOUT)

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self.declared and name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(table_path(self.root, name, self.layout))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Every named table of a folder, registered as a temporary view for SQL users."""
    cat = Catalog(spark, root)
    out = {}
    for name in names:
        df = cat.table(name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
