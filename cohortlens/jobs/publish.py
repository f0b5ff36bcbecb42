"""Publishing one table: write it into a new version folder, then mark the
version complete with a manifest written last.

The layout is the full build's (``<output>/versions/<version>/<name>.parquet``
and ``_MANIFEST.json``), so :func:`cohortlens.jobs.build.current_tables` finds
the newest published table.  Nothing is deleted: a rerun publishes a newer
version, which replaces what readers see, and a stopped write leaves a version
without a manifest that readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources import files
from cohortlens.sources.sinks import write_table


def publish_table(spark: SparkSession, df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of a new version and return the written
    table as a reader of the published version sees it."""
    base = f"{output_dir}/versions/{files.new_version_name()}"
    path = f"{base}/{name}.parquet"
    write_table(df, path)
    files.write_json(spark, f"{base}/_MANIFEST.json", {"tables": {name: path}})
    return spark.read.parquet(path)


def published_or_default(spark: SparkSession, output_dir: str | None, job: str, source_dir: str) -> str:
    """The caller's output folder, else one under the shared scratch root."""
    return output_dir or files.default_output(spark, job, source_dir)
