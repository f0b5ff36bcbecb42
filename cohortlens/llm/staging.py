"""Tables written once to the cluster's shared folder and read back.

A staged table cuts the lineage of an expensive step: a later job, or a task
that runs again after a lost executor, reads the files instead of repeating the
step, and sees the same rows.  The folder is the session's checkpoint folder;
its retention belongs to whoever runs the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortlens.sources.files import scratch_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own and return a reader of it."""
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
