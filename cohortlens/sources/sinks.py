"""Sinks: analysis tables as Parquet, reviewer exports as CSV.

Writers refuse to replace an existing folder: jobs write each run into a new
version folder and publish it, so nothing a reader may be using is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, compression: str = "zstd", partition_by=None) -> None:
    """Write a typed, compressed Parquet table into a new folder."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row for reviewers; timestamps without a zone suffix."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
