"""File-system helpers on the Hadoop API, so they work on any cluster store.

Nothing here deletes or overwrites: jobs publish new versions into fresh
folders and mark them complete, and readers pick complete versions.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder whose write job committed (it holds ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of a file, or of the files in a folder."""
    fs, p = _fs(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)) if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails rather than replace an existing one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_new_text(spark, path, json.dumps(obj, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def new_version_name() -> str:
    """Sortable, unique folder name for one run: UTC time plus a random tag."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, stream checkpoints and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``, or one set on
    the context).  A local session without one gets a folder under its warehouse; on a
    cluster that might be a machine's own disk, so a missing setting is an error.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that every executor sees")
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder by whatever follows."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def default_output(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of a job when the caller gives none: under the shared
    scratch root, keyed by the job and a digest of its source folder."""
    import hashlib

    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]
    return f"{scratch_root(spark)}/cohortlens/{job}/{digest}"
