"""Keep the dosing table current while medication records arrive as a stream.

The stream reads appended medication files, keeps IV iron rows of encounters
discharged in the study window (a stream-static semi join against the static
patients table) and keeps running aggregates per encounter and product in
Spark's checkpointed state store: row count, count of non-null doses and dose
sum.  Each micro-batch emits only the groups it changed (update mode) into a
change folder of its own; a restart resumes from the checkpoint and replays an
unfinished batch with the same input, so nothing is lost or counted twice.

The current dosing table is the latest change per group.  A batch that is
replayed after a crash writes another folder with the same batch id and the
same rows, so readers take any committed folder per batch id.

An encounter that has IV iron rows is by definition one that received IV iron,
so the cohort's treatment condition needs no extra state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import norm_name, ntz
from cohortlens.plans.study import KEY
from cohortlens.sources import files
from cohortlens.sources.catalog import Catalog, table_path
from cohortlens.sources.schemas import SCHEMAS

CHANGES = "changes"


def medication_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Medication records as a stream of Parquet files under ``path``.

    ``path`` may be a folder that receives new files, or a single file (read
    as the only file of its folder matching its name).
    """
    reader = spark.readStream.schema(SCHEMAS["meds"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def dose_updates(meds: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Streaming running aggregates per cohort encounter and product."""
    window = patients.where(
        F.col("discharge_ts").between(ntz(cfg.discharge_start), ntz(cfg.discharge_end))
    ).select(KEY)
    doses = (
        meds.where(norm_name("med").isin(list(cfg.index_drugs)))
        .join(window, on=KEY, how="left_semi")
        .select(KEY, norm_name("med").alias("med"), "med_dose")
    )
    return doses.groupBy(KEY, "med").agg(
        F.count(F.lit(1)).alias("num_doses"),
        F.count("med_dose").alias("num_known"),
        F.sum("med_dose").alias("dose_sum"),
    )


def _write_changes(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_dir}/{CHANGES}/batch={batch_id:012d}-{files.new_version_name()}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    return write


def run_dose_stream(
    spark: SparkSession,
    meds_path: str,
    patients: DataFrame,
    output_dir: str,
    cfg: StudyConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the stream; with ``available_now`` it processes what
    has arrived, in batches, and stops.  Returns the streaming query."""
    updates = dose_updates(medication_stream(spark, meds_path, max_files_per_trigger), patients, cfg)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(_write_changes(output_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_dosing(spark: SparkSession, output_dir: str) -> DataFrame:
    """The dosing table from the committed change folders: per group, the row
    of the latest batch."""
    committed = [
        f"{output_dir}/{CHANGES}/{d}"
        for d in files.list_dirs(spark, f"{output_dir}/{CHANGES}")
        if files.is_complete(spark, f"{output_dir}/{CHANGES}/{d}")
    ]
    schema = "encounter_id string, med string, num_doses long, num_known long, dose_sum double, batch_id long"
    changes = spark.read.schema(schema).parquet(*committed) if committed else spark.createDataFrame([], schema)
    # A group has one row per batch (a replayed batch writes the same row), so
    # picking each column by the latest batch gives one consistent row, and
    # numeric picks keep this a hash aggregation.
    latest = changes.groupBy(KEY, "med").agg(
        *[F.max_by(c, F.col("batch_id")).alias(c) for c in ("num_doses", "num_known", "dose_sum")]
    )
    total = F.when(F.col("num_known") == F.col("num_doses"), F.col("dose_sum"))
    return latest.select(
        KEY,
        "med",
        total.alias("total_iv_dose"),
        "num_doses",
        (total / F.col("num_doses")).alias("iv_mg_dose"),
    )


def streaming_dose_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cfg: StudyConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the dosing stream over ``<source_dir>/meds.parquet`` until it has
    read everything available, then return the current dosing table."""
    path = table_path(source_dir, "meds")
    # A stream skips files it has read, so a table replaced at the same path needs a new folder.
    output_dir = output_dir or files.default_output(spark, "dosing_stream", f"{source_dir} {files.state(spark, path)}")
    patients = Catalog(spark, source_dir).table("patients")
    query = run_dose_stream(spark, path, patients, output_dir, cfg, max_files_per_trigger)
    query.awaitTermination()
    query.stop()
    return current_dosing(spark, output_dir)
