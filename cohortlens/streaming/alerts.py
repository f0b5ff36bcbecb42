"""Alerts for rescue drugs given soon after IV iron, while medication records arrive.

Records come in any order and however late, so no watermark may drop them.  Each
micro-batch adds its iron and rescue doses to a table split by day and joins them with
the doses seen on the days around them: new rescue doses with all iron, and earlier
rescue doses with new iron.

An alert names the latest iron dose before the rescue dose.  More iron can only make
that later, so the current alerts are the latest found per rescue dose.  A batch that is
replayed after a crash adds the same doses and alerts again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import hours_between, shift_time
from cohortlens.jobs.publish import publish_table
from cohortlens.operators.joins import events_after
from cohortlens.plans.study import KEY, index_drug_rows, name_col, single_rescue_doses
from cohortlens.sources import files
from cohortlens.sources.catalog import Catalog, table_path
from cohortlens.streaming.dosing import medication_stream

SEEN = "encounter_id string, med string, med_ts timestamp_ntz, seq long, is_iron boolean, day date"
ALERTS = "seq long, encounter_id string, med string, rescue_ts timestamp_ntz, dose_ts timestamp_ntz"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if files.exists(spark, path) else spark.createDataFrame([], schema)


def watched_doses(meds: DataFrame, med_classes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Iron doses and single rescue doses of all encounters, each with its day."""
    columns = [KEY, "med", "med_ts", "seq"]
    iron = index_drug_rows(meds, cfg).withColumn("med", name_col("med", cfg)).select(*columns, F.lit(True).alias("is_iron"))
    rescue = single_rescue_doses(meds, med_classes, cfg).select(*columns, F.lit(False).alias("is_iron"))
    return iron.union(rescue).where("med_ts is not null").withColumn("day", F.to_date("med_ts"))


def alerts(rescue: DataFrame, iron: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per rescue dose the latest iron dose at the same time or up to the rescue window earlier."""
    given = iron.select(KEY, F.col("med_ts").alias("dose_ts")).distinct()
    drugs = rescue.select("seq", KEY, "med", F.col("med_ts").alias("rescue_ts")).distinct()
    pairs = events_after(drugs, given, [KEY], "rescue_ts", "dose_ts", cfg.rescue_window, cfg.time_bucket)
    return pairs.groupBy("seq", KEY, "med", "rescue_ts").agg(F.max("dose_ts").alias("dose_ts")).select("seq", KEY, "med", "rescue_ts", "dose_ts")


def _handle_batch(med_classes: DataFrame, output_dir: str, cfg: StudyConfig):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = files.checkpointed(watched_doses(batch, med_classes, cfg))
        new.write.mode("append").partitionBy("day").parquet(f"{output_dir}/seen")
        first, last = new.agg(F.min(shift_time("med_ts", -cfg.rescue_window)), F.max(shift_time("med_ts", cfg.rescue_window))).first()
        if first is None:
            return
        seen = _read(spark, f"{output_dir}/seen", SEEN).where(F.col("day").between(first.date(), last.date()))
        found = alerts(new.where("not is_iron"), seen.where("is_iron"), cfg).union(alerts(seen.where("not is_iron"), new.where("is_iron"), cfg))
        found.write.mode("append").parquet(f"{output_dir}/alerts")
    return handle


def run_alert_stream(spark: SparkSession, meds_path: str, med_classes: DataFrame, output_dir: str, cfg: StudyConfig = DEFAULT,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start or resume the stream; with ``available_now`` it handles what has arrived and
    stops.  Returns the streaming query."""
    writer = (medication_stream(spark, meds_path, max_files_per_trigger).writeStream
              .option("checkpointLocation", f"{output_dir}/checkpoint").foreachBatch(_handle_batch(med_classes, output_dir, cfg)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per rescue dose with an iron dose shortly before it, as far as records have arrived."""
    found = _read(spark, f"{output_dir}/alerts", ALERTS).groupBy("seq", KEY, "med", "rescue_ts").agg(F.max("dose_ts").alias("dose_ts"))
    return found.select("seq", KEY, "med", "rescue_ts", "dose_ts", hours_between("dose_ts", "rescue_ts").alias("hours"))


def live_reaction_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None, cfg: StudyConfig = DEFAULT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over ``<source_dir>/meds.parquet`` until it has read everything
    available, publish the alerts table and return it."""
    path = table_path(source_dir, "meds")
    output_dir = output_dir or files.default_output(spark, "reaction_alerts", f"{source_dir} {files.state(spark, path)}")
    query = run_alert_stream(spark, path, Catalog(spark, source_dir).table("med_classes"), output_dir, cfg, max_files_per_trigger)
    query.awaitTermination()
    query.stop()
    return publish_table(spark, current_alerts(spark, output_dir), f"{output_dir}/table", "alerts")
