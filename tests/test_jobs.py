"""Jobs that write: the study build and its restart, ingest, the dosing
stream, the review export and the sheet reader."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortlens.jobs import build, derivations, ingest
from cohortlens.plans.runner import Study
from cohortlens.sources import files
from cohortlens.sources.sheets import parse_range, read_sheet_range
from cohortlens.streaming.alerts import alerts, current_alerts, run_alert_stream, watched_doses
from cohortlens.streaming.dosing import current_dosing, run_dose_stream, streaming_dose_summary
from cohortlens.sources.catalog import Catalog


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_build_then_rerun_publishes_a_new_version(spark, sf001, tmp_path):
    out = str(tmp_path / "study")
    first = dict(build.build_study_tables(spark, sf001, out).collect())
    assert set(first) == {"patients", "labs", "therapy", "dosing", "safety", "indications", "review_list"}
    assert first["patients"] == Study(spark, sf001).patients.count()
    v1 = build.published_version(spark, out)
    second = dict(build.build_study_tables(spark, sf001, out).collect())
    assert second == first
    assert build.published_version(spark, out) > v1
    tables = build.current_tables(spark, out)
    safety = spark.read.parquet(tables["safety"])
    assert rows(safety) == rows(Study(spark, sf001).safety)


def test_table_jobs_publish_a_new_version_per_run(spark, sf001, tmp_path):
    out = str(tmp_path / "safety")
    first = derivations.safety_table(spark, sf001, out)
    v1 = build.published_version(spark, out)
    second = derivations.safety_table(spark, sf001, out)
    assert build.published_version(spark, out) > v1
    assert len(files.list_dirs(spark, f"{out}/versions")) == 2
    assert rows(first) == rows(second) == rows(Study(spark, sf001).safety)
    assert rows(spark.read.parquet(build.current_tables(spark, out)["safety"])) == rows(first)


def test_restart_keeps_finished_tables(spark, sf001, tmp_path):
    out = tmp_path / "study"
    build.build_study_tables(spark, sf001, str(out))
    # Turn the published build into a stopped one: drop its manifest and the
    # commit marker of one table, as a stop in the middle would leave them.
    version = build.published_version(spark, str(out))
    base = out / "versions" / version
    (base / "_MANIFEST.json").unlink()
    (base / "labs.parquet" / "_SUCCESS").unlink()
    counts = dict(build.restart_study_build(spark, sf001, str(out)).collect())
    manifest = files.read_json(spark, str(out / "versions" / build.published_version(spark, str(out)) /
                                          "_MANIFEST.json"))
    assert manifest["actions"]["labs"] == "written"
    assert manifest["actions"]["safety"] == "kept"
    assert manifest["tables"]["safety"].startswith(str(base))
    assert counts["labs"] == Study(spark, sf001).labs.count()
    labs = spark.read.parquet(manifest["tables"]["labs"])
    assert rows(labs) == rows(Study(spark, sf001).labs)


def test_review_list_csv_keeps_leading_zeros(spark, sf001, tmp_path):
    out = str(tmp_path / "review")
    listed = build.review_list(spark, sf001, out)
    version = files.list_dirs(spark, f"{out}/versions")[0]
    back = build.read_output(spark, "review_list", f"{out}/versions/{version}/review_list.csv")
    assert rows(back) == rows(listed)
    zeros = [r.fin for r in listed.collect() if r.fin and r.fin.startswith("0")]
    assert sorted(zeros) == sorted(r.fin for r in back.collect() if r.fin and r.fin.startswith("0"))


def test_ingest_law_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    counts = {r.table_name: r for r in ingest.ingest_extracts(spark, odd, out).collect()}
    for r in counts.values():
        assert r.rows_read == r.rows_written + r.rows_quarantined
    meds = spark.read.parquet(f"{odd}/meds.parquet")
    assert counts["meds"].rows_read == meds.count()
    version = files.list_dirs(spark, f"{out}/versions")[0]
    conformed = ingest.conformed_table(spark, f"{out}/versions/{version}", "meds")
    assert conformed.where(F.col("med") != F.lower(F.trim("med"))).count() == 0
    again = {r.table_name: tuple(r) for r in ingest.ingest_extracts(spark, odd, out).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}


def test_ingest_rejects_blank_keys(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # Made-up rows: one good, one with a blank key, one without a time.
    df = spark.createDataFrame(
        [("e1", "2016-10-01 08:00:00", "HGB ", "9"), ("  ", "2016-10-01 08:00:00", "hgb", "9"),
         ("e2", None, "hgb", "9")], "encounter_id string, t string, lab string, lab_result string")
    df.select("encounter_id", F.to_timestamp_ntz("t").alias("lab_ts"), "lab", "lab_result",
              F.lit(1).cast("long").alias("seq")).write.parquet(str(src / "labs.parquet"))
    out = str(tmp_path / "out")
    r = ingest.ingest_extracts(spark, str(src), out, tables=("labs",)).collect()[0]
    assert (r.rows_read, r.rows_written, r.rows_quarantined) == (3, 1, 2)
    version = files.list_dirs(spark, f"{out}/versions")[0]
    kept = ingest.conformed_table(spark, f"{out}/versions/{version}", "labs").collect()
    assert [k.lab for k in kept] == ["hgb"]


def test_dose_stream_survives_restart(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(f"{sf001}/meds.parquet")
    parts = 5
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    out = str(tmp_path / "stream")
    patients = Catalog(spark, sf001).table("patients")
    # First run sees two files, then stops.
    for i in range(2):
        pq.write_table(chunks[i], landing / f"meds-{i}.parquet")
    run_dose_stream(spark, str(landing), patients, out, max_files_per_trigger=1).awaitTermination()
    # More files arrive; a new run resumes from the checkpoint.
    for i in range(2, parts):
        pq.write_table(chunks[i], landing / f"meds-{i}.parquet")
    run_dose_stream(spark, str(landing), patients, out, max_files_per_trigger=2).awaitTermination()
    got = current_dosing(spark, out)
    want = Study(spark, sf001).dosing
    g = {(r.encounter_id, r.med): r for r in got.collect()}
    w = {(r.encounter_id, r.med): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, r in w.items():
        assert g[k].num_doses == r.num_doses
        assert (g[k].total_iv_dose is None) == (r.total_iv_dose is None)
        if r.total_iv_dose is not None:
            assert abs(g[k].total_iv_dose - r.total_iv_dose) < 1e-6


def test_dose_stream_from_table_folder(spark, sf001, tmp_path):
    got = streaming_dose_summary(spark, sf001, str(tmp_path / "s"))
    assert got.count() == Study(spark, sf001).dosing.count()


def test_parse_range():
    assert parse_range("C42:I66") == (42, 66, 2, 8)
    assert parse_range("B43:I637") == (43, 637, 1, 8)
    assert parse_range("AA1:AB2") == (1, 2, 26, 27)


def test_read_sheet_range(spark, tmp_path):
    sheets = tmp_path / "sheets"
    sheets.mkdir()
    # Made-up benchmark sheets: a title band, a header at C3, a blank row,
    # a quoted comma and a missing number.
    (sheets / "one.csv").write_text(
        "Peer report,,,\n\n,,hospital,percent,cases\n,,\"1 A, North\",2.5,10\n,,,,\n,,2 B,,7\n,,3 C,x,1\n"
    )
    (sheets / "two.csv").write_text("t\n\n,,hospital,percent,cases\n,,4 D,1.0,3\n")
    df = read_sheet_range(spark, str(sheets), "C3:E9", ["hospital", "percent", "cases"],
                          ["string", "double", "bigint"])
    got = sorted((r.hospital, r.percent, r.cases, r.sheet_row) for r in df.collect())
    assert got == [("1 A, North", 2.5, 10, 4), ("2 B", None, 7, 6), ("3 C", None, 1, 7), ("4 D", 1.0, 3, 4)]


def test_reports_from_published_build(spark, sf001, tmp_path):
    from cohortlens.plans import reports

    out = str(tmp_path / "study")
    build.build_study_tables(spark, sf001, out)
    published = build.published_study(spark, sf001, out)
    fresh = build.Study(spark, sf001)
    assert rows(reports.safety_rates(published.safety)) == rows(reports.safety_rates(fresh.safety))
    assert rows(reports.deficiency_rates(published.labs)) == rows(reports.deficiency_rates(fresh.labs))


def test_study_on_conformed_tables(spark, odd, tmp_path):
    from dataclasses import replace

    from cohortlens.config import DEFAULT
    from cohortlens.plans.runner import Study

    out = str(tmp_path / "ingest")
    ingest.ingest_extracts(spark, odd, out)
    version = files.list_dirs(spark, f"{out}/versions")[0]
    cfg = replace(DEFAULT, conformed_names=True)
    conformed = Study(spark, odd, cfg, catalog=Catalog.conformed(spark, f"{out}/versions/{version}"))
    raw = Study(spark, odd)
    for name in ("dosing", "patients", "labs", "therapy", "safety", "indications", "pressor_runs", "vent_episodes"):
        assert rows(getattr(conformed, name)) == rows(getattr(raw, name)), name
    plan = conformed.doses._jdf.queryExecution().executedPlan().toString()
    assert "In(med, [" in plan


def finish(query):
    query.awaitTermination()
    query.stop()


def test_dose_stream_replayed_batch_counts_once(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(f"{sf001}/meds.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "meds-0.parquet")
    pq.write_table(table.slice(half), landing / "meds-1.parquet")
    out = tmp_path / "stream"
    patients = Catalog(spark, sf001).table("patients")
    finish(run_dose_stream(spark, str(landing), patients, str(out), max_files_per_trigger=1))
    # Forget that the last batch committed, as a crash after its write but
    # before its commit would: the restart replays it and writes it again.
    commits = sorted((out / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    finish(run_dose_stream(spark, str(landing), patients, str(out), max_files_per_trigger=1))
    batches = [d.name.split("-")[0] for d in (out / "changes").iterdir() if d.is_dir()]
    assert len(batches) > len(set(batches))
    got = {(r.encounter_id, r.med): r.num_doses for r in current_dosing(spark, str(out)).collect()}
    want = {(r.encounter_id, r.med): r.num_doses for r in Study(spark, sf001).dosing.collect()}
    assert got == want


def test_alerts_do_not_depend_on_order_of_arrival_or_restarts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/meds.parquet")
    shuffled = table.take(np.random.default_rng(1).permutation(table.num_rows))
    landing, out = tmp_path / "landing", str(tmp_path / "alerts")
    landing.mkdir()
    classes = Catalog(spark, sf001).table("med_classes")
    third = table.num_rows // 3
    for i, part in enumerate((shuffled.slice(0, third), shuffled.slice(third, third), shuffled.slice(2 * third), shuffled.slice(0, 500))):
        pq.write_table(part, landing / f"meds-{i}.parquet")  # the last file repeats rows
        if i in (0, 3):  # stopped after the first file, then resumed
            finish(run_alert_stream(spark, str(landing), classes, out, max_files_per_trigger=2))
    want = alerts(*[watched_doses(Catalog(spark, sf001).table("meds"), classes).where(f) for f in ("not is_iron", "is_iron")])
    got = sorted(tuple(r)[:5] for r in current_alerts(spark, out).collect())
    assert got == sorted(map(tuple, want.collect())) and len(got) > 20


def test_restart_follows_two_stops_and_notices_new_inputs(spark, sf001, tmp_path):
    src, out = tmp_path / "src", tmp_path / "study"
    src.mkdir()
    for table in Path(sf001).glob("*.parquet"):  # contents only: the originals may be read-only
        if table.stem != "annotations":
            shutil.copyfile(table, src / table.name)
    none = spark.read.parquet(f"{sf001}/annotations.parquet").limit(0)
    none.write.parquet(str(src / "annotations.parquet"))
    first = dict(build.build_study_tables(spark, str(src), str(out)).collect())
    assert first["indications"] == 0 and len(first) == 7
    for lost in ("labs", "safety"):  # stopped before one table was done, twice
        base = out / "versions" / build.published_version(spark, str(out))
        (base / "_MANIFEST.json").unlink()
        if (base / f"{lost}.parquet").exists():
            (base / f"{lost}.parquet" / "_SUCCESS").unlink()
        assert dict(build.restart_study_build(spark, str(src), str(out)).collect()) == first
    version = build.published_version(spark, str(out))
    actions = files.read_json(spark, f"{out}/versions/{version}/_MANIFEST.json")["actions"]
    assert set(actions.values()) == {"kept"}
    assert dict(build.restart_study_build(spark, str(src), str(out)).collect()) == first
    assert build.published_version(spark, str(out)) == version  # complete and unchanged
    kept = spark.read.parquet(f"{sf001}/patients.parquet").orderBy("encounter_id").limit(300)
    (src / "patients.parquet").unlink()
    kept.write.parquet(str(src / "patients.parquet"))
    again = dict(build.restart_study_build(spark, str(src), str(out)).collect())
    assert again["patients"] == Study(spark, str(src)).patients.count() < first["patients"]


def test_ingest_of_empty_good_and_bad_extracts(spark, tmp_path):
    # Made-up lab rows: none at all, all good, all without a key.
    for case, keys in (("none", []), ("good", ["e1", "e2"]), ("bad", [None, " "])):
        labs = spark.createDataFrame([(k, "hgb", "9", 1) for k in keys], "encounter_id string, lab string, lab_result string, seq long")
        labs.withColumn("lab_ts", F.lit("2016-10-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/{case}/labs.parquet")
        row = ingest.ingest_extracts(spark, f"{tmp_path}/{case}", f"{tmp_path}/{case}-out", tables=("labs",)).collect()
        assert [tuple(r) for r in row] == [("labs", len(keys), len(keys) * (case == "good"), len(keys) * (case == "bad"))]
        version = files.list_dirs(spark, f"{tmp_path}/{case}-out/versions")[0]
        manifest = files.read_json(spark, f"{tmp_path}/{case}-out/versions/{version}/_MANIFEST.json")
        assert "reject_reason" not in spark.read.parquet(manifest["conformed"]["labs"]).columns
        assert "reject_reason" in spark.read.parquet(manifest["quarantine"]["labs"]).columns


def test_sheet_cells_keep_line_breaks_and_open_ranges(spark, tmp_path):
    # An invented review sheet with a comment of two lines.
    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "a.csv").write_text('fin,comments\n001,"two\nlines, ""quoted"""\n002,plain\n')
    got = read_sheet_range(spark, str(tmp_path / "s"), "A1:B", ["fin", "comments"], ["string", "string"]).collect()
    assert sorted((r.fin, r.comments, r.sheet_row) for r in got) == [("001", 'two\nlines, "quoted"', 2), ("002", "plain", 3)]
