"""Small operators and sources on hand-made rows, odd values included."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from cohortlens.functions import parse_mdy
from cohortlens.operators.aggregates import baseline_table, flag_summary, sum_strict
from cohortlens.sources.extracts import inline_table, read_extract
from cohortlens.sources.catalog import load_tables
from cohortlens.sources.schemas import SCHEMAS


def test_sum_strict_and_flag_summary(spark):
    df = spark.createDataFrame([("x", 1.0, True), ("x", None, None), ("y", 2.0, False)], "k string, v double, f boolean")
    sums = {r.k: r.s for r in df.groupBy("k").agg(sum_strict("v").alias("s")).collect()}
    assert sums == {"x": None, "y": 2.0}
    r = flag_summary(df, ["f"]).collect()[0]
    assert (r.n, r.total, r.missing, r.percent) == (1, 2, 1, 50.0)


def test_baseline_table(spark):
    df = spark.createDataFrame([(1.0, "F"), (3.0, "M"), (None, "M"), (5.0, None)], "age double, sex string")
    rows = {(r.variable, r.level): r for r in baseline_table(df, ["age"], ["sex"]).collect()}
    assert rows[("n", None)].n == 4
    assert (rows[("age", None)].n, rows[("age", None)].mean, rows[("age", None)].sd) == (3, 3.0, 2.0)
    assert rows[("sex", "M")].n == 2 and abs(rows[("sex", "M")].percent - 200 / 3) < 1e-9


def test_parse_mdy(spark):
    dates = spark.createDataFrame([("10/1/2016",), ("12/31/2016",), ("bad",)], "t string")
    assert [r[0] for r in dates.select(parse_mdy("t")).collect()] == [date(2016, 10, 1), date(2016, 12, 31), None]


def test_read_extract_and_inline(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up extract with a delivered header, a bad number and an empty time.
    (folder / "labs_01.csv").write_text(
        'Encounter,Collected,Test,Result,Seq\n"000123","2016-10-01 08:00:00","HGB ","9.1",7\n'
        '"000124","","iron","n/a",8\n"000125","10/1/2016","iron","30",9\n'
    )
    (folder / "other.csv").write_text("x\n1\n")
    df = read_extract(spark, str(folder), "labs_*.csv", SCHEMAS["labs"],
                      {"encounter_id": "Encounter", "lab_ts": "Collected", "lab": "Test", "lab_result": "Result",
                       "seq": "Seq"})
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("000123", datetime(2016, 10, 1, 8), "HGB ", "9.1", 7), ("000124", None, "iron", "n/a", 8),
                    ("000125", datetime(2016, 10, 1), "iron", "30", 9)]
    t = inline_table(spark, name=["epinephrine", "dopamine"], type="med", group="cont")
    assert sorted(tuple(r) for r in t.collect()) == [("dopamine", "med", "cont"), ("epinephrine", "med", "cont")]


def test_loaded_tables_answer_sql(spark, sf001):
    loaded = load_tables(spark, sf001, ["patients", "blood"])
    joined = spark.sql("SELECT count(DISTINCT encounter_id) FROM patients JOIN blood USING (encounter_id)").first()[0]
    assert joined == loaded["blood"].select("encounter_id").distinct().count()
