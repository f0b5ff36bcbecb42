"""Delivered CSV extracts, late deliveries, and the study rules that can be changed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.jobs import build, delivery, followup, reports
from cohortlens.operators.aggregates import row_changes
from cohortlens.plans import study as d
from cohortlens.sources.catalog import Catalog
from cohortlens.sources.extracts import CsvExtracts, read_extract
from cohortlens.sources.schemas import KEYS, SCHEMAS
from compare import diff_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_delivered_cells_survive(spark, tmp_path):
    # Made-up comments with everything a CSV cell may hold; columns in another order than the schema's.
    (tmp_path / "labs").mkdir()
    (tmp_path / "labs" / "a.csv").write_bytes(
        b'Row,Lab Result,Lab Test,Collected Date/Time,Encounter Identifier\n'
        b'1," a ""b"", c\r\nd ",hgb,2016-10-01 08:00:00.000001,0007\n2,"",,,0008\n3,,"",bad,0009\n')
    (tmp_path / "labs" / "b.csv").write_text("Row,Lab Result,Lab Test,Collected Date/Time,Encounter Identifier\n")
    got = {r.seq: tuple(r)[:4] for r in CsvExtracts(spark, str(tmp_path)).table("labs").collect()}
    assert got == {1: ("0007", datetime(2016, 10, 1, 8, 0, 0, 1), "hgb", ' a "b", c\r\nd '),
                   2: ("0008", None, None, ""), 3: ("0009", None, "", None)}


def test_a_missing_row_number_comes_from_the_content(spark, tmp_path):
    lines = ["1,2016-10-01 08:00:00,hgb,9", "2,2016-10-01 08:00:00,hgb,9", "1,2016-10-01 08:00:00,hgb,9"]
    header = "encounter_id,lab_ts,lab,lab_result\n"
    for folder, parts in (("one", [lines]), ("two", [lines[2:], lines[:2]])):
        (tmp_path / folder).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / folder / f"{i}.csv").write_text(header + "\n".join(part) + "\n")
    one, two = (sorted(rows(read_extract(spark, str(tmp_path / f), "*.csv", SCHEMAS["labs"]))) for f in ("one", "two"))
    assert one == two and len(set(one)) == 2


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_refresh_equals_a_full_build(spark, data_root, source, tmp_path):
    whole, first, late, out = Catalog(spark, f"{data_root}/{source}"), f"{tmp_path}/first", f"{tmp_path}/late", f"{tmp_path}/out"
    for name in build.INPUTS:
        df = whole.table(name)
        if name in delivery.EVENTS:
            early = F.coalesce(F.col(KEYS[name][1]) < "2016-12-01", F.lit(False))
            df.where(~early).write.parquet(f"{late}/{name}.parquet")
            df = df.where(early)
        df.write.parquet(f"{first}/{name}.parquet")
    build.build_study_tables(spark, first, out)
    old = build.current_tables(spark, out)
    changes = {r.table_name: r for r in delivery.refresh_study_tables(spark, [first], late, out).collect()}
    new = build.current_tables(spark, out)
    build.build_study_tables(spark, whole.root, f"{tmp_path}/full")
    for name, path in build.current_tables(spark, f"{tmp_path}/full").items():
        table = build.read_output(spark, name, new[name])
        assert not diff_rows(rows(table), rows(build.read_output(spark, name, path))), name
        c = changes[name]
        assert c.rows_before == build.read_output(spark, name, old[name]).count()
        assert c.rows_after == table.count() == c.rows_before + c.rows_added - c.rows_removed
    assert len(changes) == 7 and changes["dosing"].rows_added > 0


def test_row_changes(spark):
    schema = "k string, n int, x double, y double"
    before = spark.createDataFrame([("a", 1, 1.0, None), ("b", 1, 3.0, 1.0), ("c", None, None, None), ("d", 1, 1.0, 1.0), ("e", 1, 1.0, 1.0)], schema)
    after = spark.createDataFrame([("a", 1, 1.0 + 1e-12, None), ("b", 1, 3.1, 1.0), ("c", None, None, None), ("c", None, None, None), ("d", 1, 1.0, None)], schema)
    assert rows(row_changes(before, after)) == [(5, 5, 3, 3)]
    assert rows(row_changes(before.select("k"), after.select("k"))) == [(5, 5, 1, 1)]
    assert rows(row_changes(before.limit(0), before.limit(0))) == [(0, 0, 0, 0)]


def test_cohort_rules(spark):
    at = [("1", datetime(2016, 12, 31)), ("2", datetime(2016, 12, 31, 23, 59)), ("3", datetime(2017, 1, 1)), ("4", None)]
    patients = spark.createDataFrame([(k, k, datetime(2016, 12, int(k)), t, " Rehab Center" if k == "2" else "X") for k, t in at], SCHEMAS["patients"])
    meds = patients.select("encounter_id", F.lit("Ferumoxytol ").alias("med"))
    cohort = lambda **rules: {r.encounter_id for r in d.select_cohort(patients, meds, replace(DEFAULT, **rules)).collect()}
    assert cohort() == {"1"}
    assert cohort(whole_end_day=True) == {"1", "2"}
    assert cohort(whole_end_day=True, facilities=("REHAB CENTER",)) == {"2"}
    assert cohort(whole_end_day=True, admitted=(datetime(2016, 12, 1).date(), datetime(2016, 12, 1).date())) == {"1"}


def test_safety_sensitivity_repeats_the_rates_of_each_rule(spark, sf001):
    got = {tuple(r)[:3]: r for r in followup.safety_sensitivity(spark, sf001).collect()}
    assert len(got) == 20
    for whole_day in (False, True):
        for every in (False, True):
            cfg = replace(DEFAULT, whole_end_day=whole_day, first_rescue_only=not every)
            for r in reports.safety_rates(spark, sf001, cfg).collect():
                line = got[whole_day, every, r.flag]
                assert (line.n, line.total, line.percent) == (r.n, r.total, r.percent)
                assert line.difference == pytest.approx(r.percent - got[False, False, r.flag].percent)
