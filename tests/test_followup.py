"""Follow-up questions on small made-up tables, with rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from cohortlens.config import DEFAULT
from cohortlens.plans import committee, followup, reports
from cohortlens.sources.schemas import SCHEMAS


def test_review_reconciliation_states(spark):
    cohort = spark.createDataFrame([("e1", "1"), ("e2", "2"), ("e3", "3"), ("e4", None), ("e5", "5"), ("e6", "5")], "encounter_id string, fin string")
    patients = cohort.union(spark.createDataFrame([("e7", "7")], cohort.schema))
    lines = [("1 ", "5"), ("1", "5"), ("2", "1"), ("2", "3"), ("3", None), ("7", "1"), ("9", "1"), (" ", "1")]
    got = followup.review_reconciliation(cohort, spark.createDataFrame(lines, "fin string, indication string"), patients).collect()
    assert {tuple(r) for r in got} == {
        ("1", 1, 2, 1, "reviewed"), ("2", 1, 2, 2, "conflicting"), ("3", 1, 1, 0, "incomplete"), (None, 1, 1, 1, "no_account"),
        ("5", 2, 0, 0, "missing"), ("7", 0, 1, 1, "outside_cohort"), ("9", 0, 1, 1, "unknown")}


def test_committee_figures_run_from_the_axis(spark):
    peers = "hospital string, {} double, is_focal boolean, rank int, {} double"
    use = spark.createDataFrame([("A", 9.0, False, 1, 5.0), ("B", 1.0, True, 2, 5.0)], peers.format("percent_cases", "mean_percent"))
    days = spark.createDataFrame([("A", 2.0, False, 1, 2.0)], peers.format("duration", "mean_duration"))
    lines = spark.createDataFrame([("x", "B", 4.0, 1), ("y", "B", 3.0, 2)], "service_line string, hospital string, percent_cases double, position int")
    reasons = spark.createDataFrame([(None, 60.0, False), ("None", 10.0, True), ("ESRD", 30.0, False)], "new_indication string, percent double, no_indication boolean")
    got = {(r.figure, r.position): (r.label, r.highlight, r.mean_value) for r in followup.committee_figures(use, days, lines, reasons, {"B": "Ours"}).collect()}
    assert got == {("utilization", 1): ("Ours", True, 5.0), ("utilization", 2): ("A", False, 5.0), ("duration", 1): ("A", False, 2.0),
                   ("service_lines", 1): ("y", False, None), ("service_lines", 2): ("x", False, None), ("indications", 1): ("ESRD", False, None),
                   ("indications", 2): ("None", True, None), ("indications", 3): (None, False, None)}


def test_printed_tables_are_sorted_and_rounded_half_even(spark):
    rates = "flag string, n long, total long, percent double"
    low = spark.createDataFrame([("b", 1, 8, 12.505), ("a", 1, 8, 12.505), ("c", 0, 0, None), ("d", 2, 8, 25.0)], rates)
    flags = spark.createDataFrame([("intubated", 3, 1, 8, 2.675), ("rash_med", 1, 1, 8, 0.125)], "flag string, position int, n long, total long, percent double")
    got = [tuple(r) for r in committee.committee_tables({"deficiency_rates": low, "safety_rates": flags}, {"a": "Ferritin"}).collect()]
    assert got[::3] == [("deficiency_rates", i, label, "n", n) for i, label, n in ((1, "d", 2.0), (2, "Ferritin", 1.0), (3, "b", 1.0), (4, "c", 0.0))] + [
        ("safety_rates", 1, "rash_med", "n", 1.0), ("safety_rates", 2, "intubated", "n", 1.0)]
    assert [r[4] for r in got[2::3]] == [25.0, 12.5, 12.5, None, 0.12, 2.68]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(f"2016-10-{text}")


def rows_of(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_product_switches_order_ties_by_name(spark):
    doses = [("e1", "b", ts("05 08:00")), ("e1", "a", ts("05 08:00")), ("e1", "b", ts("05 10:00")), ("e1", "c", ts("05 09:30")), ("e2", "a", ts("05 08:00"))]
    got = followup.product_switches(spark.createDataFrame(doses, "encounter_id string, med string, med_ts timestamp_ntz"))
    assert rows_of(got) == {("e1", 1, "a", ts("05 08:00"), None), ("e1", 2, "b", ts("05 08:00"), 0.0), ("e1", 3, "c", ts("05 09:30"), 1.5)}


def test_hospital_days_are_calendar_days(spark):
    cohort = spark.createDataFrame([("e1", ts("02 23:59"))], "encounter_id string, admit_ts timestamp_ntz")
    times = ["03 00:01", "03 12:00", "02 01:00", "01 23:59", "05 00:00"]
    doses = spark.createDataFrame([("e1", "a", ts(t)) for t in times], "encounter_id string, med string, med_ts timestamp_ntz")
    assert rows_of(followup.doses_per_hospital_day(doses, cohort)) == {("e1", "a", 2, 2), ("e1", "a", 1, 1), ("e1", "a", 0, 1), ("e1", "a", 4, 1)}


def test_hgb_response_takes_the_last_result_on_each_side(spark):
    results = [("e1", "04 08:00", 8.0), ("e1", "05 08:00", 9.0), ("e1", "06 08:00", 12.0), ("e1", "07 08:00", 10.0), ("e2", "04 08:00", 8.0),
               ("e3", "05 07:00", 7.0), ("e3", "06 07:00", 8.0)]
    clean = spark.createDataFrame([(e, "hgb", ts(t), v, i) for i, (e, t, v) in enumerate(results)],
                                  "encounter_id string, lab string, lab_ts timestamp_ntz, lab_result double, seq long")
    doses = [("e1", ts("05 08:00"), 100.0), ("e1", ts("07 08:00"), 200.0), ("e1", ts("07 08:01"), 50.0), ("e2", ts("05 08:00"), 100.0), ("e3", ts("05 08:00"), None)]
    spans = spark.createDataFrame([(e, ts("05 08:00")) for e in ("e1", "e2", "e3")], "encounter_id string, iron_start timestamp_ntz")
    blood = spark.createDataFrame([("e1", ts("05 08:00"), "prbc"), ("e1", ts("06 08:00"), "ffp"), ("e3", ts("06 07:00"), " PRBC")],
                                  "encounter_id string, blood_ts timestamp_ntz, blood_prod string")
    got = followup.hgb_response(clean, spark.createDataFrame(doses, "encounter_id string, med_ts timestamp_ntz, med_dose double"), spans, blood)
    assert rows_of(got) == {("e1", 9.0, 10.0, 1.0, 2.0, 300.0, False), ("e3", 7.0, 8.0, 1.0, 1.0, None, True)}


def test_attrition_counts_an_admission_at_its_first_failed_criterion(spark):
    stays = [("passes", " Main Campus", "2016-07-01", True), ("elsewhere", "other", "2016-08-01", True), ("late", "north campus", "2017-01-02", True),
             ("untreated", "rehab center", "2016-08-01", True), ("still in", "rehab center", "2016-08-01", False), ("undescribed", "main campus", "2016-08-01", True)]
    patients = spark.createDataFrame([(e, e, datetime.fromisoformat(a), ts("10 12:00") if out else None, f) for e, f, a, out in stays], SCHEMAS["patients"])
    treated = [e for e, *_ in stays if e not in ("late", "untreated")]
    meds = spark.createDataFrame([(e, 1, ts("05 08:00"), "iron sucrose", 100.0, None, "ward", None, None, i) for i, e in enumerate(treated)], SCHEMAS["meds"])
    described = patients.where("encounter_id != 'undescribed'").select("encounter_id")
    got = followup.cohort_attrition(*followup.criteria(patients, meds, described))
    assert rows_of(got) == {
        ("facility", 1, 1, 5, 1, 83.333333), ("admission", 2, 1, 4, 1, 66.666667), ("index_drug", 3, 1, 3, 2, 50.0),
        ("discharge", 4, 1, 2, 1, 33.333333), ("demographics", 5, 1, 1, 1, 16.666667)}


def test_signals_on_the_edges_of_both_windows(spark):
    stays = [(e, ts("01 00:00"), ts("09 00:00"), ts("05 12:00")) for e in ("before", "after", "both", "neither")] + [
        ("left early", ts("01 00:00"), ts("05 17:59"), ts("05 12:00"))]
    events = [("before", "05 06:00"), ("after", "05 12:00"), ("both", "05 11:59"), ("both", "05 18:00"), ("neither", "05 18:01"), ("neither", "05 05:59"),
              ("left early", "05 12:10")]
    given = spark.createDataFrame([(e, ts(t)) for e, t in events], "encounter_id string, med_ts timestamp_ntz")
    got = followup.signals_before_and_after(
        spark.createDataFrame(stays, "encounter_id string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, iron_start timestamp_ntz"),
        {"rescue": (given, "med_ts", timedelta(hours=6)), "ventilation": (given.limit(0), "med_ts", timedelta(hours=6))})
    assert rows_of(got) == {("rescue", 4, 1, 1, 1, 1, 1.0), ("ventilation", 4, 0, 0, 0, 4, None)}


def test_peer_rankings_and_top_fives(spark):
    focal = DEFAULT.focal_hospital
    peers = [("A", 5.0, 2.0), (focal, 5.0, 4.0), ("C", 2.0, 3.0)]
    totals = spark.createDataFrame(peers, "hospital string, percent_cases double, duration double")
    assert rows_of(reports.peer_utilization(totals)) == {("A", 5.0, False, 1, 4.0), (focal, 5.0, True, 2, 4.0), ("C", 2.0, False, 3, 4.0)}
    assert rows_of(reports.peer_duration(totals)) == {(focal, 4.0, True, 1, 3.0), ("C", 3.0, False, 2, 3.0), ("A", 2.0, False, 3, 3.0)}

    # Tied for fifth place in one line, sixth in the next, and without a figure in the last.
    lines = {"cardiology": (5.0, [9.0, 8.0, 7.0, 6.0, 5.0]), "neurology": (4.0, [9.0, 8.0, 7.0, 6.0, 5.0]), "oncology": (None, [None])}
    service = [(line, h, v) for line, (own, others) in lines.items() for h, v in [(focal, own), *((f"H{i}", v) for i, v in enumerate(others))]]
    service = spark.createDataFrame(service, "service_line string, hospital string, percent_cases double")
    assert rows_of(reports.peer_top5_share(service)) == {(1, 2, 50.0)}
    assert rows_of(reports.peer_top5_lines(service)) == {("cardiology", focal, 5.0, 1)}
