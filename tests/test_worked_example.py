"""The hand-made study gives the values fixed by reading each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import reports
from cohortlens.plans.study import safety_table
from worked_example import study, ts


@pytest.fixture(scope="module")
def s(spark):
    return study(spark)


def by_key(df, key="encounter_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_cohort_excludes_late_discharge(s):
    assert sorted(r.encounter_id for r in s.cohort.collect()) == ["e1", "e2", "e3"]


def test_dosing(s):
    d = {(r.encounter_id, r.med): r for r in s.dosing.collect()}
    assert d[("e1", "iron sucrose")].total_iv_dose == 300
    assert d[("e1", "iron sucrose")].num_doses == 2
    assert d[("e1", "iron sucrose")].iv_mg_dose == 150
    assert d[("e2", "iron dextran")].total_iv_dose == 50
    assert d[("e3", "iron sucrose")].total_iv_dose is None
    assert d[("e3", "iron sucrose")].num_doses == 2
    assert d[("e3", "iron sucrose")].iv_mg_dose is None


def test_oral_flags_edges(s):
    t = by_key(s.therapy)
    assert (t["e1"]["po_prior_to_iv"], t["e1"]["po_after_iv"]) == (True, False)
    assert (t["e2"]["po_prior_to_iv"], t["e2"]["po_after_iv"]) == (False, True)
    assert (t["e3"]["po_prior_to_iv"], t["e3"]["po_after_iv"]) == (False, False)


def test_transfusions_closed_two_day_edge(s):
    t = by_key(s.therapy)
    assert t["e1"]["num_prbc"] == 1
    assert t["e2"]["num_prbc"] is None and t["e3"]["num_prbc"] is None


def test_weight_first_of_tie_kg_only(s):
    p = by_key(s.patients)
    assert p["e1"]["weight"] == 71
    assert p["e2"]["weight"] is None and p["e3"]["weight"] is None
    assert len(p) == 3


def test_labs(s):
    lab = by_key(s.labs)
    assert lab["e1"]["lab_admit_ferritin"] == 100
    assert lab["e2"]["lab_admit_ferritin"] == 150
    assert lab["e1"]["lab_baseline_ferritin"] == 110
    assert lab["e2"]["lab_baseline_ferritin"] is None
    assert lab["e1"]["lab_baseline_transferrin_sat"] == pytest.approx(10)
    assert (lab["e1"]["hgb_drop"], lab["e1"]["hgb_change"]) == (True, -2)
    assert (lab["e2"]["hgb_drop"], lab["e2"]["hgb_change"]) == (False, None)
    assert (lab["e3"]["hgb_drop"], lab["e3"]["hgb_change"]) == (False, None)


def test_safety_flags(s):
    safety = by_key(s.safety)
    expect = {
        "e1": (True, True, True, False, True),
        "e2": (False, False, False, False, False),
        "e3": (False, False, False, True, True),
    }
    for e, flags in expect.items():
        row = safety[e]
        assert (row["rash_med"], row["rescue_med"], row["sbp_drop"], row["intubated"], row["anaphylaxis"]) == flags


def test_pressor_excludes_only_that_dose(s):
    assert [tuple(r) for r in s.on_pressor.select("encounter_id").collect()] == [("e2",)]
    assert s.sbp_drop.where(F.col("encounter_id") == "e2").count() == 0


def test_match_grain_fan_out(s):
    counts = {r.encounter_id: r["count"] for r in s.safety_match.groupBy("encounter_id").count().collect()}
    assert counts == {"e1": 4, "e2": 1, "e3": 1}


def test_match_grain_in_small_chunks(s):
    chunked = safety_table(s.patients, s.signal_counts, grain="match", fan_chunk=3)
    assert sorted(tuple(r) for r in chunked.collect()) == sorted(tuple(r) for r in s.safety_match.collect())


def test_reports(s):
    rates = {r.flag: (r.n, r.total) for r in reports.safety_rates(s.safety).collect()}
    assert rates["anaphylaxis"] == (2, 3)
    deficiency = {r.flag: (r.n, r.total) for r in reports.deficiency_rates(s.labs).collect()}
    assert deficiency == {"low_ferritin": (1, 2), "low_tsat": (1, 1), "both_low": (1, 2)}
    products = {r.med: r.n for r in reports.product_counts(s.dosing, s.patients).collect()}
    assert products["iron sucrose"] == 2


def test_annotations_decode_and_link_to_every_encounter_of_an_account(s):
    rows = sorted((r.encounter_id or "", r.indication) for r in s.indications.collect())
    assert rows == [("", "7"), ("e1", "esrd,bleed"), ("e2", "other"), ("e3", "other"), ("e3", "other"), ("e9", "other"), ("e9", "other")]


def rows_of(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_indication_reports(s):
    lines, labs, therapy = s.indications, s.labs, s.therapy
    assert rows_of(reports.indication_frequency(lines)) == {("ESRD,Bleed", 1, 4, 25.0), ("Other", 3, 4, 75.0)}
    assert rows_of(reports.other_anemia_split(lines)) == {("Anemia", 1, 3, 33.333333), ("Non-Anemia", 2, 3, 66.666667)}
    assert rows_of(reports.regrouped_indications(lines)) == {
        ("ESRD,bleed", 1, 4, 25.0, False), ("Bleed/Anemia", 1, 4, 25.0, False), ("Other", 2, 4, 50.0, False)}
    assert rows_of(reports.hgb_drop_in_anemia(lines, labs)) == {(False, 1)}
    assert rows_of(reports.indications_without_study(labs, lines)) == {("other", 3)}
    assert rows_of(reports.anemia_without_study(labs, lines)) == {("Anemia", 1, 2, 50.0), ("Non-Anemia", 1, 2, 50.0)}
    assert rows_of(reports.transfused_by_indication(therapy, lines)) == {("esrd,bleed", 1)}
    assert rows_of(reports.transfusion_rate_by_indication(lines, therapy)) == {("ESRD,Bleed", 1, 1, 100.0), ("Other", 0, 5, 0.0), ("7", 0, 1, 0.0)}


def test_safety_rates_by_product(s):
    assert rows_of(reports.safety_rates_by_product(s.dosing, s.safety)) == {("iron sucrose", 2, 1, 1, 1, 1, 2), ("iron dextran", 1, 0, 0, 0, 0, 0)}


def test_doses_by_weight_and_time_to_the_first(s):
    assert rows_of(reports.weight_based_dosing(s.dosing, s.patients)) == {("e1", "iron sucrose", 71.0, 4.225352, 2.112676)}
    admitted, first = ts("2016-10-01 00:00:00"), ts("2016-10-05 08:00:00")
    assert rows_of(reports.time_to_first_dose(s.cohort, s.spans)) == {(e, f, admitted, first, 104.0) for e, f in (("e1", "A"), ("e2", "A"), ("e3", "B"))}


def test_signal_details(s):
    first, second = ts("2016-10-05 08:00:00"), ts("2016-10-05 12:00:00")
    drugs = {("e1", signal, dose, "famotidine", None, None, hours) for signal in ("rash", "rescue") for dose, hours in ((first, 6.0), (second, 2.0))}
    assert rows_of(reports.safety_signal_details(s.rash, s.rescue, s.sbp_drop, s.intubation)) == drugs | {
        ("e1", "sbp_drop", first, None, 100.0, 89.0, None), ("e3", "intubation", first, None, None, None, 6.0)}
