"""Plan checks: every query stays on the JVM, pairs events only through keyed
joins, and never windows raw rows without a partition key."""

from __future__ import annotations

import re

import pytest

from cohortlens.jobs import derivations, reports

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Reports over peer sheets and other small aggregated tables may order globally.
GLOBAL_WINDOW_OK = {"peer_utilization", "peer_duration", "peer_top5_lines", "demographics_baseline"}

JOBS = {n: getattr(derivations, n) for n in dir(derivations) if not n.startswith("_")
        and callable(getattr(derivations, n)) and getattr(derivations, n).__module__ == derivations.__name__}
JOBS.update({n: getattr(reports, n) for n in dir(reports) if not n.startswith("_")
             and callable(getattr(reports, n)) and getattr(reports, n).__module__ == reports.__name__})


# Jobs that write their table return it read back; their plan is the study's.
WRITTEN = {"dose_summary": "dosing", "merge_annotations": "indications", "patients_table": "patients",
           "labs_table": "labs", "therapy_table": "therapy", "safety_table": "safety"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    if name in WRITTEN:
        from cohortlens.plans.runner import Study

        text = plan_text(getattr(Study(spark, sf001), WRITTEN[name]))
    else:
        text = plan_text(JOBS[name](spark, sf001))
    for node in BANNED:
        assert node not in text, f"{name} plans {node}"
    if name not in GLOBAL_WINDOW_OK:
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", text):
            assert m.group(1).strip(), f"{name} has a window without partition keys"


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(derivations.select_cohort(spark, sf001))
    assert "PushedFilters: [IsNotNull(discharge_ts), GreaterThanOrEqual(discharge_ts" in text
    assert "ReadSchema: struct<encounter_id:string,med:string>" in text


def test_staged_study_scans_medications_once_per_signal(spark, sf001):
    """Staging the cohort, doses and spans gives the same safety table while
    the medication extract is read far fewer times."""
    from cohortlens.plans.runner import Study

    plain = Study(spark, sf001).safety
    staged = Study(spark, sf001, staged=True).safety

    def med_scans(df):
        return len(re.findall(r"FileScan parquet [^\n]*meds\.parquet", plan_text(df)))

    assert med_scans(staged) * 2 <= med_scans(plain)
    assert sorted(plain.collect()) == sorted(staged.collect())


@pytest.mark.parametrize("name", ["baseline_labs", "baseline_weight", "admission_labs", "first_rescue_doses"])
def test_row_picks_are_hash_aggregated(spark, sf001, name):
    """First/last-row picks order by one numeric key, so no aggregation in
    these queries falls back to sorting its input."""
    text = plan_text(JOBS[name](spark, sf001))
    assert "SortAggregate" not in text, f"{name} plans a sort-based aggregation"
    assert "HashAggregate" in text
