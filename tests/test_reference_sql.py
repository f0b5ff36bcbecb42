"""Every query with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from cohortlens.jobs import build, derivations, followup, ingest, outcomes, reports
from cohortlens.plans.sql import available, reference_sql
from cohortlens.streaming.alerts import live_reaction_alerts
from cohortlens.streaming.dosing import streaming_dose_summary
from compare import diff_rows, duck

WRITES = {
    "review_list": build.review_list,
    "streaming_dose_summary": streaming_dose_summary,
    "live_reaction_alerts": live_reaction_alerts,
    "build_study_tables": build.build_study_tables,
    "ingest_extracts": ingest.ingest_extracts,
    "reaction_timelines": followup.reaction_timelines,
    "cohort_attrition": followup.cohort_attrition,
    "dose_summary": derivations.dose_summary,
    "merge_annotations": derivations.merge_annotations,
    "patients_table": derivations.patients_table,
    "labs_table": derivations.labs_table,
    "therapy_table": derivations.therapy_table,
    "safety_table": derivations.safety_table,
}


def job(name):
    if name in WRITES:
        return WRITES[name]
    return next(getattr(jobs, name) for jobs in (derivations, followup, outcomes, reports) if hasattr(jobs, name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, source, name, tmp_path):
    path, con = source
    fn = job(name)
    df = fn(spark, path, str(tmp_path / "out")) if name in WRITES else fn(spark, path)
    cur = con.execute(reference_sql(name))
    expected = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
