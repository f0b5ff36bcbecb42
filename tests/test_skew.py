"""A hot key (one encounter holding a third of all rows) is spread over many
shuffle partitions by the time-bucketed operators, and results stay exact."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlens.jobs import derivations, followup, reports
from cohortlens.operators.episodes import infusion_runs
from cohortlens.operators.joins import events_in_window, join_spread, latest_at_or_before
from cohortlens.operators.sequences import neighbors
from cohortlens.operators.windows import rolling_change
from cohortlens.plans.followup import reaction_timelines
from cohortlens.plans.study import doses_on_pressor, rescue_signal, safety_table, sbp_around_dose
from cohortlens.sources.files import checkpointed

T0 = datetime(2016, 10, 1)


@pytest.fixture()
def uncoalesced(spark):
    # A join that AQE turns into a broadcast join reads its big side with a
    # local shuffle reader, whose partitions follow the map tasks rather than
    # the keys; turned off so partition ids show the operator's own shuffle.
    # The rows here are few enough that AQE may broadcast the row side of an
    # edge fix-up join and stream the small per-bucket side instead; with a
    # table of real size the rows are never broadcast, so broadcasting is off.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.adaptive.localShuffleReader.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.localShuffleReader.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def hot_rows():
    hot = [("hot", T0 + timedelta(minutes=37 * i), float(i % 13), i) for i in range(3000)]
    rest = [(f"k{i % 50}", T0 + timedelta(minutes=11 * i), float(i % 7), 10_000 + i) for i in range(6000)]
    return hot + rest


def hot_partitions(df, computed: str) -> int:
    """Shuffle partitions holding the hot key's rows.  The partition id is
    taken before filtering and the operator's own output column is used, so
    the optimizer can neither move the filter nor prune the operator."""
    tagged = df.withColumn("_pid", F.spark_partition_id())
    per = tagged.where(F.col("k") == "hot").groupBy("_pid").agg(F.count(computed).alias("n"))
    return per.where(F.col("n") > 0).count()


def test_rolling_change_spreads_hot_key(uncoalesced):
    df = uncoalesced.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    out = rolling_change(df, ["k"], "ts", "v", timedelta(hours=48))
    assert hot_partitions(out, "change") > 4
    assert out.count() == df.count()


def test_sequence_neighbors_spread_hot_key(uncoalesced):
    df = uncoalesced.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    out = neighbors(df, ["k"], "ts", "seq", ["v"], timedelta(days=1))
    assert hot_partitions(out, "prev_v") > 4
    hot = sorted((r.ts, r.v, r.prev_v) for r in out.where("k = 'hot'").collect())
    assert [p for _, _, p in hot] == [None] + [v for _, v, _ in hot[:-1]]


def test_range_join_spreads_hot_key(uncoalesced):
    df = uncoalesced.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    anchors = df.where(F.col("seq") % 10 == 0).select("k", F.col("ts").alias("at"), F.col("seq").alias("aid"))
    pairs = events_in_window(df, anchors, ["k"], "ts", "at", timedelta(hours=12), timedelta(hours=6))
    assert hot_partitions(pairs, "aid") > 4


def test_infusion_runs_spread_hot_key(uncoalesced):
    rows = [(k, ts, v % 3, seq) for k, ts, v, seq in hot_rows()]
    df = uncoalesced.createDataFrame(rows, "k string, ts timestamp_ntz, rate double, seq long")
    out = infusion_runs(df, ["k"], "ts", "seq", "rate", timedelta(hours=24), timedelta(days=1))
    assert hot_partitions(out, "run_id") > 4
    assert out.count() == df.count()


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_lookup_join_spreads_hot_key(uncoalesced, how):
    df = uncoalesced.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    some = df.where("k in ('hot', 'k1', 'k2')")
    out = join_spread(df, some.select("k").distinct(), ["k"], "ts", how)
    assert hot_partitions(out, "v") > 4
    assert sorted(map(tuple, out.select(*df.columns).collect())) == sorted(map(tuple, some.collect()))


def test_latest_row_of_a_hot_key(uncoalesced):
    df = uncoalesced.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    at = T0 + timedelta(days=20)
    anchors = df.select("k").distinct().withColumn("at", F.lit(at).cast("timestamp_ntz"))
    got = dict(latest_at_or_before(df, anchors, ["k"], "ts", "at", "v", F.col("seq")).collect())
    latest = {}
    for k, ts, v, seq in hot_rows():
        if ts <= at:
            latest[k] = max(latest.get(k, (ts, seq, v)), (ts, seq, v))
    assert got == {k: row[2] for k, row in latest.items()}


def most_rows(df) -> int:
    """Rows that the step with the most output passed on."""
    df.collect()

    def walk(plan) -> int:
        rows = plan.metrics().get("numOutputRows")
        below = [walk(plan.children().apply(i)) for i in range(plan.children().size())]
        return max([rows.get().value() if rows.isDefined() else 0, *below])

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("query", ["pressure", "pressor", "rescue", "timeline"])
def test_busy_hours_form_no_pairs(spark, query):
    """1000 doses and 1000 events of one encounter within two hours."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        at = F.timestamp_add("SECOND", F.col("id") * 7, F.lit(T0).cast("timestamp_ntz"))
        times = spark.range(1000).select(F.lit("hot").alias("encounter_id"), at.alias("ts"), F.col("id").alias("seq"))
        doses = times.select("encounter_id", F.col("ts").alias("med_ts"))
        if query == "pressure":
            vitals = times.select("encounter_id", F.col("ts").alias("vital_ts"), F.lit("systolic").alias("vital"), F.lit(90.0).alias("vital_result"))
            out = sbp_around_dose(vitals, doses)
        elif query == "pressor":
            later = F.timestamp_add("HOUR", F.lit(1), F.col("ts"))
            out = doses_on_pressor(doses, times.select("encounter_id", F.col("ts").alias("run_start"), later.alias("run_stop")))
        elif query == "rescue":
            out = rescue_signal(times.select("encounter_id", F.col("ts").alias("rescue_ts")), doses, once=True)
            assert out.count() == 1000
        else:
            events = times.select("encounter_id", "seq", F.col("ts").alias("event_ts"), F.lit("x").alias("name"), F.lit(1.0).alias("number"), F.lit("").alias("text"))
            out = reaction_timelines(doses.select("encounter_id").distinct(), doses, {"vitals": events})
        assert most_rows(out) < 40_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repeated_lookup_is_not_broadcast(spark):
    """Its size is estimated from before its rows are repeated."""
    rows = spark.createDataFrame(hot_rows(), "k string, ts timestamp_ntz, v double, seq long")
    few = rows.groupBy("k").agg(F.min("ts").alias("at"))
    week = timedelta(days=7)
    for joined in (join_spread(rows, few, ["k"], "ts"), events_in_window(rows, few, ["k"], "ts", "at", week, week)):
        joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_match_grain_copies_are_spread_over_tasks(spark):
    """An encounter with many signals has few bytes before its row is copied."""
    counts = spark.createDataFrame([("hot", 5000, 3000, 3, 0)], "encounter_id string, n_rash long, n_rescue long, n_sbp long, n_intubation long")
    copies = safety_table(counts.select("encounter_id"), counts, grain="match")
    per_task = [r["count"] for r in copies.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 45_000_000 and len(per_task) == 3


def repeated_and_broadcast(df) -> list[str]:
    """Steps of a plan that repeat rows (``Generate``) for a broadcast.  Rows that were
    shuffled after the repeat do not count: their size is known, not estimated."""
    found, broadcast, shuffled = [], None, None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        broadcast = None if broadcast is not None and depth <= broadcast else broadcast
        shuffled = None if shuffled is not None and depth <= shuffled else shuffled
        if "BroadcastExchange" in line:
            broadcast, shuffled = depth, None
        elif broadcast is not None and shuffled is None:
            if "Exchange " in line or "ShuffleQueryStage" in line:
                shuffled = depth
            elif "Generate" in line:
                found.append(line)
    return found


@pytest.mark.parametrize("query", [
    derivations.index_doses,
    reports.gender_frequency,
    derivations.oral_supplement_flags,
    reports.demographics_baseline,
    reports.disposition_frequency,
    reports.disposition_grouped,
    followup.doses_per_hospital_day,
    derivations.hgb_drop,
])
def test_query_broadcasts_no_repeated_rows(spark, sf001, monkeypatch, query):
    """What a broadcast holds, every task holds."""
    steps = []
    monkeypatch.setattr("cohortlens.plans.runner.checkpointed", lambda df: steps.append(df) or checkpointed(df))
    steps.append(query(spark, sf001))
    for step in steps:
        step.collect()
        assert repeated_and_broadcast(step) == []
