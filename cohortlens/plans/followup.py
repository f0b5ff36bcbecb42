"""Questions that follow the study: course of treatment, response to it, who was
left out and why, and what the chart review still lacks."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, SAFETY_FLAGS, StudyConfig
from cohortlens.functions import hours_between, order_key, ratio, recode_chain, shift_time, time_bucket
from cohortlens.operators.aggregates import percent, sum_strict
from cohortlens.operators.joins import events_in_window, join_spread
from cohortlens.operators.sequences import BUCKET, neighbors
from cohortlens.plans.study import KEY, admitted_within, at_facility, discharged_in_study, index_drug_rows, name_col

FACILITIES = ("main campus", "north campus", "heart hospital", "rehab center")


def product_switches(doses: DataFrame) -> DataFrame:
    """Encounters given several products: one row per product in order of its first
    dose, with the hours since the first dose of the product before it."""
    firsts = doses.groupBy(KEY, "med").agg(F.min("med_ts").alias("first_dose_ts"))
    given = Window.partitionBy(KEY)  # a row per product, so a handful
    order = given.orderBy("first_dose_ts", "med")
    return firsts.select(
        KEY, F.row_number().over(order).alias("position"), "med", "first_dose_ts",
        hours_between(F.lag("first_dose_ts").over(order), "first_dose_ts").alias("hours"), F.count("*").over(given).alias("_products"),
    ).where("_products > 1").drop("_products")


def doses_per_hospital_day(doses: DataFrame, cohort: DataFrame) -> DataFrame:
    """Doses per encounter, product and calendar day of the stay; the day of admission
    is day 1.  Doses are counted per date before they meet the admission time."""
    per_date = doses.groupBy(KEY, "med", F.to_date("med_ts").alias("_date")).agg(F.count("*").alias("num_doses"))
    day = F.datediff("_date", F.to_date("admit_ts")) + 1
    return per_date.join(cohort.select(KEY, "admit_ts"), KEY).select(KEY, "med", day.alias("hospital_day"), "num_doses")


def hgb_response(clean: DataFrame, doses: DataFrame, spans: DataFrame, blood: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Last haemoglobin up to the first IV iron dose against the last one after it, with
    the iron given until then and whether red cells were given in between."""
    results = join_spread(clean.where((F.col("lab") == "hgb") & F.col("lab_result").isNotNull()), spans.select(KEY, "iron_start"), [KEY], "lab_ts")
    early, late = F.col("lab_ts") <= F.col("iron_start"), F.col("lab_ts") > F.col("iron_start")
    at = order_key("lab_ts", "seq")
    pairs = results.groupBy(KEY).agg(
        F.max_by("lab_result", F.when(early, at)).alias("hgb_before"), F.max_by("lab_result", F.when(late, at)).alias("hgb_after"),
        F.max(F.when(early, F.col("lab_ts"))).alias("_from"), F.max(F.when(late, F.col("lab_ts"))).alias("_to"),
    ).where("_from is not null and _to is not null")
    iron = join_spread(doses, pairs.select(KEY, "_to"), [KEY], "med_ts").where("med_ts <= _to").groupBy(KEY).agg(sum_strict("med_dose").alias("iron_mg"))
    cells = (join_spread(blood.where(name_col("blood_prod", cfg) == "prbc"), pairs.select(KEY, "_from", "_to"), [KEY], "blood_ts")
             .where("blood_ts > _from and blood_ts <= _to").select(KEY, F.lit(True).alias("_cells")).distinct())
    return pairs.join(iron, KEY, "left").join(cells, KEY, "left").select(
        KEY, "hgb_before", "hgb_after", (F.col("hgb_after") - F.col("hgb_before")).alias("hgb_change"),
        (hours_between("_from", "_to") / 24).alias("days"), "iron_mg", F.coalesce("_cells", F.lit(False)).alias("transfused"))


def criteria(patients: DataFrame, meds: DataFrame, demographics: DataFrame, cfg: StudyConfig = DEFAULT, facilities=FACILITIES,
             admitted: tuple[date, date] = (date(2016, 7, 1), date(2017, 1, 1))) -> tuple[DataFrame, list[str]]:
    """All admissions with one boolean column per study criterion, and the names of these
    columns in the order in which they apply."""
    tests = {
        "facility": at_facility(facilities),
        "admission": admitted_within(admitted),
        "index_drug": F.col("_treated"),
        "discharge": discharged_in_study(cfg),
        "demographics": F.col("_described"),
    }
    known = (patients.join(index_drug_rows(meds, cfg).select(KEY).distinct().withColumn("_treated", F.lit(True)), KEY, "left")
             .join(demographics.select(KEY).distinct().withColumn("_described", F.lit(True)), KEY, "left"))
    return known.select(*patients.columns, *[F.coalesce(t, F.lit(False)).alias(f"passes_{n}") for n, t in tests.items()]), [f"passes_{n}" for n in tests]


def cohort_attrition(tested: DataFrame, names: list[str]) -> DataFrame:
    """How many admissions each criterion removes, from the output of :func:`criteria`."""
    passed, counts = F.lit(True), [F.count("*").alias("all")]
    for i, name in enumerate(names):
        passed = passed & F.col(name)
        counts += [F.count_if(passed).alias(f"r{i}"), F.count_if(~F.col(name)).alias(f"f{i}")]
    before = ["all", *[f"r{i}" for i in range(len(names))]]
    rows = [F.struct(F.lit(name.removeprefix("passes_")).alias("criterion"), F.lit(i + 1).alias("position"),
                     (F.col(before[i]) - F.col(f"r{i}")).alias("removed"), F.col(f"r{i}").alias("remaining"), F.col(f"f{i}").alias("failing"),
                     percent(F.col(f"r{i}"), F.col("all")).alias("percent")) for i, name in enumerate(names)]
    return tested.agg(*counts).select(F.inline(F.array(*rows)))


def review_reconciliation(cohort: DataFrame, annotations: DataFrame, patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per account number: encounters sent for review, lines that came back, their distinct
    indications, and what that makes of the review."""
    number = lambda c: F.when(F.trim(c) != "", c)
    none = F.lit(0).cast("long")
    indication = recode_chain(F.trim("indication"), cfg.indication_codes)
    sides = (cohort.select(number(F.col("fin")).alias("fin"), F.lit(1).alias("e"), none.alias("l"), F.lit(None).cast("string").alias("i"), F.lit(False).alias("k"))
             .union(annotations.select(number(F.trim("fin")), none, F.lit(1), F.when(indication != "", indication), F.lit(False)))
             .union(patients.select(number(F.col("fin")), none, none, F.lit(None), F.lit(True))))
    found = sides.groupBy("fin").agg(F.sum("e").alias("encounters"), F.sum("l").alias("lines"), F.count_distinct("i").alias("indications"),
                                     F.max("k").alias("known")).where("encounters + lines > 0")
    status = (F.when(F.col("fin").isNull(), "no_account").when(~F.col("known"), "unknown").when(F.col("encounters") == 0, "outside_cohort")
              .when(F.col("lines") == 0, "missing").when(F.col("indications") > 1, "conflicting").when(F.col("indications") == 0, "incomplete")
              .otherwise("reviewed"))
    return found.select("fin", "encounters", "lines", "indications", status.alias("status"))


def committee_figures(utilization: DataFrame, duration: DataFrame, lines: DataFrame, indications: DataFrame,
                      display_names: dict[str, str] | None = None) -> DataFrame:
    """The bars of the committee's four figures in chart order.  Horizontal bars start at the
    bottom, so the last of a ranking comes first.  ``display_names`` relabels hospitals."""
    shown = F.coalesce(*[F.when(F.col("hospital") == k, v) for k, v in (display_names or {}).items()], F.col("hospital"))
    none, no = F.lit(None).cast("double"), F.lit(False)

    def bars(df: DataFrame, figure: str, order, label, value: str, highlight, mean) -> DataFrame:
        # A row per hospital, service line or indication: few, whatever the study's size.
        at = F.row_number().over(Window.orderBy(*order))
        return df.select(F.lit(figure).alias("figure"), at.alias("position"), label.alias("label"), F.col(value).alias("value"),
                         highlight.alias("highlight"), mean.alias("mean_value"))

    last_first = [F.col("rank").desc()]
    return (bars(utilization, "utilization", last_first, shown, "percent_cases", F.col("is_focal"), F.col("mean_percent"))
            .union(bars(duration, "duration", last_first, shown, "duration", F.col("is_focal"), F.col("mean_duration")))
            .union(bars(lines, "service_lines", [F.col("position").desc()], F.col("service_line"), "percent_cases", no, none))
            .union(bars(indications, "indications", [F.col("new_indication").isNull(), F.col("percent").desc(), F.col("new_indication")],
                        F.col("new_indication"), "percent", F.col("no_indication"), none)))


def safety_sensitivity(spine: DataFrame, signals: dict[str, DataFrame]) -> DataFrame:
    """Safety rates under both readings of two study rules, and how far each is from the
    study's own rates.

    ``spine`` holds the study patients of the longer discharge window, with ``usual``
    telling which of them the shorter one has too.  ``signals`` names the signal rows:
    ``sbp_drop``, ``intubated``, and ``rash_med`` and ``rescue_med`` after the first dose of
    each rescue drug; with the suffix ``_every``, after any dose.  An encounter's signals
    do not depend on the window, so each is found once for all combinations.
    """
    rows = [df.select(KEY, F.lit(name).alias("signal")) for name, df in signals.items()]
    found = reduce(DataFrame.union, rows).groupBy(KEY).agg(*[F.bool_or(F.col("signal") == name).alias(name) for name in signals])
    flags = spine.join(found, KEY, "left").select("usual", *[F.coalesce(name, F.lit(False)).alias(name) for name in signals])

    counts, lines = [], []
    for whole_day in (False, True):
        counted = F.lit(True) if whole_day else F.col("usual")
        counts.append(F.count_if(counted).alias(f"total_{whole_day}"))
        for every in (False, True):
            drugs = {f: F.col(f"{f}_every" if every else f) for f in ("rash_med", "rescue_med")}
            shown = drugs | {f: F.col(f) for f in ("sbp_drop", "intubated")}
            shown["anaphylaxis"] = shown["rescue_med"] | shown["sbp_drop"] | shown["intubated"]
            for flag in SAFETY_FLAGS:
                n, total = f"{flag}_{whole_day}_{every}", f"total_{whole_day}"
                counts.append(F.count_if(counted & shown[flag]).alias(n))
                share, usual = percent(F.col(n), F.col(total)), percent(F.col(f"{flag}_False_False"), F.col("total_False"))
                lines.append(F.struct(
                    F.lit(whole_day).alias("whole_end_day"), F.lit(every).alias("every_rescue_dose"), F.lit(flag).alias("flag"),
                    F.col(n).alias("n"), F.col(total).alias("total"), share.alias("percent"), (share - usual).alias("difference")))
    return flags.agg(*counts).select(F.inline(F.array(*lines)))


def signals_before_and_after(stays: DataFrame, events: dict[str, tuple[DataFrame, str, timedelta]], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Reaction signs just after an encounter's first IV iron dose against those just before.

    ``stays`` has ``admit_ts``, ``discharge_ts`` and ``iron_start`` per encounter.  ``events``
    gives each signal's rows, their time column and the width of both windows; the dose
    time itself belongs to the later one.  Only encounters in house for both windows count.
    """
    start, no = F.col("iron_start"), F.lit(False)
    sides = []
    for signal, (rows, ts, width) in events.items():
        whole = stays.where((F.col("admit_ts") <= shift_time("iron_start", -width)) & (F.col("discharge_ts") >= shift_time("iron_start", width)))
        pairs = events_in_window(rows.select(KEY, ts), whole.select(KEY, "iron_start"), [KEY], ts, "iron_start", width, width, cfg.time_bucket)
        name = F.lit(signal).alias("signal")
        sides += [whole.select(name, KEY, no.alias("before"), no.alias("after")), pairs.select(name, KEY, F.col(ts) < start, F.col(ts) >= start)]
    per = reduce(DataFrame.union, sides).groupBy("signal", KEY).agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))

    before, after = F.col("before"), F.col("after")
    parts = {"encounters": F.lit(True), "before_only": before & ~after, "after_only": after & ~before, "both_sides": before & after, "neither": ~before & ~after}
    counts = per.agg(*[F.count_if((F.col("signal") == s) & test).alias(f"{s}_{part}") for s in events for part, test in parts.items()])
    lines = [F.struct(F.lit(s).alias("signal"), *[F.col(f"{s}_{part}").alias(part) for part in parts],
                      ratio(f"{s}_after_only", f"{s}_before_only").alias("ratio")) for s in events]
    return counts.select(F.inline(F.array(*lines)))


def iron_use_by_month(patients: DataFrame, meds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The hospital's IV iron use per facility and month of discharge in the measures of the
    peer benchmark, with subtotals (a null facility or month stands for all).

    ``duration`` is the mean number of days with a dose.  Doses are counted per encounter and
    day before they meet the admissions.
    """
    days = index_drug_rows(meds, cfg).groupBy(KEY, F.to_date("med_ts").alias("_day")).agg(F.count("*").alias("_doses"))
    given = days.groupBy(KEY).agg(F.sum("_doses").alias("_doses"), F.count("_day").alias("_days"))
    stays = patients.where("discharge_ts is not null").select(
        KEY, F.upper(F.trim("facility")).alias("facility"), F.trunc("discharge_ts", "month").alias("month"))
    return stays.join(given, KEY, "left").cube("facility", "month").agg(
        F.count("*").alias("cases"), F.count("_doses").alias("iron_cases"), percent(F.count("_doses"), F.count("*")).alias("percent_cases"),
        F.coalesce(F.sum("_doses"), F.lit(0)).alias("doses"), F.avg("_days").alias("duration"))


def reaction_timelines(encounters: DataFrame, doses: DataFrame, events: dict[str, DataFrame], cfg: StudyConfig = DEFAULT,
                       before: timedelta = timedelta(hours=12), after: timedelta = timedelta(hours=24)) -> DataFrame:
    """Everything charted around the IV iron doses of some encounters, one row per event.

    ``events`` gives each source's rows with ``seq``, ``event_ts``, ``name``, ``number`` and ``text``.
    ``hours`` counts from the latest dose at or before the event, else from the first dose.
    """
    columns = [KEY, "event_ts", "source", "seq", "name", "number", "text"]
    rows = reduce(DataFrame.union, [df.withColumn("source", F.lit(s)).select(*columns) for s, df in events.items()])
    rows = join_spread(rows, encounters.select(KEY), [KEY], "event_ts", "left_semi").distinct()

    # Events and doses are put in time order per time bucket.  A bucket also gets the last dose of
    # the bucket before it and the first of the one after it, so each event meets its nearest doses.
    width = max(before, after)
    times = join_spread(doses, encounters.select(KEY), [KEY], "med_ts", "left_semi").select(KEY, F.col("med_ts").alias("dose_ts"), F.lit(0).alias("_tie")).distinct()
    given = neighbors(times, [KEY], "dose_ts", "_tie", ["dose_ts"], width, following=False).select(
        KEY, BUCKET, "dose_ts", F.coalesce("prev_dose_ts", "dose_ts").alias("_earlier"))
    edges = given.groupBy(KEY, BUCKET).agg(F.max("dose_ts").alias("_last"), F.min("dose_ts").alias("_first"), F.min("_earlier").alias("_earlier"))
    known = given.union(edges.select(KEY, F.col(BUCKET) + 1, "_last", "_last")).union(edges.select(KEY, F.col(BUCKET) - 1, "_first", "_earlier"))

    placed = rows.where("event_ts is not null").withColumn(BUCKET, time_bucket("event_ts", width)).unionByName(known, allowMissingColumns=True)
    place, at = Window.partitionBy(KEY, BUCKET), F.coalesce("event_ts", "dose_ts")
    up, down = place.orderBy(at), place.orderBy(at.desc())
    near = placed.select(*columns, F.max("dose_ts").over(up).alias("_since"), F.min("dose_ts").over(down).alias("_next"), F.min("_earlier").over(down).alias("_earlier")).where(
        F.col("event_ts").isNotNull() & ((F.col("event_ts") <= shift_time("_since", after)) | (F.col("event_ts") >= shift_time("_next", -before))))
    # Before a dose, an event counts from the dose before that one; the first dose has none.
    return near.select(*columns, hours_between(F.coalesce("_since", "_earlier"), "event_ts").alias("hours"))
