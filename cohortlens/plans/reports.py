"""Report queries over the analysis tables: frequencies, rates, statistics,
histograms and peer comparisons.  Each returns the DataFrame behind one table or
chart of the study reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import (
    DEFAULT,
    INDICATION_LABELS,
    REGROUPED_INDICATION_LABELS,
    SAFETY_FLAGS,
    StudyConfig,
)
from cohortlens.functions import hours_between, keyword_flag, recode_chain
from cohortlens.operators.aggregates import (
    baseline_table,
    describe_by,
    describe_numeric,
    flag_summary,
    frequency_table,
    histogram,
    mean_strict,
    percent,
)
from cohortlens.operators.windows import top_n_with_ties
from cohortlens.plans.study import KEY, LAB_COLUMNS

ANEMIA = "anemia"


def relabel_indication(c):
    """Display label of a decoded indication ('esrd,bleed' -> 'ESRD,Bleed')."""
    return recode_chain(c, INDICATION_LABELS)


def group_disposition(c, cfg: StudyConfig = DEFAULT):
    """Home, Transferred or Death/Hospice; other text passes through."""
    return recode_chain(c, cfg.disposition_groups)


def _linked(indications: DataFrame) -> DataFrame:
    return indications.where(F.col(KEY).isNotNull())


def _anemia_group(c) -> F.Column:
    return F.when(keyword_flag(c, ANEMIA), F.lit("Anemia")).otherwise(F.lit("Non-Anemia"))


# -- indications -------------------------------------------------------------


def indication_frequency(indications: DataFrame) -> DataFrame:
    """Distinct encounters per relabelled indication, with percent."""
    return frequency_table(_linked(indications), relabel_indication(F.col("indication")), "indication", key=KEY)


def other_anemia_split(indications: DataFrame) -> DataFrame:
    """Within indication 'other': comments that mention anemia versus the rest."""
    other = _linked(indications).where(F.col("indication") == "other")
    return frequency_table(other, _anemia_group(F.col("comments")), "group", key=KEY)


def regrouped_indications(indications: DataFrame) -> DataFrame:
    """Bleed and anemia-related other merged as 'Bleed/Anemia'; 'None' flagged."""
    ind = F.col("indication")
    merged = (ind == "bleed") | ((ind == "other") & keyword_flag(F.col("comments"), ANEMIA))
    label = F.when(merged, F.lit("Bleed/Anemia")).otherwise(recode_chain(ind, REGROUPED_INDICATION_LABELS))
    out = frequency_table(_linked(indications), label, "new_indication", key=KEY)
    return out.withColumn("no_indication", F.coalesce(F.col("new_indication") == "None", F.lit(False)))


# -- demographics ------------------------------------------------------------


def demographics_continuous(patients: DataFrame) -> DataFrame:
    """Statistics of age and length of stay."""
    return describe_numeric(patients, ["age", "length_stay"])


def gender_frequency(patients: DataFrame) -> DataFrame:
    return frequency_table(patients, F.col("gender"), "gender")


def race_frequency(patients: DataFrame) -> DataFrame:
    """Race with missing shown as 'Unknown'."""
    return frequency_table(patients, F.coalesce(F.col("race"), F.lit("Unknown")), "race")


def disposition_frequency(patients: DataFrame) -> DataFrame:
    return frequency_table(patients, F.col("disposition"), "disposition")


def disposition_grouped(patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return frequency_table(patients, group_disposition(F.col("disposition"), cfg), "disposition")


def demographics_baseline(patients: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Patient count, age and stay (mean, sd) and level counts of gender, race
    and grouped disposition, in one table."""
    grouped = patients.withColumn("disposition", group_disposition(F.col("disposition"), cfg))
    return baseline_table(grouped, ["age", "length_stay"], ["gender", "race", "disposition"])


# -- labs --------------------------------------------------------------------


def iron_study_rate(labs: DataFrame) -> DataFrame:
    """Encounters with and without a baseline iron result."""
    return frequency_table(labs, F.col("lab_baseline_iron").isNotNull(), "iron_study")


def lab_statistics(labs: DataFrame, method: str = "distributed") -> DataFrame:
    """Statistics of each admission and baseline lab column (14 of them)."""
    stats = describe_numeric(labs, LAB_COLUMNS, method=method)
    parts = F.regexp_extract(F.col("variable"), r"^lab_(admit|baseline)_(.+)$", 1)
    test = F.regexp_extract(F.col("variable"), r"^lab_(admit|baseline)_(.+)$", 2)
    return stats.select(parts.alias("timing"), test.alias("lab_test"), *[c for c in stats.columns if c != "variable"])


def deficiency_rates(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Low ferritin, low TSAT and both, from the baseline value or else the
    admission value; each flag has its own non-null denominator."""
    ferritin = F.coalesce(F.col("lab_baseline_ferritin"), F.col("lab_admit_ferritin"))
    tsat = F.coalesce(F.col("lab_baseline_transferrin_sat"), F.col("lab_admit_transferrin_sat"))
    flags = labs.select(
        (ferritin < F.lit(cfg.ferritin_low)).alias("low_ferritin"),
        (tsat < F.lit(cfg.tsat_low)).alias("low_tsat"),
    ).withColumn("both_low", F.col("low_ferritin") & F.col("low_tsat"))
    return flag_summary(flags, ["low_ferritin", "low_tsat", "both_low"])


def hgb_drop_rate(labs: DataFrame) -> DataFrame:
    return frequency_table(labs, F.col("hgb_drop"), "hgb_drop")


def hgb_drop_in_anemia(indications: DataFrame, labs: DataFrame) -> DataFrame:
    """Drop counts over anemia-related 'other' lines matched to the labs table."""
    lines = indications.where((F.col("indication") == "other") & keyword_flag(F.col("comments"), ANEMIA))
    return lines.join(labs.select(KEY, "hgb_drop"), on=KEY, how="inner").groupBy("hgb_drop").agg(
        F.count(F.lit(1)).alias("n")
    )


def _without_study(labs: DataFrame) -> DataFrame:
    return labs.where(F.col("lab_baseline_iron").isNull()).select(KEY)


def indications_without_study(labs: DataFrame, indications: DataFrame) -> DataFrame:
    """Decoded indications of encounters with no baseline iron result."""
    return _without_study(labs).join(indications, on=KEY, how="inner").groupBy("indication").agg(
        F.count(F.lit(1)).alias("n")
    )


def anemia_without_study(labs: DataFrame, indications: DataFrame) -> DataFrame:
    """The anemia split of 'other' for encounters without baseline iron studies."""
    other = indications.where(F.col("indication") == "other").join(_without_study(labs), on=KEY, how="left_semi")
    return frequency_table(other, _anemia_group(F.col("comments")), "group", key=KEY)


# -- therapy -----------------------------------------------------------------


def transfusion_rate(therapy: DataFrame) -> DataFrame:
    return frequency_table(therapy, F.col("num_prbc").isNotNull(), "transfused")


def transfused_by_indication(therapy: DataFrame, indications: DataFrame) -> DataFrame:
    transfused = therapy.where(F.col("num_prbc").isNotNull()).select(KEY)
    return transfused.join(indications, on=KEY, how="inner").groupBy("indication").agg(
        F.count(F.lit(1)).alias("n")
    )


def transfusion_rate_by_indication(indications: DataFrame, therapy: DataFrame) -> DataFrame:
    """Percent of review lines transfused within each relabelled indication;
    unmatched lines count as not transfused."""
    joined = indications.join(therapy.select(KEY, "num_prbc"), on=KEY, how="left")
    return (
        joined.groupBy(relabel_indication(F.col("indication")).alias("indication"))
        .agg(F.count_if(F.col("num_prbc").isNotNull()).alias("n"), F.count(F.lit(1)).alias("total"))
        .withColumn("percent", percent(F.col("n"), F.col("total")))
    )


def oral_supplement_rates(therapy: DataFrame) -> DataFrame:
    return flag_summary(therapy, ["po_prior_to_iv", "po_after_iv"])


# -- dosing ------------------------------------------------------------------


def product_counts(dosing: DataFrame, patients: DataFrame) -> DataFrame:
    """Spine encounters per product."""
    return (
        dosing.join(patients.select(KEY), on=KEY, how="left_semi")
        .groupBy("med")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def product_share(dosing: DataFrame) -> DataFrame:
    """Share of all encounter-product rows per product (no spine restriction)."""
    return frequency_table(dosing, F.col("med"), "med")


def dosing_statistics(dosing: DataFrame, patients: DataFrame, product: str = "iron sucrose") -> DataFrame:
    rows = dosing.where(F.col("med") == product).join(patients.select(KEY), on=KEY, how="left_semi")
    return describe_numeric(rows, ["total_iv_dose", "num_doses", "iv_mg_dose"])


def dose_histogram(dosing: DataFrame, column: str, width: float, product: str = "iron sucrose") -> DataFrame:
    """Histogram of one dosing column for one product, over all dosing rows."""
    return histogram(dosing.where(F.col("med") == product), column, width)


# -- safety ------------------------------------------------------------------


def safety_rates(safety: DataFrame) -> DataFrame:
    """Count and percent per safety flag, in report order."""
    return flag_summary(safety, list(SAFETY_FLAGS), with_position=True)


def safety_rates_by_product(dosing: DataFrame, safety: DataFrame) -> DataFrame:
    """Safety flag counts among spine encounters given each product.

    The safety table has one row per spine encounter, so joining it keeps
    exactly the spine's encounters; the spine is not planned a second time.
    """
    joined = dosing.select(KEY, "med").join(safety, on=KEY, how="inner")
    names = (("rash_med", "rash"), ("rescue_med", "rescue"), ("sbp_drop", "sbp_drop"),
             ("intubated", "intubated"), ("anaphylaxis", "anaphylaxis"))
    return joined.groupBy("med").agg(
        F.count(F.lit(1)).alias("encounters"), *[F.count_if(F.col(f)).alias(n) for f, n in names]
    )


# -- labs across all encounters ---------------------------------------------


def lab_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact n, min and max and approximate quartiles of every numeric lab test.

    ``percentile_approx`` keeps a bounded sketch per test and merges sketches
    across tasks, so one very common test does not need its values in memory;
    the rank error is at most ``n / accuracy``.
    """
    v = F.col("lab_result")
    out = clean.where(v.isNotNull()).groupBy("lab").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(v).alias("max"),
    )
    return out.select(
        "lab", "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
    )


# -- peers -------------------------------------------------------------------


def _peer_ranking(totals: DataFrame, column: str, mean_name: str, focal: str) -> DataFrame:
    # The peer sheet is a fixed-size table (one row per hospital), so a global
    # ordering window over it is cheap.
    w = Window.orderBy(F.col(column).desc_nulls_last(), F.col("hospital").asc())
    mean = totals.select(mean_strict(F.col(column))).scalar()
    return totals.select(
        "hospital",
        column,
        F.col("hospital").contains(focal).alias("is_focal"),
        F.row_number().over(w).alias("rank"),
        mean.alias(mean_name),
    )


def peer_utilization(totals: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hospitals ranked by percent of cases given IV iron, with the peer mean."""
    return _peer_ranking(totals, "percent_cases", "mean_percent", cfg.focal_hospital)


def peer_duration(totals: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Hospitals ranked by mean days of therapy, with the peer mean."""
    return _peer_ranking(totals, "duration", "mean_duration", cfg.focal_hospital)


def _top_sets(service: DataFrame, cfg: StudyConfig) -> DataFrame:
    return top_n_with_ties(service, ["service_line"], "percent_cases", cfg.top_n)


def peer_top5_share(service: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Focal rows among each service line's top five, over service lines."""
    n = _top_sets(service, cfg).where(F.col("hospital").contains(cfg.focal_hospital)).select(
        F.count(F.lit(1))
    ).scalar()
    total = service.where(F.col("percent_cases").isNotNull()).select(
        F.count_distinct("service_line").alias("total")
    )
    return total.select(n.alias("n"), "total").withColumn("percent", percent(F.col("n"), F.col("total")))


def peer_top5_lines(service: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Service lines where the focal hospital is in the top five."""
    rows = _top_sets(service, cfg).where(F.col("hospital").contains(cfg.focal_hospital))
    # Few rows remain (at most one per service line and focal hospital).
    w = Window.orderBy(F.col("percent_cases").desc(), F.col("service_line").asc(), F.col("hospital").asc())
    return rows.select("service_line", "hospital", "percent_cases", F.row_number().over(w).alias("position"))


# -- dosing by weight and timing ----------------------------------------------


def weight_based_dosing(dosing: DataFrame, patients: DataFrame) -> DataFrame:
    """Total and mean IV iron dose per kilogram of baseline weight, for spine
    encounters with a known, positive weight."""
    weights = patients.where(F.col("weight") > 0).select(KEY, "weight")
    return dosing.join(weights, on=KEY, how="inner").select(
        KEY,
        "med",
        "weight",
        (F.col("total_iv_dose") / F.col("weight")).alias("total_mg_per_kg"),
        (F.col("iv_mg_dose") / F.col("weight")).alias("dose_mg_per_kg"),
    )


def dosing_by_weight_statistics(weight_dosing: DataFrame) -> DataFrame:
    """Per IV iron product: statistics of total mg/kg and mean mg/kg per dose
    (from :func:`weight_based_dosing`), to compare dosing with label limits."""
    return describe_by(weight_dosing, ["med"], ["total_mg_per_kg", "dose_mg_per_kg"])


def time_to_first_dose(cohort: DataFrame, spans: DataFrame) -> DataFrame:
    """Hours from admission to the first IV iron dose per cohort encounter."""
    return cohort.select(KEY, "facility", "admit_ts").join(spans.select(KEY, "iron_start"), on=KEY).select(
        KEY, "facility", "admit_ts", "iron_start", hours_between("admit_ts", "iron_start").alias("hours_to_first_dose")
    )


def safety_signal_details(rash: DataFrame, rescue: DataFrame, sbp_drop: DataFrame, intubation: DataFrame) -> DataFrame:
    """Every safety signal row in one long table for chart review: which
    signal, after which dose, the drug given, the pressures, and the hours from
    the dose to the event."""
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def drug_rows(df: DataFrame, signal: str) -> DataFrame:
        return df.select(KEY, F.lit(signal).alias("signal"), "dose_ts", F.col("med").alias("drug"),
                         null_d.alias("sbp_before"), null_d.alias("sbp_after"), "hours")

    pressure = sbp_drop.select(KEY, F.lit("sbp_drop").alias("signal"), "dose_ts", null_s.alias("drug"),
                               "sbp_before", "sbp_after", null_d.alias("hours"))
    vent = intubation.select(KEY, F.lit("intubation").alias("signal"), "dose_ts", null_s.alias("drug"),
                             null_d.alias("sbp_before"), null_d.alias("sbp_after"), "hours")
    return drug_rows(rash, "rash").unionByName(drug_rows(rescue, "rescue")).unionByName(pressure).unionByName(vent)
