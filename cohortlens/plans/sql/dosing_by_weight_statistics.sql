-- Statistics of total and per-dose mg/kg per IV iron product among spine encounters with a positive weight.
WITH
cohort AS (
    SELECT encounter_id, fin, admit_ts, discharge_ts, facility
    FROM patients
    WHERE discharge_ts BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00'
      AND encounter_id IN (SELECT encounter_id FROM meds WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose'))
),
doses AS (
    SELECT encounter_id, med_ts, lower(trim(med)) AS med, med_dose, seq
    FROM meds
    WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
      AND encounter_id IN (SELECT encounter_id FROM cohort)
),
dosing AS (
    SELECT encounter_id, med,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END AS total_iv_dose,
        count(*) AS num_doses,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END / count(*) AS iv_mg_dose
    FROM doses
    GROUP BY encounter_id, med
),
spans AS (
    SELECT encounter_id, min(med_ts) AS iron_start, max(med_ts) AS iron_stop
    FROM doses
    GROUP BY encounter_id
),
weight AS (
    SELECT b.encounter_id,
        first(b.measure_result ORDER BY b.measure_ts DESC, b.seq ASC) AS weight
    FROM body_measures b
    JOIN spans s ON b.encounter_id = s.encounter_id
    WHERE lower(trim(b.measure)) = 'weight' AND lower(trim(b.measure_units)) = 'kg'
      AND b.measure_ts <= s.iron_start
    GROUP BY b.encounter_id
),
demo AS (
    SELECT DISTINCT ON (encounter_id) encounter_id, age, length_stay, gender, race, disposition
    FROM demographics
    WHERE encounter_id IN (SELECT encounter_id FROM cohort)
),
spine AS (
    SELECT d.encounter_id, d.age, d.length_stay, d.gender, d.race, d.disposition, w.weight
    FROM demo d
    LEFT JOIN weight w ON d.encounter_id = w.encounter_id
)
, per_kg AS (
    SELECT d.med,
        d.total_iv_dose / s.weight AS total_mg_per_kg,
        d.iv_mg_dose / s.weight AS dose_mg_per_kg
    FROM dosing d JOIN spine s ON d.encounter_id = s.encounter_id
    WHERE s.weight > 0
),
long AS (
    SELECT med, 'total_mg_per_kg' AS variable, total_mg_per_kg AS value FROM per_kg
    UNION ALL
    SELECT med, 'dose_mg_per_kg' AS variable, dose_mg_per_kg AS value FROM per_kg
)
SELECT med, variable,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS sd,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max,
    count(*) - count(value) AS missing
FROM long
GROUP BY med, variable
