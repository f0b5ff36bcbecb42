-- Dose statistics for iron sucrose among spine encounters.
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
, iron_sucrose AS (
    SELECT * FROM dosing
    WHERE med = 'iron sucrose' AND encounter_id IN (SELECT encounter_id FROM spine)
)
SELECT 'total_iv_dose' AS variable,
    count(total_iv_dose) AS n, avg(total_iv_dose) AS mean, stddev_samp(total_iv_dose) AS sd, min(total_iv_dose) AS min,
    quantile_cont(total_iv_dose, 0.25) AS q1, quantile_cont(total_iv_dose, 0.5) AS median,
    quantile_cont(total_iv_dose, 0.75) AS q3, max(total_iv_dose) AS max,
    count(*) FILTER (WHERE total_iv_dose IS NULL) AS missing
FROM iron_sucrose WHERE TRUE
UNION ALL
SELECT 'num_doses' AS variable,
    count(num_doses) AS n, avg(num_doses) AS mean, stddev_samp(num_doses) AS sd, min(num_doses) AS min,
    quantile_cont(num_doses, 0.25) AS q1, quantile_cont(num_doses, 0.5) AS median,
    quantile_cont(num_doses, 0.75) AS q3, max(num_doses) AS max,
    count(*) FILTER (WHERE num_doses IS NULL) AS missing
FROM iron_sucrose WHERE TRUE
UNION ALL
SELECT 'iv_mg_dose' AS variable,
    count(iv_mg_dose) AS n, avg(iv_mg_dose) AS mean, stddev_samp(iv_mg_dose) AS sd, min(iv_mg_dose) AS min,
    quantile_cont(iv_mg_dose, 0.25) AS q1, quantile_cont(iv_mg_dose, 0.5) AS median,
    quantile_cont(iv_mg_dose, 0.75) AS q3, max(iv_mg_dose) AS max,
    count(*) FILTER (WHERE iv_mg_dose IS NULL) AS missing
FROM iron_sucrose WHERE TRUE
