-- Total, count and mean IV iron dose per encounter and product.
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
)
SELECT * FROM dosing
