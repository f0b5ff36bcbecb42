-- IV iron products of encounters that got more than one, in order.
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
firsts AS (
    SELECT encounter_id, med, min(med_ts) AS first_dose_ts,
        count(*) OVER (PARTITION BY encounter_id) AS products
    FROM doses
    GROUP BY encounter_id, med
)
SELECT encounter_id,
    row_number() OVER w AS position,
    med,
    first_dose_ts,
    epoch_us(first_dose_ts - lag(first_dose_ts) OVER w) / 3600000000.0 AS hours
FROM firsts
WHERE products > 1
WINDOW w AS (PARTITION BY encounter_id ORDER BY first_dose_ts, med)
