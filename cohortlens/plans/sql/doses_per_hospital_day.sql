-- IV iron doses per encounter, product and day of the stay.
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
)
SELECT d.encounter_id, d.med,
    date_diff('day', CAST(c.admit_ts AS DATE), CAST(d.med_ts AS DATE)) + 1 AS hospital_day,
    count(*) AS num_doses
FROM doses d
JOIN cohort c ON c.encounter_id = d.encounter_id
GROUP BY ALL
