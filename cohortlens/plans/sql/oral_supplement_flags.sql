-- Oral iron before the first and after the last IV dose.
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
spans AS (
    SELECT encounter_id, min(med_ts) AS iron_start, max(med_ts) AS iron_stop
    FROM doses
    GROUP BY encounter_id
),
oral_names AS (
    SELECT DISTINCT lower(trim(med_name)) AS med_name
    FROM med_classes
    WHERE lower(trim(med_class)) IN ('iron products')
      AND lower(trim(med_name)) NOT IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
),
oral_rows AS (
    SELECT m.encounter_id, m.med_ts
    FROM meds m
    WHERE lower(trim(m.med)) IN (SELECT med_name FROM oral_names)
      AND m.encounter_id IN (SELECT encounter_id FROM cohort)
),
oral AS (
    SELECT c.encounter_id,
        coalesce(bool_or(o.med_ts <= s.iron_start), false) AS po_prior_to_iv,
        coalesce(bool_or(o.med_ts > s.iron_stop), false) AS po_after_iv
    FROM cohort c
    LEFT JOIN spans s ON c.encounter_id = s.encounter_id
    LEFT JOIN oral_rows o ON c.encounter_id = o.encounter_id
    GROUP BY c.encounter_id
)
SELECT * FROM oral
