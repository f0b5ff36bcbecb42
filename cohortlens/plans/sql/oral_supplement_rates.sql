-- Percent with oral iron before and after.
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
),
prbc AS (
    SELECT b.encounter_id, count(*) AS num_prbc
    FROM blood b
    JOIN spans s ON b.encounter_id = s.encounter_id
    WHERE lower(trim(b.blood_prod)) = 'prbc'
      AND b.blood_ts BETWEEN s.iron_start - INTERVAL 2 DAY AND s.iron_start
    GROUP BY b.encounter_id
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
),
therapy AS (
    SELECT s.encounter_id, p.num_prbc,
        coalesce(o.po_prior_to_iv, false) AS po_prior_to_iv,
        coalesce(o.po_after_iv, false) AS po_after_iv
    FROM spine s
    LEFT JOIN prbc p ON s.encounter_id = p.encounter_id
    LEFT JOIN oral o ON s.encounter_id = o.encounter_id
)
SELECT 'po_prior_to_iv' AS flag,
    count(*) FILTER (WHERE po_prior_to_iv) AS n, count(po_prior_to_iv) AS total,
    count(*) FILTER (WHERE po_prior_to_iv IS NULL) AS missing,
    CAST(count(*) FILTER (WHERE po_prior_to_iv) AS DOUBLE) / nullif(count(po_prior_to_iv), 0) * 100.0 AS percent
FROM therapy
UNION ALL
SELECT 'po_after_iv' AS flag,
    count(*) FILTER (WHERE po_after_iv) AS n, count(po_after_iv) AS total,
    count(*) FILTER (WHERE po_after_iv IS NULL) AS missing,
    CAST(count(*) FILTER (WHERE po_after_iv) AS DOUBLE) / nullif(count(po_after_iv), 0) * 100.0 AS percent
FROM therapy
