-- Lowest systolic pressure before and after each dose time.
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
dose_times AS (
    SELECT DISTINCT encounter_id, med_ts AS dose_ts FROM doses
),
sbp_readings AS (
    SELECT encounter_id, vital_ts, vital_result
    FROM vitals
    WHERE contains(lower(vital), 'systolic') AND vital_result > 30
),
sbp AS (
    SELECT d.encounter_id, d.dose_ts,
        min(v.vital_result) FILTER (WHERE v.vital_ts <= d.dose_ts) AS sbp_before,
        min(v.vital_result) FILTER (WHERE v.vital_ts >= d.dose_ts) AS sbp_after
    FROM dose_times d
    JOIN sbp_readings v ON v.encounter_id = d.encounter_id
        AND v.vital_ts BETWEEN d.dose_ts - INTERVAL 12 HOUR AND d.dose_ts + INTERVAL 6 HOUR
    GROUP BY d.encounter_id, d.dose_ts
)
SELECT * FROM sbp
