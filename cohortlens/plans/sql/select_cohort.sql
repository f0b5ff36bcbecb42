-- Encounters discharged in the study window that received IV iron.
WITH
cohort AS (
    SELECT encounter_id, fin, admit_ts, discharge_ts, facility
    FROM patients
    WHERE discharge_ts BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00'
      AND encounter_id IN (SELECT encounter_id FROM meds WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose'))
)
SELECT * FROM cohort
