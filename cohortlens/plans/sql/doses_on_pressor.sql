-- Dose times strictly inside a pressor run.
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
pressor_records AS (
    SELECT encounter_id, lower(trim(med)) AS med, med_ts, rate, seq
    FROM meds
    WHERE lower(trim(med)) IN ('epinephrine', 'norepinephrine', 'norepinpehrine', 'dopamine', 'phenylephrine', 'vasopressin') AND event_tag IS NOT NULL AND med_ts IS NOT NULL
),
pressor_flags AS (
    SELECT *,
        CASE WHEN lag(med_ts) OVER w IS NULL
               OR coalesce(lag(rate) OVER w = 0, false)
               OR med_ts > lag(med_ts) OVER w + INTERVAL 24 HOUR
             THEN 1 ELSE 0 END AS run_starts
    FROM pressor_records
    WINDOW w AS (PARTITION BY encounter_id, med ORDER BY med_ts, seq)
),
pressor_numbered AS (
    SELECT *,
        sum(run_starts) OVER (PARTITION BY encounter_id, med ORDER BY med_ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM pressor_flags
),
runs AS (
    SELECT encounter_id, med, min(med_ts) AS run_start, max(med_ts) AS run_stop,
        count(*) AS num_records
    FROM pressor_numbered
    GROUP BY encounter_id, med, run_id
),
on_pressor AS (
    SELECT DISTINCT d.encounter_id, d.dose_ts
    FROM dose_times d
    JOIN runs r ON d.encounter_id = r.encounter_id
        AND d.dose_ts > r.run_start AND d.dose_ts < r.run_stop
)
SELECT * FROM on_pressor
