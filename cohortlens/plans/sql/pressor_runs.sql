-- Pressor infusion records split into runs.
WITH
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
)
SELECT * FROM runs
