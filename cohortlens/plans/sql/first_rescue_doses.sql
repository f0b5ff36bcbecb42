-- First single dose of each rescue drug per cohort encounter.
WITH
cohort AS (
    SELECT encounter_id, fin, admit_ts, discharge_ts, facility
    FROM patients
    WHERE discharge_ts BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00'
      AND encounter_id IN (SELECT encounter_id FROM meds WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose'))
),
rescue_names AS (
    SELECT 'epinephrine' AS med_name
    UNION SELECT 'diphenhydramine'
    UNION SELECT 'diphenydramine'
    UNION SELECT 'hydroxyzine'
    UNION SELECT lower(trim(med_name)) FROM med_classes
        WHERE lower(trim(med_class)) IN ('glucocorticoids', 'h2 antagonists')
),
first_rescue AS (
    SELECT encounter_id, lower(trim(med)) AS med,
        first(med_ts ORDER BY med_ts, seq) AS rescue_ts,
        first(med_dose ORDER BY med_ts, seq) AS med_dose
    FROM meds
    WHERE event_tag IS NULL AND med_ts IS NOT NULL
      AND lower(trim(med)) IN (SELECT med_name FROM rescue_names)
      AND encounter_id IN (SELECT encounter_id FROM cohort)
    GROUP BY encounter_id, lower(trim(med))
)
SELECT * FROM first_rescue
