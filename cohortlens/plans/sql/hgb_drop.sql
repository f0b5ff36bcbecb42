-- Haemoglobin drop within 48 hours in the five days before IV iron.
WITH
clean AS (
    SELECT encounter_id, lab_ts, lower(trim(lab)) AS lab,
        CASE WHEN regexp_matches(trim(lab_result), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(trim(lab_result) AS DOUBLE) END AS lab_result,
        coalesce(starts_with(trim(lab_result), '<'), false) AS censored_low,
        coalesce(starts_with(trim(lab_result), '>'), false) AS censored_high,
        seq
    FROM labs
),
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
hgb_kept AS (
    SELECT c.encounter_id, c.lab_ts, c.lab_result
    FROM clean c
    JOIN spans s ON c.encounter_id = s.encounter_id
    WHERE c.lab = 'hgb' AND c.lab_result IS NOT NULL
      AND c.lab_ts BETWEEN s.iron_start - INTERVAL 5 DAY AND s.iron_start
),
hgb_changes AS (
    SELECT encounter_id,
        lab_result - max(lab_result) OVER (
            PARTITION BY encounter_id ORDER BY lab_ts
            RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND CURRENT ROW) AS change
    FROM hgb_kept
),
hgb AS (
    SELECT c.encounter_id,
        coalesce(bool_or(h.change <= -2), false) AS hgb_drop,
        min(h.change) FILTER (WHERE h.change <= -2) AS hgb_change
    FROM cohort c
    LEFT JOIN hgb_changes h ON c.encounter_id = h.encounter_id
    GROUP BY c.encounter_id
)
SELECT * FROM hgb
