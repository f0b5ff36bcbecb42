-- First result of each reported lab in the stay, wide.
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
admit_pick AS (
    SELECT encounter_id,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'ferritin lvl') AS lab_admit_ferritin,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'hgb') AS lab_admit_hgb,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'iron') AS lab_admit_iron,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'tibc') AS lab_admit_tibc,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'transferrin') AS lab_admit_transferrin,
    first(lab_result ORDER BY lab_ts, seq) FILTER (WHERE lab = 'uibc') AS lab_admit_uibc
    FROM clean
    WHERE lab IN ('ferritin lvl', 'hgb', 'iron', 'tibc', 'transferrin', 'uibc') AND lab_ts IS NOT NULL
      AND encounter_id IN (SELECT encounter_id FROM cohort)
    GROUP BY encounter_id
),
admit AS (
    SELECT *, lab_admit_iron / nullif(lab_admit_tibc, 0) * 100.0 AS lab_admit_transferrin_sat
    FROM admit_pick
)
SELECT * FROM admit
