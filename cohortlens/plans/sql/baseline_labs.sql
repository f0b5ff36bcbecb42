-- Last result of each reported lab at or before the first dose, wide.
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
baseline_pick AS (
    SELECT c.encounter_id,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'ferritin lvl') AS lab_baseline_ferritin,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'hgb') AS lab_baseline_hgb,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'iron') AS lab_baseline_iron,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'tibc') AS lab_baseline_tibc,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'transferrin') AS lab_baseline_transferrin,
    first(c.lab_result ORDER BY c.lab_ts DESC, c.seq DESC) FILTER (WHERE c.lab = 'uibc') AS lab_baseline_uibc
    FROM clean c
    JOIN spans s ON c.encounter_id = s.encounter_id
    WHERE c.lab IN ('ferritin lvl', 'hgb', 'iron', 'tibc', 'transferrin', 'uibc') AND c.lab_ts <= s.iron_start
    GROUP BY c.encounter_id
),
baseline AS (
    SELECT *, lab_baseline_iron / nullif(lab_baseline_tibc, 0) * 100.0 AS lab_baseline_transferrin_sat
    FROM baseline_pick
)
SELECT * FROM baseline
