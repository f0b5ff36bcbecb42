-- Anemia split of other among encounters without baseline iron studies.
WITH
fins AS (
    SELECT fin, encounter_id
    FROM patients
    WHERE fin IS NOT NULL
),
ind AS (
    SELECT f.encounter_id,
        replace(replace(replace(replace(replace(replace(trim(a.indication),
            '1', 'esrd'), '2', 'transplant'), '3', 'bleed'), '4', 'jehovah'),
            '5', 'other'), '6', 'none') AS indication,
        a.comments
    FROM annotations a
    LEFT JOIN fins f ON f.fin = trim(a.fin)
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
clean AS (
    SELECT encounter_id, lab_ts, lower(trim(lab)) AS lab,
        CASE WHEN regexp_matches(trim(lab_result), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
             THEN TRY_CAST(trim(lab_result) AS DOUBLE) END AS lab_result,
        coalesce(starts_with(trim(lab_result), '<'), false) AS censored_low,
        coalesce(starts_with(trim(lab_result), '>'), false) AS censored_high,
        seq
    FROM labs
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
),
labs_t AS (
    SELECT s.encounter_id,
        a.lab_admit_ferritin, a.lab_admit_hgb, a.lab_admit_iron, a.lab_admit_tibc,
        a.lab_admit_transferrin, a.lab_admit_uibc, a.lab_admit_transferrin_sat,
        b.lab_baseline_ferritin, b.lab_baseline_hgb, b.lab_baseline_iron, b.lab_baseline_tibc,
        b.lab_baseline_transferrin, b.lab_baseline_uibc, b.lab_baseline_transferrin_sat,
        coalesce(h.hgb_drop, false) AS hgb_drop, h.hgb_change
    FROM spine s
    LEFT JOIN admit a ON s.encounter_id = a.encounter_id
    LEFT JOIN baseline b ON s.encounter_id = b.encounter_id
    LEFT JOIN hgb h ON s.encounter_id = h.encounter_id
)
, subset AS (
    SELECT * FROM ind
    WHERE indication = 'other'
      AND encounter_id IN (SELECT encounter_id FROM labs_t WHERE lab_baseline_iron IS NULL)
)

SELECT "group", n, total, CAST(n AS DOUBLE) / total * 100.0 AS percent
FROM (
    SELECT CASE WHEN coalesce(regexp_matches(comments, '(?i)anemia'), false) THEN 'Anemia' ELSE 'Non-Anemia' END AS "group", count(DISTINCT encounter_id) AS n, (SELECT count(DISTINCT encounter_id) FROM subset WHERE TRUE) AS total
    FROM subset
    WHERE TRUE
    GROUP BY 1
)
