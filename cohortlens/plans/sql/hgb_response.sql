-- Last haemoglobin before IV iron against the last one after it.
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
ranked AS (
    SELECT c.encounter_id, c.lab_ts, c.lab_result, c.lab_ts > s.iron_start AS late,
        row_number() OVER (PARTITION BY c.encounter_id, c.lab_ts > s.iron_start ORDER BY c.lab_ts DESC, c.seq DESC) AS n
    FROM clean c
    JOIN spans s ON s.encounter_id = c.encounter_id
    WHERE c.lab = 'hgb' AND c.lab_result IS NOT NULL
),
pairs AS (
    SELECT a.encounter_id, a.lab_ts AS t1, b.lab_ts AS t2, a.lab_result AS hgb_before, b.lab_result AS hgb_after
    FROM ranked a
    JOIN ranked b ON b.encounter_id = a.encounter_id
    WHERE NOT a.late AND b.late AND a.n = 1 AND b.n = 1
)
SELECT encounter_id, hgb_before, hgb_after, hgb_after - hgb_before AS hgb_change,
    epoch_us(t2 - t1) / 86400000000.0 AS days,
    (SELECT CASE WHEN count(*) = count(med_dose) THEN sum(med_dose) END
     FROM doses d WHERE d.encounter_id = p.encounter_id AND d.med_ts <= p.t2) AS iron_mg,
    EXISTS (SELECT 1 FROM blood b WHERE b.encounter_id = p.encounter_id AND lower(trim(b.blood_prod)) = 'prbc'
            AND b.blood_ts > p.t1 AND b.blood_ts <= p.t2) AS transfused
FROM pairs p
