-- Row counts of the written study tables.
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
),
prbc AS (
    SELECT b.encounter_id, count(*) AS num_prbc
    FROM blood b
    JOIN spans s ON b.encounter_id = s.encounter_id
    WHERE lower(trim(b.blood_prod)) = 'prbc'
      AND b.blood_ts BETWEEN s.iron_start - INTERVAL 2 DAY AND s.iron_start
    GROUP BY b.encounter_id
),
oral_names AS (
    SELECT DISTINCT lower(trim(med_name)) AS med_name
    FROM med_classes
    WHERE lower(trim(med_class)) IN ('iron products')
      AND lower(trim(med_name)) NOT IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
),
oral_rows AS (
    SELECT m.encounter_id, m.med_ts
    FROM meds m
    WHERE lower(trim(m.med)) IN (SELECT med_name FROM oral_names)
      AND m.encounter_id IN (SELECT encounter_id FROM cohort)
),
oral AS (
    SELECT c.encounter_id,
        coalesce(bool_or(o.med_ts <= s.iron_start), false) AS po_prior_to_iv,
        coalesce(bool_or(o.med_ts > s.iron_stop), false) AS po_after_iv
    FROM cohort c
    LEFT JOIN spans s ON c.encounter_id = s.encounter_id
    LEFT JOIN oral_rows o ON c.encounter_id = o.encounter_id
    GROUP BY c.encounter_id
),
therapy AS (
    SELECT s.encounter_id, p.num_prbc,
        coalesce(o.po_prior_to_iv, false) AS po_prior_to_iv,
        coalesce(o.po_after_iv, false) AS po_after_iv
    FROM spine s
    LEFT JOIN prbc p ON s.encounter_id = p.encounter_id
    LEFT JOIN oral o ON s.encounter_id = o.encounter_id
),
dosing AS (
    SELECT encounter_id, med,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END AS total_iv_dose,
        count(*) AS num_doses,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END / count(*) AS iv_mg_dose
    FROM doses
    GROUP BY encounter_id, med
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
),
antihistamine_names AS (
    SELECT 'diphenhydramine' AS med_name
    UNION SELECT 'diphenydramine'
    UNION SELECT 'hydroxyzine'
    UNION SELECT lower(trim(med_name)) FROM med_classes
        WHERE lower(trim(med_class)) IN ('h2 antagonists')
),
rash AS (
    SELECT r.encounter_id, d.med_ts AS dose_ts, r.med, r.med_dose,
        (epoch_us(r.rescue_ts) - epoch_us(d.med_ts)) / 3600000000.0 AS hours
    FROM first_rescue r
    JOIN doses d ON r.encounter_id = d.encounter_id
        AND r.rescue_ts BETWEEN d.med_ts AND d.med_ts + INTERVAL 24 HOUR
    WHERE r.med IN (SELECT med_name FROM antihistamine_names)
),
rescue AS (
    SELECT r.encounter_id, d.med_ts AS dose_ts, r.med, r.med_dose,
        (epoch_us(r.rescue_ts) - epoch_us(d.med_ts)) / 3600000000.0 AS hours
    FROM first_rescue r
    JOIN doses d ON r.encounter_id = d.encounter_id
        AND r.rescue_ts BETWEEN d.med_ts AND d.med_ts + INTERVAL 6 HOUR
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
),
sbp_drop AS (
    SELECT s.encounter_id, s.dose_ts, s.sbp_before, s.sbp_after
    FROM sbp s
    WHERE s.sbp_before >= 100 AND s.sbp_after < 90
      AND NOT EXISTS (
          SELECT 1 FROM on_pressor o
          WHERE o.encounter_id = s.encounter_id AND o.dose_ts = s.dose_ts)
),
vent_events AS (
    SELECT encounter_id, vent_ts, lower(trim(vent_event)) AS kind, seq
    FROM vent
    WHERE lower(trim(vent_event)) IN ('start', 'stop') AND vent_ts IS NOT NULL
),
vent_kept AS (
    SELECT * FROM (
        SELECT *, lag(kind) OVER (PARTITION BY encounter_id ORDER BY vent_ts, seq) AS prev_kind
        FROM vent_events)
    WHERE prev_kind IS NULL OR prev_kind <> kind
),
vent_next AS (
    SELECT *, lead(kind) OVER w AS next_kind, lead(vent_ts) OVER w AS next_ts
    FROM vent_kept
    WINDOW w AS (PARTITION BY encounter_id ORDER BY vent_ts, seq)
),
episodes AS (
    SELECT v.encounter_id, v.vent_ts AS vent_start,
        CASE WHEN v.next_kind = 'stop' THEN v.next_ts ELSE p.discharge_ts END AS vent_stop
    FROM vent_next v
    LEFT JOIN patients p ON v.encounter_id = p.encounter_id
    WHERE v.kind = 'start'
),
intubation AS (
    SELECT e.encounter_id, d.med_ts AS dose_ts, e.vent_start,
        (epoch_us(e.vent_start) - epoch_us(d.med_ts)) / 3600000000.0 AS hours
    FROM episodes e
    JOIN doses d ON e.encounter_id = d.encounter_id
        AND e.vent_start BETWEEN d.med_ts AND d.med_ts + INTERVAL 6 HOUR
),
signal_counts AS (
    SELECT s.encounter_id,
        (SELECT count(*) FROM rash r WHERE r.encounter_id = s.encounter_id) AS n_rash,
        (SELECT count(*) FROM rescue r WHERE r.encounter_id = s.encounter_id) AS n_rescue,
        (SELECT count(*) FROM sbp_drop r WHERE r.encounter_id = s.encounter_id) AS n_sbp,
        (SELECT count(*) FROM intubation r WHERE r.encounter_id = s.encounter_id) AS n_intubation
    FROM spine s
),
safety AS (
    SELECT encounter_id,
        n_rash > 0 AS rash_med,
        n_rescue > 0 AS rescue_med,
        n_sbp > 0 AS sbp_drop,
        n_intubation > 0 AS intubated,
        (n_rescue > 0 OR n_sbp > 0 OR n_intubation > 0) AS anaphylaxis
    FROM signal_counts
),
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
)
SELECT 'patients' AS table_name, count(*) AS rows FROM spine
UNION ALL SELECT 'labs', count(*) FROM labs_t
UNION ALL SELECT 'therapy', count(*) FROM therapy
UNION ALL SELECT 'dosing', count(*) FROM dosing
UNION ALL SELECT 'safety', count(*) FROM safety
UNION ALL SELECT 'indications', count(*) FROM ind
UNION ALL SELECT 'review_list', count(*) FROM cohort
