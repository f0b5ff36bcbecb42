-- Everything charted around the IV iron doses of encounters with possible anaphylaxis.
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
charted AS (
    SELECT encounter_id, med_ts AS event_ts, 'meds' AS source, seq, lower(trim(med)) AS name, med_dose AS number, event_tag AS text FROM meds
    UNION SELECT encounter_id, vital_ts, 'vitals', seq, lower(trim(vital)), vital_result, NULL FROM vitals
    UNION SELECT encounter_id, lab_ts, 'labs', seq, lower(trim(lab)), NULL, lab_result FROM labs
    UNION SELECT encounter_id, blood_ts, 'blood', seq, lower(trim(blood_prod)), NULL, NULL FROM blood
    UNION SELECT encounter_id, vent_ts, 'vent', seq, lower(trim(vent_event)), NULL, NULL FROM vent
),
timed AS (
    SELECT c.*, (SELECT max(d.med_ts) FROM doses d WHERE d.encounter_id = c.encounter_id AND d.med_ts <= c.event_ts) AS latest,
        (SELECT min(d.med_ts) FROM doses d WHERE d.encounter_id = c.encounter_id) AS first
    FROM charted c
    WHERE c.encounter_id IN (SELECT encounter_id FROM safety WHERE anaphylaxis)
      AND EXISTS (SELECT 1 FROM doses d WHERE d.encounter_id = c.encounter_id
                  AND c.event_ts BETWEEN d.med_ts - INTERVAL 12 HOUR AND d.med_ts + INTERVAL 24 HOUR)
)
SELECT encounter_id, event_ts, source, seq, name, number, text,
    date_diff('microsecond', coalesce(latest, first), event_ts) / 3600000000.0::DOUBLE AS hours
FROM timed
