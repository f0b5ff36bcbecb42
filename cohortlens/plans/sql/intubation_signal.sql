-- Ventilator episodes starting within 6 hours after a dose.
WITH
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
intubation AS (
    SELECT e.encounter_id, d.med_ts AS dose_ts, e.vent_start,
        (epoch_us(e.vent_start) - epoch_us(d.med_ts)) / 3600000000.0 AS hours
    FROM episodes e
    JOIN doses d ON e.encounter_id = d.encounter_id
        AND e.vent_start BETWEEN d.med_ts AND d.med_ts + INTERVAL 6 HOUR
)
SELECT * FROM intubation
