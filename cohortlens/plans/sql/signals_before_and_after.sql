-- Encounters with reaction signs just before and just after the first IV iron dose.
WITH
stays AS (
    SELECT p.encounter_id, p.admit_ts, p.discharge_ts, min(m.med_ts) AS t0
    FROM patients p JOIN meds m ON p.encounter_id = m.encounter_id
    WHERE p.discharge_ts BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00'
      AND lower(trim(m.med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
    GROUP BY ALL
),
single AS (
    SELECT encounter_id, lower(trim(med)) AS med, med_ts AS ts FROM meds WHERE event_tag IS NULL
),
members AS (
    SELECT lower(trim(med_name)) AS med, lower(trim(med_class)) AS class FROM med_classes
),
antihistamines AS (
    SELECT unnest(['diphenhydramine', 'diphenydramine', 'hydroxyzine']) AS med
    UNION SELECT med FROM members WHERE class = 'h2 antagonists'
),
rescue AS (
    SELECT med FROM antihistamines UNION SELECT 'epinephrine' UNION SELECT med FROM members WHERE class = 'glucocorticoids'
),
changes AS (
    SELECT encounter_id, vent_ts AS ts, lower(trim(vent_event)) AS kind,
        lag(lower(trim(vent_event))) OVER (PARTITION BY encounter_id ORDER BY vent_ts, seq) AS before
    FROM vent WHERE lower(trim(vent_event)) IN ('start', 'stop') AND vent_ts IS NOT NULL
),
events AS (
    SELECT 'antihistamine' AS signal, encounter_id, ts FROM single WHERE med IN (SELECT med FROM antihistamines)
    UNION ALL SELECT 'rescue', encounter_id, ts FROM single WHERE med IN (SELECT med FROM rescue)
    UNION ALL SELECT 'low_pressure', encounter_id, vital_ts FROM vitals
        WHERE lower(vital) LIKE '%systolic%' AND vital_result > 30 AND vital_result < 90
    UNION ALL SELECT 'ventilation', encounter_id, ts FROM changes WHERE kind = 'start' AND before IS DISTINCT FROM 'start'
),
windows AS (
    SELECT * FROM (VALUES ('antihistamine', INTERVAL 24 HOUR), ('rescue', INTERVAL 6 HOUR), ('low_pressure', INTERVAL 6 HOUR), ('ventilation', INTERVAL 6 HOUR)) v(signal, w)
),
sides AS (
    SELECT w.signal, s.encounter_id,
        coalesce(bool_or(e.ts >= s.t0 - w.w AND e.ts < s.t0), false) AS b,
        coalesce(bool_or(e.ts >= s.t0 AND e.ts <= s.t0 + w.w), false) AS a
    FROM windows w JOIN stays s ON s.admit_ts <= s.t0 - w.w AND s.discharge_ts >= s.t0 + w.w
    LEFT JOIN events e ON e.signal = w.signal AND e.encounter_id = s.encounter_id
    GROUP BY ALL
),
counts AS (
    SELECT w.signal, count(s.encounter_id) AS encounters,
        count(*) FILTER (b AND NOT a) AS before_only, count(*) FILTER (a AND NOT b) AS after_only,
        count(*) FILTER (a AND b) AS both_sides, count(*) FILTER (NOT a AND NOT b) AS neither
    FROM windows w LEFT JOIN sides s ON s.signal = w.signal
    GROUP BY w.signal
)
SELECT *, CASE WHEN before_only > 0 THEN after_only / before_only::DOUBLE END AS ratio FROM counts
