-- Share of study encounters still free of each reaction sign, by time since IV iron.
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
followed AS (
    SELECT n.signal, s.encounter_id, min(e.ts) IS NOT NULL AS happened,
        date_diff('microsecond', s.t0, coalesce(min(e.ts), any_value(s.discharge_ts))) AS elapsed_us
    FROM stays s CROSS JOIN (VALUES ('antihistamine'), ('rescue'), ('low_pressure'), ('ventilation')) n(signal)
    LEFT JOIN events e ON e.signal = n.signal AND e.encounter_id = s.encounter_id AND e.ts BETWEEN s.t0 AND s.discharge_ts
    WHERE s.discharge_ts >= s.t0
    GROUP BY n.signal, s.encounter_id, s.t0
),
counts AS (
    SELECT signal, elapsed_us, events, (sum(leaving) OVER (PARTITION BY signal ORDER BY elapsed_us DESC))::BIGINT AS at_risk
    FROM (SELECT signal, elapsed_us, count(*) FILTER (happened) AS events, count(*) AS leaving FROM followed GROUP BY signal, elapsed_us)
),
curve AS (
    SELECT *, product(1 - events / at_risk::DOUBLE) OVER so_far AS event_free,
        sum(CASE WHEN at_risk > events THEN events / (at_risk::DOUBLE * (at_risk - events)) ELSE 0 END) OVER so_far AS spread
    FROM counts WHERE events > 0
    WINDOW so_far AS (PARTITION BY signal ORDER BY elapsed_us)
)
SELECT signal, elapsed_us, elapsed_us / 3600000000.0::DOUBLE AS hours, at_risk, events, event_free,
    CASE WHEN event_free > 0 THEN event_free * sqrt(spread) END AS std_error
FROM curve
