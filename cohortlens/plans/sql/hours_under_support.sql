-- Hours per encounter on a pressor, a ventilator, either and both.
WITH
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
spans AS (
    SELECT * FROM (
        SELECT encounter_id, 'p' AS kind, run_start AS a, run_stop AS b FROM runs
        UNION ALL SELECT encounter_id, 'v', vent_start, vent_stop FROM episodes
    ) WHERE b > a
),
points AS (
    SELECT DISTINCT encounter_id, unnest([a, b]) AS t FROM spans
),
parts AS (
    SELECT encounter_id, t AS a, lead(t) OVER (PARTITION BY encounter_id ORDER BY t) AS b FROM points
),
covered AS (
    SELECT p.encounter_id, p.a, date_diff('microsecond', p.a, p.b) / 3600000000.0::DOUBLE AS hours,
        coalesce(bool_or(s.kind = 'p'), false) AS pressor, coalesce(bool_or(s.kind = 'v'), false) AS ventilator
    FROM parts p LEFT JOIN spans s ON s.encounter_id = p.encounter_id AND s.a <= p.a AND s.b >= p.b
    GROUP BY p.encounter_id, p.a, p.b
),
edges AS (
    SELECT *, pressor OR ventilator AS either,
        coalesce(lag(pressor OR ventilator) OVER (PARTITION BY encounter_id ORDER BY a), false) AS before
    FROM covered
)
SELECT encounter_id,
    coalesce(sum(hours) FILTER (pressor), 0) AS pressor_hours, coalesce(sum(hours) FILTER (ventilator), 0) AS ventilator_hours,
    coalesce(sum(hours) FILTER (either), 0) AS support_hours, coalesce(sum(hours) FILTER (pressor AND ventilator), 0) AS both_hours,
    count(*) FILTER (either AND NOT before) AS periods
FROM edges GROUP BY encounter_id
