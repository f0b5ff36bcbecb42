-- Ventilator start/stop events paired into episodes.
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
)
SELECT * FROM episodes
