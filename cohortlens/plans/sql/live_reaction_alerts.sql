-- Rescue doses with an IV iron dose at most six hours before them.
WITH
iron AS (
    SELECT encounter_id, med_ts AS dose_ts FROM meds
    WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
),
drugs AS (
    SELECT unnest(['diphenhydramine', 'diphenydramine', 'hydroxyzine', 'epinephrine']) AS med
    UNION SELECT lower(trim(med_name)) FROM med_classes WHERE lower(trim(med_class)) IN ('h2 antagonists', 'glucocorticoids')
),
rescue AS (
    SELECT DISTINCT seq, encounter_id, lower(trim(med)) AS med, med_ts AS rescue_ts FROM meds
    WHERE event_tag IS NULL AND lower(trim(med)) IN (SELECT med FROM drugs)
)
SELECT r.seq, r.encounter_id, r.med, r.rescue_ts, max(i.dose_ts) AS dose_ts,
    date_diff('microsecond', max(i.dose_ts), r.rescue_ts) / 3600000000.0::DOUBLE AS hours
FROM rescue r JOIN iron i ON i.encounter_id = r.encounter_id AND i.dose_ts BETWEEN r.rescue_ts - INTERVAL 6 HOUR AND r.rescue_ts
GROUP BY r.seq, r.encounter_id, r.med, r.rescue_ts
