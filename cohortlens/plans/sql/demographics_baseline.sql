-- One baseline table of count, age, stay and categorical levels.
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
)
, grouped AS (SELECT gender, race, replace(replace(replace(replace(replace(replace(replace(replace(replace(disposition, 'Home or Self Care', 'Home'), 'Home Care with Home Health', 'Home'), 'Skilled Nursing Facility', 'Transferred'), 'DC/DISC TO REHAB', 'Transferred'), 'Deceased', 'Death/Hospice'), 'Left Against Medical Advise', 'Home'), 'Long Term Care', 'Transferred'), 'Acute Care', 'Transferred'), 'Hospice-Home', 'Death/Hospice') AS disposition, age, length_stay FROM spine),
levels AS (
    SELECT 'gender' AS variable, gender AS level FROM grouped WHERE gender IS NOT NULL
    UNION ALL SELECT 'race', race FROM grouped WHERE race IS NOT NULL
    UNION ALL SELECT 'disposition', disposition FROM grouped WHERE disposition IS NOT NULL
),
level_counts AS (SELECT variable, level, count(*) AS n FROM levels GROUP BY variable, level)
SELECT 'n' AS variable, CAST(NULL AS VARCHAR) AS level, count(*) AS n, CAST(NULL AS DOUBLE) AS percent,
    CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd FROM grouped
UNION ALL
SELECT 'age', NULL, count(age), NULL, avg(age), stddev_samp(age) FROM grouped
UNION ALL
SELECT 'length_stay', NULL, count(length_stay), NULL, avg(length_stay), stddev_samp(length_stay) FROM grouped
UNION ALL
SELECT variable, level, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY variable) * 100.0, NULL, NULL
FROM level_counts
