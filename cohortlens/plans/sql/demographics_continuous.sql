-- Statistics of age and length of stay.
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
SELECT 'age' AS variable,
    count(age) AS n, avg(age) AS mean, stddev_samp(age) AS sd, min(age) AS min,
    quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
    quantile_cont(age, 0.75) AS q3, max(age) AS max,
    count(*) FILTER (WHERE age IS NULL) AS missing
FROM spine WHERE TRUE
UNION ALL
SELECT 'length_stay' AS variable,
    count(length_stay) AS n, avg(length_stay) AS mean, stddev_samp(length_stay) AS sd, min(length_stay) AS min,
    quantile_cont(length_stay, 0.25) AS q1, quantile_cont(length_stay, 0.5) AS median,
    quantile_cont(length_stay, 0.75) AS q3, max(length_stay) AS max,
    count(*) FILTER (WHERE length_stay IS NULL) AS missing
FROM spine WHERE TRUE
