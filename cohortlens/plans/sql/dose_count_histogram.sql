-- Number of iron sucrose doses in unit bins.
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
dosing AS (
    SELECT encounter_id, med,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END AS total_iv_dose,
        count(*) AS num_doses,
        CASE WHEN count(med_dose) = count(*) THEN sum(med_dose) END / count(*) AS iv_mg_dose
    FROM doses
    GROUP BY encounter_id, med
)
, vals AS (SELECT CAST(num_doses AS DOUBLE) AS x FROM dosing WHERE med = 'iron sucrose' AND num_doses IS NOT NULL),
origin AS (SELECT 0.5 + floor((min(x) - 0.5) / 1.0) * 1.0 AS origin FROM vals),
binned AS (
    SELECT greatest(CAST(ceil((x - origin) / 1.0) AS BIGINT) - 1, 0) AS bin
    FROM vals, origin
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT unnest(generate_series(0, (SELECT max(bin) FROM binned))) AS bin)
SELECT origin + bins.bin * 1.0 + 0.5 AS bin_center,
    origin + bins.bin * 1.0 AS bin_low,
    origin + bins.bin * 1.0 + 1.0 AS bin_high,
    coalesce(counts.n, 0) AS n
FROM bins CROSS JOIN origin
LEFT JOIN counts ON bins.bin = counts.bin
