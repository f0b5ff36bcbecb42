-- IV iron use per facility and month of discharge, with subtotals.
WITH
given AS (
    SELECT encounter_id, count(*) AS doses, count(DISTINCT med_ts::DATE) AS days FROM meds
    WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')
    GROUP BY encounter_id
),
stays AS (
    SELECT upper(trim(facility)) AS facility, date_trunc('month', discharge_ts)::DATE AS month, doses, days
    FROM patients LEFT JOIN given USING (encounter_id)
    WHERE discharge_ts IS NOT NULL
)
SELECT facility, month, count(*) AS cases, count(doses) AS iron_cases, count(doses) * 100.0::DOUBLE / count(*) AS percent_cases,
    coalesce(sum(doses), 0)::BIGINT AS doses, avg(days) AS duration
FROM stays GROUP BY CUBE (facility, month)
