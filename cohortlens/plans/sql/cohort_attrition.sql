-- Admissions that each study criterion removes.
WITH
tested AS (
    SELECT coalesce(lower(trim(facility)) IN ('main campus', 'north campus', 'heart hospital', 'rehab center'), false) AS c1,
        coalesce(CAST(admit_ts AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-01-01', false) AS c2,
        encounter_id IN (SELECT encounter_id FROM meds WHERE lower(trim(med)) IN ('iron sucrose', 'sodium ferric gluconate complex', 'ferumoxytol', 'iron dextran', 'ferric carboxymaltose')) AS c3,
        coalesce(discharge_ts BETWEEN TIMESTAMP '2016-10-01 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00', false) AS c4,
        encounter_id IN (SELECT encounter_id FROM demographics) AS c5
    FROM patients
),
steps AS (
    SELECT 'facility' AS criterion, 1 AS position, true AS earlier, c1 AS ok FROM tested
    UNION ALL SELECT 'admission', 2, c1, c2 FROM tested
    UNION ALL SELECT 'index_drug', 3, c1 AND c2, c3 FROM tested
    UNION ALL SELECT 'discharge', 4, c1 AND c2 AND c3, c4 FROM tested
    UNION ALL SELECT 'demographics', 5, c1 AND c2 AND c3 AND c4, c5 FROM tested
)
SELECT criterion, position,
    count(*) FILTER (WHERE earlier AND NOT ok) AS removed,
    count(*) FILTER (WHERE earlier AND ok) AS remaining,
    count(*) FILTER (WHERE NOT ok) AS failing,
    count(*) FILTER (WHERE earlier AND ok) * 100.0 / count(*) AS percent
FROM steps
GROUP BY criterion, position
