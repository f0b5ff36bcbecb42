-- Distinct encounters per relabelled indication.
WITH
fins AS (
    SELECT fin, encounter_id
    FROM patients
    WHERE fin IS NOT NULL
),
ind AS (
    SELECT f.encounter_id,
        replace(replace(replace(replace(replace(replace(trim(a.indication),
            '1', 'esrd'), '2', 'transplant'), '3', 'bleed'), '4', 'jehovah'),
            '5', 'other'), '6', 'none') AS indication,
        a.comments
    FROM annotations a
    LEFT JOIN fins f ON f.fin = trim(a.fin)
)
SELECT indication, n, total, CAST(n AS DOUBLE) / total * 100.0 AS percent
FROM (
    SELECT replace(replace(replace(replace(replace(replace(indication, 'other', 'Other'), 'bleed', 'Bleed'), 'none', 'None Documented'), 'esrd', 'ESRD'), 'transplant', 'Transplant'), 'jehovah', 'Jehovah''s Witness') AS indication, count(DISTINCT encounter_id) AS n, (SELECT count(DISTINCT encounter_id) FROM ind WHERE encounter_id IS NOT NULL) AS total
    FROM ind
    WHERE encounter_id IS NOT NULL
    GROUP BY 1
)
