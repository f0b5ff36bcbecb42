-- Anemia mentions within indication other.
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
SELECT "group", n, total, CAST(n AS DOUBLE) / total * 100.0 AS percent
FROM (
    SELECT CASE WHEN coalesce(regexp_matches(comments, '(?i)anemia'), false) THEN 'Anemia' ELSE 'Non-Anemia' END AS "group", count(DISTINCT encounter_id) AS n, (SELECT count(DISTINCT encounter_id) FROM ind WHERE encounter_id IS NOT NULL AND indication = 'other') AS total
    FROM ind
    WHERE encounter_id IS NOT NULL AND indication = 'other'
    GROUP BY 1
)
