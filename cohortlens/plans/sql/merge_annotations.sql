-- Decoded review-sheet lines linked to encounters.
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
SELECT * FROM ind
